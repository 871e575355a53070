"""Scores as of past dates: histories, band changes, leader histories and movers.

For an as-of date D a team's row in a table is its latest row dated on or
before D.  Instead of re-reading the tables once per date, every merged row
is tagged with the as-of dates for which it is the latest (from its date up
to the day before the team's next dated row, via ``lead`` over the team's own
rows), so each (as-of date, table, team) gets exactly one row and the work
grows with the output, not with dates x rows.  Scoring then runs once with
the as-of date as part of the population key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant import spec


#: Metrics that are averages over the season so far.
RATES = ("ERA", "WHIP", "FPCT")


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def as_of_rows(merged: DataFrame, as_of_dates: list[dt.date]) -> DataFrame:
    """Rows (as_of, table_name, team, date, metrics): each team's latest row on or before each as-of date.

    A row is current from its date until the day before the team's next dated
    row.  For a contiguous range of as-of dates those days are generated
    directly (``sequence``), so the work is proportional to the output; any
    other set of dates is filtered from the list.
    """
    dated = merged.where(F.col("date").isNotNull())
    w = Window.partitionBy("table_name", "team").orderBy("date")
    nxt = dated.withColumn("_next", F.lead("date").over(w))
    days = sorted(set(as_of_dates))
    contiguous = all((b - a).days == 1 for a, b in zip(days, days[1:]))
    if contiguous and days:
        first, last = F.lit(days[0]), F.lit(days[-1])
        lo = F.greatest(F.col("date"), first)
        hi = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), last), last)
        valid_for = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    else:
        dates = F.array(*[F.lit(d) for d in days])
        valid_for = F.filter(
            dates, lambda d: (d >= F.col("date")) & (F.col("_next").isNull() | (d < F.col("_next")))
        )
    return nxt.select(F.explode(valid_for).alias("as_of"), "table_name", "team", "date", *spec.METRICS)


def movers(scores_from: DataFrame, scores_to: DataFrame, k: int = 10) -> DataFrame:
    """Per area, the k teams whose score changed most (absolute), ties by team."""
    a = scores_from.select("category", "team", "area", F.col("score").alias("score_from"))
    b = scores_to.select("category", "team", "area", F.col("score").alias("score_to"))
    both = a.join(b, on=["category", "team", "area"]).withColumn("change", F.col("score_to") - F.col("score_from"))
    w = Window.partitionBy("category", "area").orderBy(F.abs("change").desc(), F.col("team").asc())
    return (
        both.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "area", F.col("rank").cast("int"), "team", "score_from", "score_to", "change")
    )


def recent_form(merged: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Per table, team and metric: the change of a season-to-date total over the last ``days`` days.

    value_from is the team's latest row dated on or before as_of - days,
    value_to its latest on or before as_of; teams without both rows give
    nothing.  change is NULL when either value is.  Rates are no totals and are
    left out.  Innings are stored with thirds as .1 and .2; their change is a
    plain number, so from 1449.1 to 1502.0 is 52.667.
    """
    start = as_of - dt.timedelta(days=days)
    rows = as_of_rows(merged, [start, as_of])
    per_table = None
    for t, ms in spec.TABLE_METRICS.items():
        arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in ms if m not in RATES])
        per_table = F.when(F.col("table_name") == t, arr) if per_table is None else per_table.when(F.col("table_name") == t, arr)
    long = rows.select("as_of", "table_name", "team", F.inline(per_table))
    a = long.where(F.col("as_of") == start).select("table_name", "team", "metric", F.col("v").alias("value_from"))
    b = long.where(F.col("as_of") == as_of).select("table_name", "team", "metric", F.col("v").alias("value_to"))
    outs = lambda c: F.floor(c) * 3 + F.round((F.col(c) - F.floor(c)) * 10)
    change = F.when(F.col("metric") == "IP", (outs("value_to") - outs("value_from")) / 3).otherwise(F.col("value_to") - F.col("value_from"))
    return a.join(b, on=["table_name", "team", "metric"]).select("table_name", "team", "metric", "value_from", "value_to", change.alias("change"))


def outs(innings: str) -> Column:
    """Innings pitched as outs: 12.1 innings are 37 outs; null for other decimals than .0, .1 and .2."""
    x = F.col(innings)
    tenths = F.round(x * 10)
    return F.when((x >= 0) & (x == tenths / 10) & (tenths % 10 <= 2), (F.floor(x) * 3 + tenths % 10).cast("long"))


def daily_production(merged: DataFrame) -> DataFrame:
    """What each team produced per game date: its totals less those before.

    A total is compared with the latest earlier one there is, or with 0.  Innings become
    ``outs``; rates are no totals and are left out.  ``fell`` marks rows where a total
    went down, which undoes an earlier error; the differences stay, so that a team's
    values always add up to its last total.
    """
    totals = [m for m in spec.METRICS if m not in RATES]
    rows = merged.where(F.col("date").isNotNull()).withColumn("IP", outs("IP"))
    before = Window.partitionBy("table_name", "team").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    made = [(F.col(m) - F.coalesce(F.last(m, ignorenulls=True).over(before), F.lit(0))).cast("long").alias("outs" if m == "IP" else m) for m in totals]
    out = rows.select("table_name", "team", "date", *made)
    fell = F.exists(F.array(*[F.col("outs" if m == "IP" else m) for m in totals]), lambda x: F.coalesce(x < 0, F.lit(False)))
    return out.withColumn("fell", fell)
