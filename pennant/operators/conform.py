"""Conforming raw feed lines and stored rows to the declared row shape.

A feed line is text as it came off the wire: a target table name, a team,
a date and fourteen metric columns of which only the target table's are meant
to be set.  Conforming types every value, strips keys, and nulls what is not
readable, without ever failing the job on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant import spec
from pennant.functions.text import (
    decimal_text,
    entity_key,
    feed_date,
    finite,
    finite_number,
    nan_to_null,
    strip_outer_space,
    whole_number,
)


QUARANTINE_SCHEMA = "seq long, table_name string, raw_team string, raw_date string, reason string"


def _belongs(metric: str) -> Column:
    return F.col("table_name") == spec.METRIC_TABLE[metric]


LINE_COLUMNS = ["seq", "batch_id", "fetched_at", "table_name"]


def key_columns() -> tuple[list[Column], list[Column]]:
    """The two projections of ``feed_keys``, which a stream can build once for all its micro-batches."""
    stripped = [strip_outer_space("team").alias("team"), F.col("date")]
    stripped += [F.when(_belongs(m), F.col(m)).alias(m) for m in spec.METRICS]
    typed = [F.when(F.col("team") != "", F.col("team")).alias("team"), feed_date("date").alias("date")]
    head = [F.col(c) for c in LINE_COLUMNS]
    return head + stripped, head + typed + [F.col(m) for m in spec.METRICS]


def feed_keys(feed: DataFrame) -> DataFrame:
    """Feed lines with the key typed and each metric's text as it was sent.

    Key columns (team, date) are all that grouping needs, so reductions such
    as keep-last can run on this shape and parse metric text only for the
    rows they keep.  Metrics of other tables are NULL.  Two projections keep
    each string function evaluated once per value (Spark shares no
    subexpression between CASE branches and will not collapse projections
    when that would repeat a costly expression).
    """
    stripped, typed = key_columns()
    return feed.select(stripped).select(typed)


def metric_columns() -> tuple[list[Column], list[Column]]:
    """The two projections of the metrics in ``parse_metrics``."""
    typed = [
        (whole_number(F.col(m)) if spec.METRIC_TYPES[m].typeName() == "long" else finite(F.col(m))).alias(m)
        for m in spec.METRICS
    ]
    return [decimal_text(F.col(m)).alias(m) for m in spec.METRICS], typed


def parse_metrics(df: DataFrame) -> DataFrame:
    """Turn metric text into the declared types: BIGINT only when whole, DOUBLE when finite."""
    others = [F.col(c) for c in df.columns if c not in spec.METRICS]
    parsed, typed = metric_columns()
    return df.select(others + parsed).select(others + typed).select(df.columns)


def conform_feed(feed: DataFrame, distinct_lines: bool = True) -> DataFrame:
    """Typed feed rows, one per arrival.

    Columns: seq, batch_id, fetched_at, table_name, team, date, 14 metrics.
    ``distinct_lines`` collapses re-delivered copies (equal ``seq``); callers
    that only take maxima or distinct counts afterwards can skip that shuffle.
    """
    if distinct_lines:
        feed = feed.dropDuplicates(["seq"])
    return parse_metrics(feed_keys(feed))


def valid_lines(conformed: DataFrame) -> DataFrame:
    """Lines that can be stored: both team and date are readable."""
    return conformed.where(F.col("team").isNotNull() & F.col("date").isNotNull())


def unusable_reason() -> Column:
    """Why a feed line cannot be stored: 'bad_team', else 'bad_date', else null."""
    return F.when(entity_key("team").isNull(), "bad_team").when(feed_date("date").isNull(), "bad_date")


def unusable_lines(feed: DataFrame) -> DataFrame:
    """Feed lines that cannot be stored, with the reason.

    reason is 'bad_team' when the stripped team is empty or null, else
    'bad_date' when the date is unreadable.  Raw texts are kept unchanged.
    """
    return feed.select(
        "seq",
        "table_name",
        F.col("team").alias("raw_team"),
        F.col("date").alias("raw_date"),
        unusable_reason().alias("reason"),
    ).where(F.col("reason").isNotNull())


def quarantine(feed: DataFrame) -> DataFrame:
    """``unusable_lines``, one row per seq."""
    return unusable_lines(feed).dropDuplicates(["seq"])


def team_keys(feed: DataFrame) -> DataFrame:
    """Every distinct raw team text with the key it stands for and its line count."""
    return (
        feed.where(F.col("team").isNotNull())
        .groupBy(F.col("team").alias("raw_team"))
        .agg(F.count_distinct("seq").alias("n_lines"))
        .select("raw_team", entity_key("raw_team").alias("team"), "n_lines")
    )


def metric_values(feed: DataFrame) -> DataFrame:
    """Each metric text a line sent for its own table, with the number it reads as."""
    per_table = [
        F.when(
            F.col("table_name") == t,
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("raw_text")) for m in ms]),
        )
        for t, ms in spec.TABLE_METRICS.items()
    ]
    return (
        feed.dropDuplicates(["seq"])
        .select("seq", "table_name", F.inline(F.coalesce(*per_table)))
        .where(F.col("raw_text").isNotNull())
        .select("seq", "table_name", "metric", "raw_text", finite_number("raw_text").alias("value"))
    )


def conform_stored(df: DataFrame, table: str, drop_blank_keys: bool = False, strip_keys: bool = True) -> DataFrame:
    """A stored daily table in the unified row shape (table_name, team, date, 14 metrics).

    The team is stripped of outer white space, NaN becomes NULL, and metrics
    of other tables are NULL.  Missing declared columns read as NULL.
    """
    own = spec.TABLE_METRICS[table]
    team = strip_outer_space("team") if strip_keys else F.col("team")
    cols = [F.lit(table).alias("table_name"), team.alias("team"), F.col("date").try_cast("date")]
    for m in spec.METRICS:
        if m in own and m in df.columns:
            c = F.col(m).try_cast(spec.METRIC_TYPES[m])
            if spec.METRIC_TYPES[m].typeName() == "double":
                c = nan_to_null(c)
        else:
            c = F.lit(None).cast(spec.METRIC_TYPES[m])
        cols.append(c.alias(m))
    out = df.select(*cols)
    if drop_blank_keys:
        out = out.where(F.col("team").isNotNull() & (F.col("team") != ""))
    return out


def stored_rows(tables: dict[str, DataFrame], drop_blank_keys: bool = True) -> DataFrame:
    """Union of all stored daily tables in the unified row shape."""
    parts = [conform_stored(tables[t], t, drop_blank_keys) for t in spec.TABLES if t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
