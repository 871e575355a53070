"""Score histories over as-of dates, computed on the backfilled (fully merged) tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.operators import compare, history, scoring
from pennant.plans.league import League, Scored
from pennant.plans.refresh_jobs import backfill_merged
from pennant.sources.outputs import publish

HISTORY_FROM = dt.date(2025, 9, 1)
HISTORY_TO = dt.date(2025, 10, 5)
MOVERS_K = 10


def _scored_as_of(lg: League, dates: list[dt.date], materialize: bool = False) -> Scored:
    rows = history.as_of_rows(backfill_merged(lg), dates)
    return Scored(rows, lg.fmap, lg.rules, None, keys=("as_of", "team"), materialize=materialize)


def daily_score_history(
    spark: SparkSession, data_dir: str, first: dt.date = HISTORY_FROM, last: dt.date = HISTORY_TO, write: bool = True
) -> DataFrame:
    """Every team's area scores as of each day in [first, last], written partitioned by as_of."""
    lg = League(spark, data_dir)
    s = _scored_as_of(lg, history.date_range(first, last))
    out = s.scores.select("as_of", "category", "team", "area", "score")
    return publish(spark, out, "score-history", partition_by=["as_of"]) if write else out


def _two_dates(lg: League, d1: dt.date, d2: dt.date):
    s = _scored_as_of(lg, [d1, d2], materialize=True)
    scores = s.scores
    return scores.where(F.col("as_of") == d1), scores.where(F.col("as_of") == d2)


def band_changes(spark: SparkSession, data_dir: str, d1: dt.date = HISTORY_FROM, d2: dt.date = HISTORY_TO) -> DataFrame:
    lg = League(spark, data_dir)
    a, b = _two_dates(lg, d1, d2)
    a = scoring.banded(a, lg.rules).select("category", "team", "area", F.col("score").alias("score_from"), F.col("band").alias("band_from"))
    b = scoring.banded(b, lg.rules).select("category", "team", "area", F.col("score").alias("score_to"), F.col("band").alias("band_to"))
    return a.join(b, on=["category", "team", "area"]).where(F.col("band_from") != F.col("band_to")).select(
        "category", "team", "area", "score_from", "band_from", "score_to", "band_to"
    )


def leader_history(spark: SparkSession, data_dir: str, first: dt.date = HISTORY_FROM, last: dt.date = HISTORY_TO) -> DataFrame:
    lg = League(spark, data_dir)
    s = _scored_as_of(lg, history.date_range(first, last))
    return compare.top_k(s.scores, lg.fmap, pop=("as_of",), k=lg.rules.leaders_k)


def score_movers(
    spark: SparkSession, data_dir: str, d1: dt.date = HISTORY_FROM, d2: dt.date = HISTORY_TO, k: int = MOVERS_K
) -> DataFrame:
    lg = League(spark, data_dir)
    a, b = _two_dates(lg, d1, d2)
    return history.movers(a, b, k)


FORM_DAYS = 7


def recent_form(spark: SparkSession, data_dir: str, as_of: dt.date = HISTORY_TO, days: int = FORM_DAYS) -> DataFrame:
    """Each team's production over the last ``days`` days: change of its season-to-date totals."""
    lg = League(spark, data_dir)
    return history.recent_form(backfill_merged(lg), as_of, days)


def daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each team produced per game date, from the season-to-date totals of the merged tables."""
    return history.daily_production(backfill_merged(League(spark, data_dir)))
