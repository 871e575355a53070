"""Feed jobs: conforming, quarantining and auditing the raw statistics feed.

The feed is the largest input.  Jobs read it with its declared schema, so
only the referenced columns leave the Parquet scan, and they never collect it:
de-duplication of re-delivered copies is a hash shuffle on ``seq`` (spread
evenly whatever the team skew), and per-key reductions pre-aggregate in every
task.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant import spec
from pennant.operators import audit, conform, merge
from pennant.plans.league import League
from pennant.sources.outputs import publish

FETCH_START = dt.date(2025, 10, 2)
FETCH_END = dt.date(2025, 10, 5)


def conform_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return League(spark, data_dir).conformed_feed


def quarantine_feed_rows(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Unusable lines with the reason, written to their own table."""
    q = conform.quarantine(League(spark, data_dir).feed)
    return publish(spark, q, "quarantine") if write else q


def normalize_team_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.team_keys(League(spark, data_dir).feed)


def coerce_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.metric_values(League(spark, data_dir).feed)


def date_text_prefilter(start: dt.date, end: dt.date):
    """A necessary condition on the raw date text that Parquet can push down.

    Every readable date starts with 'YYYY-MM-DD', so a line dated in
    [start, end] has text in [start, end + one day) in string order.
    """
    upper = end + dt.timedelta(days=1)
    return (F.col("date") >= F.lit(start.isoformat())) & (F.col("date") < F.lit(upper.isoformat()))


def fetch_between(feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Valid conformed lines dated within [start, end], one per seq, nothing else de-duplicated."""
    rows = conform.valid_lines(conform.conform_feed(feed.where(date_text_prefilter(start, end))))
    return rows.where(F.col("date").between(F.lit(start), F.lit(end)))


def fetch_between_dates(spark: SparkSession, data_dir: str, start: dt.date = FETCH_START, end: dt.date = FETCH_END) -> DataFrame:
    rows = fetch_between(League(spark, data_dir).feed, start, end)
    return rows.select("seq", "table_name", "team", "date", *spec.METRICS)


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    best = League(spark, data_dir).feed_winners
    return best.select("table_name", "team", "date", "seq", *spec.METRICS)


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of every daily table stacked with the valid feed lines, marked by origin."""
    lg = League(spark, data_dir)
    feed = conform.valid_lines(lg.conformed_feed)
    return merge.stack_rows(lg.stored_rows, feed)


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.sorted_by_date(League(spark, data_dir).stored["hit"])


def late_row_report(spark: SparkSession, data_dir: str, days_back: int = 3) -> DataFrame:
    return audit.late_lines(conform.valid_lines(League(spark, data_dir).conformed_feed), days_back)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_deliveries(League(spark, data_dir).feed.select("batch_id", "seq"))


def revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.revision_log(conform.valid_lines(League(spark, data_dir).conformed_feed))


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.batch_manifest(League(spark, data_dir).conformed_feed)


def feed_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.value_quality(League(spark, data_dir).feed.dropDuplicates(["seq"]))


def stored_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.stored_profile(League(spark, data_dir).stored)


#: Session setting with the teams to offer while no stored table has any: a JSON array of names.
DEFAULT_TEAMS = "spark.pennant.defaultTeams"


def team_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The teams a user can pick, from the stored tables or else from the session's settings."""
    return audit.team_options(League(spark, data_dir).stored, default=json.loads(spark.conf.get(DEFAULT_TEAMS, "[]")))


def reconcile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team and game date on which the stored tables disagree with the feed's latest word."""
    lg = League(spark, data_dir)
    return audit.disagreements(merge.reduce_stored(lg.stored_rows.where("date IS NOT NULL")), lg.feed_winners)
