"""Streaming jobs run to completion over the feed folder (``availableNow``).

Each job reads the feed file(s) of a league folder as a stream, keeps its
progress in a checkpoint under a new run folder, and returns the final
content of its sink once every available line has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pennant.plans.league import League
from pennant.session import new_run_dir
from pennant.sources.outputs import publish
from pennant.sources.store import DailyStore
from pennant.streaming import feed_stream as fs

# A pattern, since a stream's path may name one file only through a pattern; it matches a folder of files as well.
FEED_FILES = "stat_feed.parque[t]"
# How much of the feed one micro-batch takes; what is left comes in the next.
BATCH_BYTES = 8 << 30


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.read_feed_stream(spark, f"{data_dir.rstrip('/')}/{FEED_FILES}", max_bytes_per_trigger=BATCH_BYTES)


def stream_dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest-arriving row per table, team and game date; written after each micro-batch."""
    paths = fs.StreamPaths(new_run_dir(spark, "stream-latest"))
    fs.finish(fs.stream_upsert(spark, _feed(spark, data_dir), paths, quarantine=False))
    return fs.read_daily(spark, paths)


def stream_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = fs.StreamPaths(new_run_dir(spark, "stream-marks"))
    fs.finish(fs.stream_marks(spark, _feed(spark, data_dir), paths))
    return fs.read_marks(spark, paths)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = fs.StreamPaths(new_run_dir(spark, "stream-quarantine"))
    fs.finish(fs.stream_quarantine(spark, _feed(spark, data_dir), paths))
    return fs.read_quarantine(spark, paths)


def _started(spark: SparkSession, data_dir: str, job: str) -> fs.StreamPaths:
    """Folders of a stream whose daily tables begin with the stored ones."""
    paths = fs.StreamPaths(new_run_dir(spark, job))
    DailyStore(spark, paths.table("daily")).start(data_dir)
    return paths


def stream_upsert_daily_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _started(spark, data_dir, "stream-upsert")
    fs.finish(fs.stream_upsert(spark, _feed(spark, data_dir), paths))
    return fs.read_daily(spark, paths).drop("seq")


def stream_refresh_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    paths = _started(spark, data_dir, "stream-scores")
    fs.finish(fs.stream_upsert(spark, _feed(spark, data_dir), paths, fmap=lg.fmap, rules=lg.rules))
    return fs.read_scores(spark, paths)


def stream_refresh_scores_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score table as it stood after each day of arrivals, one micro-batch per day."""
    lg = League(spark, data_dir)
    paths = fs.StreamPaths(new_run_dir(spark, "stream-score-history"))
    folders = fs.split_by_arrival(spark, lg.feed, paths.table("arrivals"))
    fs.stream_history(spark, folders, lg.stored_rows, paths)
    return publish(spark, fs.read_score_history(spark, paths, lg.fmap, lg.rules), "stream-score-history")
