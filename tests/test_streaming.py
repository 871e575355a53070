"""Streaming jobs over a feed split into several files, with a stop, a restart and replayed lines.

The final state must equal the batch result whatever the micro-batches.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from pennant import spec
from pennant.operators import conform, merge
from pennant.plans.league import League
from pennant.streaming import feed_stream as fs
from pennant.streaming.snapshots import Snapshots


@pytest.fixture(scope="module")
def league_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def feed_parts(spark, league_dir):
    """The feed split by seq into four files, plus a fifth that re-delivers some lines late."""
    feed = League(spark, league_dir).feed
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bounds = feed.select(F.percentile_approx("seq", [0.25, 0.5, 0.75], 1000)).first()[0]
    cuts = [None, *bounds, None]
    parts = []
    for i in range(4):
        cond = F.lit(True)
        if cuts[i] is not None:
            cond = cond & (F.col("seq") > cuts[i])
        if cuts[i + 1] is not None:
            cond = cond & (F.col("seq") <= cuts[i + 1])
        parts.append(feed.where(cond))
    # re-delivered lines: copies of early lines arriving after everything else
    parts.append(feed.where(F.col("seq") % 7 == 0).where(F.col("seq") <= bounds[0]))
    return folder, parts


def _stage(parts, folder, upto):
    for i in range(upto):
        target = os.path.join(folder, f"part-{i}")
        if not os.path.exists(target):
            parts[i].coalesce(1).write.parquet(target)


def _stream(spark, folder):
    return fs.read_feed_stream(spark, folder + "/*", max_files_per_trigger=1)


def _finish(q):
    q.awaitTermination()
    assert q.exception() is None


def test_each_micro_batch_adds_to_both_sinks_once(spark):
    # lines made up for the test: one valid, one without a team, one with an unreadable date
    rows = [{"seq": 1, "table_name": "hit", "team": "A", "date": "2025-05-01", "H": " 7"}, {"seq": 2, "table_name": "hit", "team": " ", "date": "2025-05-01"}, {"seq": 3, "table_name": "run", "team": "B", "date": "soon"}]
    folder, paths = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    paths = fs.StreamPaths(paths)
    lines = spark.createDataFrame([tuple(r.get(c) for c in spec.FEED_SCHEMA.fieldNames()) for r in rows], spec.FEED_SCHEMA)
    for part in range(2):  # the second delivers the same lines again
        lines.coalesce(1).write.parquet(f"{folder}/part-{part}")
        _finish(fs.stream_quarantine(spark, _stream(spark, folder), paths))
    for sink in ("quarantine", "valid"):
        assert list(Snapshots(spark, paths.table(sink)).versions()) == [0, 1]
    assert sorted((r.seq, r.reason) for r in fs.read_quarantine(spark, paths).collect()) == [(2, "bad_team"), (3, "bad_date")]
    assert [(r.seq, r.H) for r in fs.read_valid_lines(spark, paths).collect()] == [(1, " 7")] * 2


def test_score_history_equals_batch_replays_also_after_a_stop(spark, league_dir):
    lg = League(spark, league_dir)
    days = [d[0] for d in lg.feed.select(F.to_date("fetched_at").alias("d")).distinct().orderBy("d").collect()][:4]
    feed = lg.feed.where(F.to_date("fetched_at") <= days[-1])
    paths = fs.StreamPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    folders = fs.split_by_arrival(spark, feed, paths.table("arrivals"))
    assert len(folders) == 4
    fs.stream_history(spark, folders[:2], lg.stored_rows, paths)
    fs.stream_history(spark, folders, lg.stored_rows, paths)
    got = fs.read_score_history(spark, paths, lg.fmap, lg.rules).collect()
    assert {r["arrival_date"] for r in got} == set(days)
    for day in (days[0], days[3]):
        arrived = conform.valid_lines(conform.conform_feed(lg.feed.where(F.to_date("fetched_at") <= day)))
        want = lg.scored_from(merge.merge_rows(lg.stored_rows, arrived)).scores
        assert oracle.diff([tuple(r)[1:] for r in got if r["arrival_date"] == day], [tuple(r) for r in want.collect()]) == ""


def test_a_busy_day_of_arrivals_lies_in_several_files(spark, league_dir, monkeypatch):
    monkeypatch.setattr(fs, "LINES_PER_FILE", 100)
    feed = League(spark, league_dir).feed
    day = feed.groupBy(F.to_date("fetched_at").alias("d")).count().orderBy(F.desc("count")).first()
    (folder,) = fs.split_by_arrival(spark, feed.where(F.to_date("fetched_at") == day["d"]), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/arrivals")
    lines = spark.read.parquet(folder).groupBy(F.input_file_name()).count().collect()
    assert len(lines) > 1 and max(r["count"] for r in lines) <= 100 and sum(r["count"] for r in lines) == day["count"]


def test_latest_rows_of_all_tables_keep_rows_without_a_date(spark):
    # rows made up for the test
    rows = [("hit", "A", None, 9), ("hit", "A", "2025-05-01", 1), ("hit", "A", "2025-05-01", 2), ("run", "A", None, None)]
    given = spark.createDataFrame(rows, "table_name string, team string, date string, H long").withColumn("date", F.col("date").cast("date"))
    given = given.select("table_name", "team", "date", F.lit(None).cast("long").alias("seq"), *[F.col(m) if m == "H" else F.lit(None).cast(spec.METRIC_TYPES[m]).alias(m) for m in spec.METRICS])
    got = merge.ranked_rows(merge.latest_ranked(given)).select("table_name", "team", F.col("date").cast("string"), "H").collect()
    assert sorted(map(tuple, got)) == [("hit", "A", "2025-05-01", 2), ("run", "A", None, None)]


def test_replaying_lines_changes_nothing(spark, league_dir):
    lg = League(spark, league_dir)
    once = merge.keep_last_arrival(lg.valid_feed)
    twice = merge.keep_last_arrival(lg.valid_feed.unionByName(lg.valid_feed.where(F.col("seq") % 3 == 0)))
    assert oracle.diff([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()]) == ""
    merged = merge.merge_rows(lg.stored_rows, lg.feed_winners)
    again = merge.merge_rows(
        merged.select("table_name", "team", "date", *[c for c in merged.columns if c not in ("table_name", "team", "date")]),
        lg.feed_winners,
    )
    assert oracle.diff([tuple(r) for r in again.collect()], [tuple(r) for r in merged.collect()]) == ""


def test_conformed_feed_is_the_same_under_repartitioning(spark, league_dir):
    lg = League(spark, league_dir)
    a = conform.conform_feed(lg.feed)
    b = conform.conform_feed(lg.feed.repartition(13, "team"))
    assert oracle.diff([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()]) == ""
