"""Jobs whose result SQL does not state exactly: checked by bounds, laws and brute force."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from pennant import spec
from pennant.operators import conform, merge
from pennant.plans import refresh_jobs, scorecard_jobs
from pennant.plans.league import League
from pennant.sources.bootstrap import load_with_fallback
from pennant.spec import RefreshRules


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_approx_quartiles_are_actual_values_within_the_rank_bound(spark, odd):
    lg = League(spark, odd)
    s = lg.scored
    approx = {(r["category"], r["metric"]): r for r in scorecard_jobs.metric_quartiles_approx(spark, odd).collect()}
    rows = s.category_rows.collect()
    assert approx
    for (cat, metric), q in approx.items():
        values = sorted(
            float(r[metric]) for r in rows if r["category"] == cat and r[metric] is not None and not math.isnan(float(r[metric]))
        )
        n = len(values)
        for p, got in zip((0.25, 0.5, 0.75), (q["q1"], q["q2"], q["q3"])):
            if n == 0:
                assert got is None
                continue
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (cat, metric, got)
            target = math.ceil(p * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (cat, metric, p)


def test_approx_findings_are_a_diagnosis_of_the_same_shape(spark, odd):
    exact = scorecard_jobs.diagnose_weak_metrics(spark, odd)
    approx = scorecard_jobs.approx_weak_metric_zones(spark, odd)
    assert approx.columns == exact.columns
    keys = ["category", "team", "area", "metric_pos"]
    assert approx.groupBy(*keys).count().where("count > 1").count() == 0
    assert approx.where(~F.col("zone").isin("below", "bottom")).count() == 0


def test_catch_up_of_one_day_equals_one_refresh(spark, odd):
    day = dt.date(2025, 10, 5)
    one = refresh_jobs.catch_up_refresh(spark, odd, first=day, last=day)
    ref = refresh_jobs.refresh_incremental(spark, odd, as_of=day)
    assert oracle.diff([tuple(r) for r in one.collect()], [tuple(r) for r in ref.collect()]) == ""


def test_rows_stay_as_they_are_when_nothing_is_due(spark, odd):
    result = refresh_jobs.refresh_result(spark, odd, dt.date(2025, 7, 1), RefreshRules(days_back=-1))
    stored = League(spark, odd).stored_rows
    assert not result.due and result.merged.count() == stored.count() > stored.distinct().count()


def test_typed_source_is_asked_once_and_keeps_to_declared_columns(spark, odd):
    asked, day = [], dt.date(2025, 10, 4)

    def tables_between(start, end):
        asked.append((start, end))
        return {
            "run": spark.createDataFrame([(" New Team ", day, 4), ("New Team", day, 3)], "team string, date date, SB long"),
            "hit": spark.createDataFrame([("New Team", day, 1, 2, 3, "x")], "team string, date date, AB long, HR long, H long, extra string"),
            "unheard_of": spark.createDataFrame([(1,)], "x int"),
        }

    before = refresh_jobs.refresh_result(spark, odd, dt.date(2025, 7, 1), RefreshRules(days_back=-1)).merged
    got = refresh_jobs.refresh_from_source(spark, odd, tables_between)
    assert asked == [(dt.date(2025, 10, 2), dt.date(2025, 10, 5))]
    new = {r["table_name"]: (r["SB"], r["CS"], r["H"], r["HR"], r["AB"]) for r in got.where("team = 'New Team'").collect()}
    assert new == {"run": (4, None, None, None, None), "hit": (None, None, 3, 2, 1)}
    assert got.count() == before.dropDuplicates(["table_name", "team", "date"]).count() + 2
    refresh_jobs.refresh_from_source(spark, odd, tables_between, rules=RefreshRules(days_back=-1))
    assert len(asked) == 1  # nothing due, nothing asked
    assert refresh_jobs.refresh_from_source(spark, odd, lambda a, b: {}).count() == got.count() - 2


def test_bootstrap_falls_back_from_primary_to_seed_to_empty(spark, odd):
    primary = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    seed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    hit = spark.read.parquet(os.path.join(odd, "hit_daily.parquet"))
    hit.limit(5).write.parquet(os.path.join(seed, "hit_daily.parquet"))
    spark.createDataFrame([], spec.stored_schema("run")).write.parquet(os.path.join(primary, "run_daily.parquet"))
    seeded = load_with_fallback(spark, primary, seed, "hit")
    assert seeded.count() == 5
    assert os.path.exists(os.path.join(primary, "hit_daily.parquet"))  # the seed was saved as the primary
    assert load_with_fallback(spark, primary, seed, "run").count() == 0  # an empty primary still wins
    empty = load_with_fallback(spark, primary, seed, "def")
    assert empty.count() == 0 and empty.columns == ["table_name", "team", "date", *spec.METRICS]


def test_report_flattens_back_to_findings_and_warnings(spark, odd):
    report = scorecard_jobs.team_report(spark, odd, write=False)
    pop = {r["team"] for r in report.select("team").distinct().collect()}
    flat_details = sorted(
        (r["category"], r["team"], d["area"], d["metric"]) for r in report.collect() for d in r["details"]
    )
    findings = sorted(
        (r["category"], r["team"], r["area"], r["metric"])
        for r in scorecard_jobs.diagnose_weak_metrics(spark, odd).collect()
        if r["team"] in pop
    )
    assert flat_details == findings
    flat_warn = sorted((r["category"], r["team"], w) for r in report.collect() for w in r["warnings"])
    warns = sorted(
        (r["category"], r["team"], r["area"]) for r in scorecard_jobs.risk_warnings(spark, odd).collect() if r["team"] in pop
    )
    assert flat_warn == warns
    per_team = report.groupBy("team").count().collect()
    assert all(r["count"] == 4 for r in per_team)


def test_positions_do_not_depend_on_reused_exchanges(spark, odd):
    from pennant.plans import feed_jobs

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        pos = [r["pos"] for r in feed_jobs.sort_by_date(spark, odd).select("pos").collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(pos) == list(range(1, len(pos) + 1))


def test_one_teams_report_equals_its_rows_of_the_full_report(spark, odd):
    full = scorecard_jobs.team_report(spark, odd, write=False)
    team = full.select("team").orderBy("team").first()["team"]
    want = [tuple(r) for r in full.where(F.col("team") == team).collect()]
    got = [tuple(r) for r in scorecard_jobs.single_team_report(spark, odd, f" {team}\t").collect()]
    assert sorted(map(str, got)) == sorted(map(str, want)) != []


def test_one_tables_jobs_read_only_that_table(spark, odd):
    assert {os.path.basename(f) for f in scorecard_jobs.latest_row_per_team(spark, odd, "hit").inputFiles()} == {"hit_daily.parquet"}
    pitching = scorecard_jobs.merge_pitching_tables(spark, odd).inputFiles()
    assert {os.path.basename(f) for f in pitching} == {"pitch1_daily.parquet", "pitch2_daily.parquet"}


def test_merge_prefers_feed_then_highest_seq_then_last_metrics(spark):
    day = dt.date(2025, 8, 1)
    stored = conform.stored_rows(
        {
            "run": spark.createDataFrame(
                [("A", day, 1, 0), ("B", day, 2, 1), ("B", day, 2, None), (" B ", day, 1, 9)], spec.stored_schema("run")
            )
        }
    )
    feed = spark.createDataFrame(
        [("run", "A", day, 5, 3, None)], "table_name string, team string, date date, seq long, SB long, CS long"
    )
    feed = feed.select("table_name", "team", "date", "seq", *[
        (F.col(m) if m in ("SB", "CS") else F.lit(None).cast(spec.METRIC_TYPES[m])).alias(m) for m in spec.METRICS
    ])
    rows = {r["team"]: (r["SB"], r["CS"]) for r in merge.merge_rows(stored, feed).collect()}
    assert rows == {"A": (3, None), "B": (2, 1)}


def test_a_csv_primary_with_an_unreadable_date_loads(spark):
    primary = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(primary, "run_daily"), "w") as fh:
        fh.write("team,date,SB,CS\nA,TBD,4,x\nB,2025-08-01,5,1\n")
    rows = load_with_fallback(spark, primary, None, "run", fmt="csv").select("team", "date", "SB", "CS").orderBy("team")
    assert [tuple(r) for r in rows.collect()] == [("A", None, 4, None), ("B", dt.date(2025, 8, 1), 5, 1)]


def test_default_teams_come_from_the_settings(spark):
    from pennant.plans import feed_jobs

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in spec.TABLES:
        spark.createDataFrame([], spec.stored_schema(t)).write.parquet(os.path.join(folder, f"{spec.stored_name(t)}.parquet"))
    assert feed_jobs.team_options(spark, folder).isEmpty()
    spark.conf.set(feed_jobs.DEFAULT_TEAMS, '["Zed", "Ann, Inc."]')
    try:
        assert [tuple(r) for r in feed_jobs.team_options(spark, folder).orderBy("pos").collect()] == [(1, "Zed"), (2, "Ann, Inc.")]
    finally:
        spark.conf.unset(feed_jobs.DEFAULT_TEAMS)


def test_corrupt_primary_is_treated_as_missing_and_left_in_place(spark, odd):
    primary = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    seed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(os.path.join(odd, "def_daily.parquet")).limit(3).write.parquet(os.path.join(seed, "def_daily.parquet"))
    bad = os.path.join(primary, "def_daily.parquet")
    with open(bad, "wb") as fh:
        fh.write(b"made-up bytes that are not Parquet" * 10)  # a deliberately corrupted file for the test
    rows = load_with_fallback(spark, primary, seed, "def")
    assert rows.count() == 3
    with open(bad, "rb") as fh:
        assert fh.read().startswith(b"made-up bytes")


def test_a_later_snapshot_for_a_date_replaces_the_earlier_for_readers(spark):
    from pennant.sources.outputs import publish_snapshot, read_snapshot

    day = dt.date(2025, 10, 5)
    first = spark.createDataFrame([("a", 1.0)], "team string, score double")
    second = spark.createDataFrame([("a", 2.0), ("b", 3.0)], "team string, score double")
    publish_snapshot(spark, first, "test-snapshots", day)
    got = publish_snapshot(spark, second, "test-snapshots", day)
    assert sorted(map(tuple, got.collect())) == [("a", 2.0), ("b", 3.0)]
    assert sorted(map(tuple, read_snapshot(spark, "test-snapshots", day).collect())) == [("a", 2.0), ("b", 3.0)]
