"""Plan shape: no Python in the hot path, pushdown to the scan, no single-task exchanges when scoring."""

import json
import os

import pytest

from jobs import job
from pennant import spec
from pennant.operators import merge
from pennant.plans import scorecard_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PLANNED = [
    "conform_feed_rows",
    "dedupe_keep_last",
    "revision_log",
    "batch_manifest",
    "category_metric_rows",
    "minmax_scale_metrics",
    "entity_vs_benchmark",
    "radar_points",
    "diagnose_weak_metrics",
    "finding_lines",
    "advice_by_band",
    "band_changes",
    "leader_history",
    "score_movers",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def league_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plan(spark, league_dir, name):
    plan = _plan(job(name)(spark, league_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scores_need_no_single_partition_exchange(spark, league_dir):
    plan = _plan(scorecard_jobs.build_scorecard(spark, league_dir, write=False))
    assert "SinglePartition" not in plan
    assert "BroadcastHashJoin" in plan


def test_feed_lines_are_dealt_before_they_are_sorted(spark):
    """So a task sorts its share of the shuffle, however much it has read."""
    keys = spark.createDataFrame([("hit", "A", None, 1)], "table_name string, team string, date date, seq long")
    lines = keys.selectExpr("*", *[f"'1' AS {m}" for m in spec.METRICS])
    plan = _plan(merge.keep_last_arrival(lines))
    assert "Sort" in plan and plan.rindex("Sort") < plan.rindex("Exchange")


def test_date_range_reaches_the_feed_scan(spark, league_dir):
    plan = _plan(job("fetch_between_dates")(spark, league_dir))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "stat_feed" in line]
    assert scan and "PushedFilters: [" in scan[0] and "date" in scan[0].split("PushedFilters")[1]


def test_report_export_parses_back_to_the_report(spark, league_dir):
    exported = {r["team"]: json.loads(r["report"]) for r in job("export_reports_json")(spark, league_dir).collect()}
    report = scorecard_jobs.team_report(spark, league_dir, write=False).collect()
    assert set(exported) == {r["team"] for r in report}
    for r in report:
        cat = exported[r["team"]]["categories"][r["category"]]
        assert cat["main"] == list(r["advice"])
        assert cat["warnings"] == list(r["warnings"])
        assert [d["metric"] for d in cat["detail"]] == [d["metric"] for d in r["details"]]


def test_single_team_report_equals_its_rows_of_the_full_report(spark, league_dir):
    full = scorecard_jobs.team_report(spark, league_dir, write=False)
    team = full.select("team").orderBy("team").first()["team"]
    one = scorecard_jobs.single_team_report(spark, league_dir, team=f"  {team} ")
    assert sorted(map(str, one.collect())) == sorted(map(str, full.where(full.team == team).collect()))
