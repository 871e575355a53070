"""Scoring, comparison and diagnosis on a small hand-worked league.

Areas in order: offense [H, HR, OPS], contact [H, AB], power [HR],
prevention [ERA] (lower is better), ghost [OPS].  OPS is not a column, AB is
constant with one null, and some HR values are missing.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pennant import spec
from pennant.operators import compare, conform, diagnose, merge, scoring
from pennant.operators.config import FeatureMap

CATS = {"league": ["hit", "pitch1"]}
FM_ROWS = [
    ("league", "offense", 1, "H", 1, False),
    ("league", "offense", 1, "HR", 2, False),
    ("league", "offense", 1, "OPS", 3, False),
    ("league", "contact", 2, "H", 1, False),
    ("league", "contact", 2, "AB", 2, False),
    ("league", "power", 3, "HR", 1, False),
    ("league", "prevention", 4, "ERA", 1, True),
    ("league", "ghost", 5, "OPS", 1, False),
]
TEAMS = [
    ("A", 12, 4, 36, 6.0),
    ("B", 10, None, 36, 2.0),
    ("C", 8, 2, 36, 3.0),
    ("D", 6, 1, None, 5.0),
    ("E", 4, None, 36, 4.0),
    ("F", 7, 0, 36, 2.5),
]
EXPECTED = {
    "A": [1.0, 0.75, 1.0, 0.0, 0.5],
    "B": [0.75, 0.625, 0.5, 1.0, 0.5],
    "C": [0.5, 0.5, 0.5, 0.75, 0.5],
    "D": [0.25, 0.375, 0.25, 0.25, 0.5],
    "E": [0.0, 0.25, 0.5, 0.5, 0.5],
    "F": [0.1875, 0.4375, 0.0, 0.875, 0.5],
}
AREAS = ["offense", "contact", "power", "prevention", "ghost"]


@pytest.fixture(scope="module")
def league(spark):
    day = dt.date(2025, 8, 1)
    hit = spark.createDataFrame([(t, day, h, hr, ab) for t, h, hr, ab, _ in TEAMS], spec.stored_schema("hit"))
    p1 = spark.createDataFrame([(t, day, era, None, None) for t, *_, era in TEAMS], spec.stored_schema("pitch1"))
    rows = conform.stored_rows({"hit": hit, "pitch1": p1})
    fmap = FeatureMap(FM_ROWS, CATS)
    cat_rows = merge.category_rows(merge.current_rows(rows), category_tables=CATS)
    stats = scoring.population_stats(cat_rows, fmap, quartiles="exact")
    carded = scoring.with_stats(cat_rows, stats)
    card = scoring.Card(fmap)
    scores = scoring.area_scores(carded, card)
    info = spark.createDataFrame([], spec.METRIC_INFO_SCHEMA)
    return dict(fmap=fmap, stats=stats, carded=carded, card=card, scores=scores, info=info)


def test_area_scores(league):
    got = {}
    for r in league["scores"].collect():
        got.setdefault(r["team"], {})[r["area"]] = r["score"]
    for team, want in EXPECTED.items():
        assert [got[team][a] for a in AREAS] == pytest.approx(want), team


def test_quartiles(league):
    q = {r["metric"]: (r["q1"], r["q2"], r["q3"]) for r in diagnose.quartiles(league["stats"], league["card"]).collect()}
    assert q["H"] == pytest.approx((6.25, 7.5, 9.5))
    assert q["HR"] == pytest.approx((0.75, 1.5, 2.5))
    assert q["AB"] == pytest.approx((36, 36, 36))
    assert q["ERA"] == pytest.approx((2.625, 3.5, 4.75))


def test_leaders_and_means(league):
    scores, fmap = league["scores"], league["fmap"]
    leaders = compare.top_k(scores, fmap, k=3)
    assert [r["team"] for r in leaders.orderBy("rank").collect()] == ["A", "B", "C"]
    lm = {r["area"]: r["mean_score"] for r in compare.leader_means(scores, leaders).collect()}
    assert [lm[a] for a in AREAS] == pytest.approx([0.75, 0.625, 0.666667, 0.583333, 0.5], abs=1e-6)
    om = {r["area"]: r["mean_score"] for r in compare.overall_means(scores).collect()}
    assert [om[a] for a in AREAS] == pytest.approx([0.447917, 0.489583, 0.458333, 0.5625, 0.5], abs=1e-6)


def test_findings_warnings_and_summary(league):
    findings = diagnose.weak_metrics(league["carded"], league["card"], league["info"]).collect()
    assert len(findings) == 13
    d = sorted((r["area"], r["metric"], r["zone"]) for r in findings if r["team"] == "D")
    assert d == sorted(
        [
            ("offense", "H", "bottom"),
            ("offense", "HR", "below"),
            ("contact", "H", "bottom"),
            ("contact", "AB", "bottom"),
            ("power", "HR", "below"),
            ("prevention", "ERA", "bottom"),
        ]
    )
    ab = [r for r in findings if r["team"] == "D" and r["metric"] == "AB"][0]
    assert ab["value"] is None and ab["description"] == "AB needs improvement"
    warnings = diagnose.risk_warnings(league["carded"], league["card"]).collect()
    assert len(warnings) == 8
    by = {(r["team"], r["area"]): (r["metric"], r["value"]) for r in warnings}
    assert by[("A", "prevention")] == ("ERA", 6.0)
    assert by[("D", "power")] == ("HR", 1.0)
    assert by[("D", "offense")] == (None, None)
    summary = {r["team"]: (r["at_risk"], r["areas"]) for r in diagnose.warning_summary(league["scores"], league["card"]).collect()}
    assert summary == {"A": (1, 5), "D": (3, 5), "E": (2, 5), "F": (2, 5)}


def test_bands_on_the_cuts(league):
    bands = {
        r["team"]: r["band"]
        for r in scoring.banded(league["scores"]).where(F.col("area") == "offense").collect()
    }
    assert bands == {"A": "high", "B": "high", "C": "mid_high", "D": "mid_low", "E": "low", "F": "low"}


def test_rescaling_a_metric_changes_no_score(spark, league):
    fmap = league["fmap"]
    day = dt.date(2025, 8, 1)
    hit = spark.createDataFrame([(t, day, h * 7, hr, ab) for t, h, hr, ab, _ in TEAMS], spec.stored_schema("hit"))
    p1 = spark.createDataFrame([(t, day, era * 3 + 1, None, None) for t, *_, era in TEAMS], spec.stored_schema("pitch1"))
    cat_rows = merge.category_rows(merge.current_rows(conform.stored_rows({"hit": hit, "pitch1": p1})), category_tables=CATS)
    carded = scoring.with_stats(cat_rows, scoring.population_stats(cat_rows, fmap))
    a = sorted((r["team"], r["area"], round(r["score"], 12)) for r in scoring.area_scores(carded, scoring.Card(fmap)).collect())
    b = sorted((r["team"], r["area"], round(r["score"], 12)) for r in league["scores"].collect())
    assert a == b


def test_one_row_or_all_null_metric_scores_neutral(spark):
    fmap = FeatureMap([("league", "x", 1, "H", 1, False), ("league", "y", 2, "HR", 1, False)], CATS)
    hit = spark.createDataFrame([("solo", dt.date(2025, 8, 1), 5, None, 1)], spec.stored_schema("hit"))
    cat_rows = merge.category_rows(merge.current_rows(conform.stored_rows({"hit": hit})), category_tables=CATS)
    carded = scoring.with_stats(cat_rows, scoring.population_stats(cat_rows, fmap))
    got = {r["area"]: r["score"] for r in scoring.area_scores(carded, scoring.Card(fmap)).collect()}
    assert got == {"x": 0.5, "y": 0.5}


def test_leaders_can_be_compared_with_their_own_mean(league):
    scores, fmap = league["scores"], league["fmap"]
    leaders = compare.top_k(scores, fmap, k=3)
    own = compare.entity_vs_benchmark(scores, leaders, leaders_vs="top_k").where(F.col("team") == "A").collect()
    default = compare.entity_vs_benchmark(scores, leaders).where(F.col("team") == "A").collect()
    by_area = {r["area"]: r["benchmark_score"] for r in own}
    assert [by_area[a] for a in AREAS] == pytest.approx([0.75, 0.625, 0.666667, 0.583333, 0.5], abs=1e-6)
    assert {r["benchmark"] for r in own} == {"overall_mean"}
    by_area = {r["area"]: r["benchmark_score"] for r in default}
    assert [by_area[a] for a in AREAS] == pytest.approx([0.447917, 0.489583, 0.458333, 0.5625, 0.5], abs=1e-6)
