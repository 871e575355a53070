"""Jobs that compare tables or populations, and supplier scorecards, against plain Python."""

import collections
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

import oracle
from pennant import spec
from pennant.operators import diagnose, history
from pennant.operators.quantiles import select_quantiles
from pennant.plans import history_jobs, refresh_jobs, scorecard_jobs, supplier_jobs
from pennant.plans.league import League, Scored


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def rows_of(spark, table, rows, *columns):
    df = spark.createDataFrame([(table, *r) for r in rows], "table_name string, team string, date date, " + ", ".join(f"{c} {spec.METRIC_TYPES[c].simpleString()}" for c in columns))
    return df.select("table_name", "team", "date", *[F.col(m) if m in columns else F.lit(None).cast(t).alias(m) for m, t in spec.METRIC_TYPES.items()])


def test_outs_and_gaps_in_daily_production(spark):
    day = lambda n: dt.date(2025, 5, n)
    rows = [("A", day(1), 12.1), ("A", day(2), None), ("A", day(4), 13.0), ("A", day(5), 12.2), ("A", day(6), 14.3), ("A", day(7), -1.0), ("A", None, 99.0), ("B", day(3), 1450.2), ("a", day(3), 0.0)]
    got = history.daily_production(rows_of(spark, "pitch1", rows, "IP")).orderBy("team", "date").collect()
    assert [(r["team"], r["outs"], r["fell"]) for r in got] == [
        ("A", 37, False), ("A", None, False), ("A", 2, False), ("A", -1, True), ("A", None, False), ("A", None, False), ("B", 4352, False), ("a", 0, False),
    ]


def test_daily_production_adds_up_to_the_last_total(spark, odd):
    merged = [r for r in refresh_jobs.backfill_merged(League(spark, odd)).collect() if r["date"]]
    last, made = {}, collections.Counter()
    for r in sorted(merged, key=lambda r: r["date"]):
        last |= {(r["table_name"], r["team"], m): r[m] for m in ("H", "HR", "AB", "SB", "CS", "QS", "SV", "HLD", "E", "A") if r[m] is not None}
    got = history_jobs.daily_production(spark, odd).collect()
    for r in got:
        values = {m: r[m] for m in ("H", "HR", "AB", "SB", "CS", "outs", "QS", "SV", "HLD", "E", "A") if r[m] is not None}
        assert r["fell"] == any(v < 0 for v in values.values())
        made.update({(r["table_name"], r["team"], m): v for m, v in values.items() if m != "outs"})
    assert len(got) == len(merged) and dict(made) == last


def test_report_changes_are_the_findings_of_one_side(spark, odd):
    lg = League(spark, odd)
    after = lg.scored_from(refresh_jobs.refresh_result(spark, odd).merged.select(*refresh_jobs.ROW_COLUMNS), "exact")
    found = lambda df: {tuple(r) for r in df.select("category", "team", "area", "metric_pos").collect()}
    old, new = found(scorecard_jobs.diagnose_weak_metrics(spark, odd)), found(diagnose.weak_metrics(after.carded, after.card, lg.metric_info))
    got = refresh_jobs.report_changes(spark, odd).collect()
    assert {tuple(r)[:4]: r["status"] for r in got} == {**dict.fromkeys(new - old, "new"), **dict.fromkeys(old - new, "resolved")}
    scores = {tuple(r)[:3]: r["score"] for r in lg.scored.scores.select("category", "team", "area", "score").collect()}
    assert all(r["score_before"] == pytest.approx(scores.get(tuple(r)[:3])) for r in got)


def test_swapping_the_sides_swaps_the_statuses(spark, odd):
    lg = League(spark, odd)
    late = refresh_jobs.backfill_merged(lg)

    def changes(before, after):
        rows = before.withColumn("after", F.lit(False)).unionByName(after.withColumn("after", F.lit(True)))
        s = Scored(rows, lg.fmap, lg.rules, "exact", keys=("after", "team"))
        return {tuple(r)[:4]: r["status"] for r in diagnose.finding_changes(s.carded, s.card).collect()}

    one, other = changes(lg.stored_rows, late), changes(late, lg.stored_rows)
    assert one and other == {k: {"new": "resolved", "resolved": "new"}[v] for k, v in one.items()}


SUPPLIER_SQL = """
SELECT CAST(l_suppkey AS BIGINT), sum(l_extendedprice) FILTER (isfinite(l_extendedprice)), sum(l_quantity) FILTER (isfinite(l_quantity)),
  avg(l_discount) FILTER (isfinite(l_discount)), avg(CAST(l_returnflag = 'R' AS INT)), avg(CAST(l_linestatus = 'O' AS INT)), count(*), count(DISTINCT l_partkey)
FROM lineitem WHERE l_suppkey IS NOT NULL GROUP BY 1"""


def test_supplier_report_equals_plain_scoring(spark, odd):
    metrics = {r[0]: r[1:] for r in oracle.duck(odd).execute(SUPPLIER_SQL).fetchall()}
    areas = collections.defaultdict(list)
    for category, area, pos, metric, _, inverse in supplier_jobs.SUPPLIER_AREAS:
        areas[category, area, pos].append((supplier_jobs.SUPPLIER_METRICS.index(metric), inverse))
    scores = collections.defaultdict(dict)
    for s, values in metrics.items():
        for area, parts in areas.items():
            scaled = []
            for i, inverse in parts:
                column = [v[i] for v in metrics.values() if v[i] is not None]
                x = None if values[i] is None else (values[i] - min(column)) / (max(column) - min(column))
                scaled += [] if x is None else [1 - x if inverse else x]
            scores[area][s] = sum(scaled) / len(scaled) if scaled else 0.5
    got = {(r["category"], r["area"], r["area_pos"], r["supplier"]): r for r in supplier_jobs.supplier_report(spark, odd).collect()}
    assert len(got) == 4 * len(metrics)
    for area, by_supplier in scores.items():
        first = next(v for a, v in scores.items() if a[0] == area[0] and a[2] == 1)
        leaders = sorted(first, key=lambda s: (-round(first[s], 12), s))[:3]
        for s, score in by_supplier.items():
            r = got[*area, s]
            rest = by_supplier.values() if s in leaders else [by_supplier[x] for x in leaders]
            assert (r["score"], r["benchmark_score"]) == (pytest.approx(score), pytest.approx(sum(rest) / len(rest)))
            assert r["at_risk"] == (score < 0.3) and (not r["weak_metrics"] or score < 0.4)


def test_selected_quantiles_equal_percentile(spark):
    rnd = random.Random(8)
    rows = [("even", rnd.random()) for _ in range(5000)] + [("ties", float(rnd.randrange(4))) for _ in range(3001)]
    rows += [("wide", rnd.choice([-1, 1]) * 10 ** rnd.uniform(-300, 308)) for _ in range(500)] + [("one", 7.0), ("two", 1.0), ("two", 2.0), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    shares = (0.25, 0.5, 0.75)
    got = {r[0]: r[1] for r in select_quantiles(df, ["k"], "v", shares).collect()}
    want = {r[0]: r[1] for r in df.groupBy("k").agg(F.percentile("v", F.array(*map(F.lit, shares)))).collect()}
    assert want.pop("none") is None and got == want


def test_quartiles_are_the_same_by_either_way(spark, odd):
    lg = League(spark, odd)
    ways = [lg.scored_from(lg.stored_rows, way) for way in ("exact", "selected")]
    one, other = ([tuple(r) for r in diagnose.quartiles(s.stats, s.card).collect()] for s in ways)
    assert oracle.diff(one, other) == "" and one
