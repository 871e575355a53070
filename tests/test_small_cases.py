"""Small hand-worked cases: upsert order, extract ranges, joins, options, ties and empty input.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pennant import spec
from pennant.operators import compare, conform, merge, scoring
from pennant.operators.config import FeatureMap

D1, D2 = dt.date(2025, 8, 1), dt.date(2025, 8, 2)


def _feed(spark, rows):
    """Feed lines (seq, table, team, date text, SB text, CS text); other columns empty."""
    full = []
    for seq, table, team, date, sb, cs in rows:
        values = {c: None for c in spec.FEED_TEXT_COLUMNS}
        values.update(team=team, date=date, SB=sb, CS=cs, note="made-up note")
        full.append((seq, 1, dt.datetime(2025, 8, 2, 20, 0), table, *[values[c] for c in spec.FEED_TEXT_COLUMNS]))
    return spark.createDataFrame(full, spec.FEED_SCHEMA)


def test_upsert_new_beats_stored_and_arrival_beats_time_of_day(spark):
    stored = conform.stored_rows(
        {"run": spark.createDataFrame([("A", D1, 1, 0), ("B", D1, 2, 1)], spec.stored_schema("run"))}
    )
    feed = _feed(
        spark,
        [
            (1, "run", " A ", "2025-08-01 18:30:00", "3", None),
            (2, "run", "B", "2025-08-02 13:00:00", "4", None),
            (3, "run", "B\t", "2025-08-02 09:00:00", "5", None),
            (4, "run", "가람", "2025-07-01 00:00:00", "6", None),
        ],
    )
    winners = conform.parse_metrics(merge.keep_last_arrival(conform.valid_lines(conform.feed_keys(feed))))
    merged = merge.merge_rows(stored, winners)
    got = sorted((r["team"], r["date"], r["SB"], r["CS"]) for r in merged.collect())
    assert got == sorted(
        [("가람", dt.date(2025, 7, 1), 6, None), ("A", D1, 3, None), ("B", D1, 2, 1), ("B", D2, 5, None)]
    )
    replay = merge.merge_rows(merged.select(*stored.columns), winners)
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, merged.collect()))


def _current(spark, p1_rows, p2_rows):
    tables = {
        "pitch1": spark.createDataFrame(p1_rows, spec.stored_schema("pitch1")),
        "pitch2": spark.createDataFrame(p2_rows, spec.stored_schema("pitch2")),
    }
    return merge.current_rows(conform.stored_rows(tables))


def test_pitching_join_keeps_teams_of_either_side(spark):
    cur = _current(spark, [("A", D1, 3.0, 1.0, 1.1), ("B", D1, 4.0, 2.0, 1.2)], [("B", D1, 1, 2, 3), ("C", D1, 4, 5, 6)])
    got = {r["team"]: (r["ERA"], r["QS"]) for r in merge.merge_pitching(cur).collect()}
    assert got == {"A": (3.0, None), "B": (4.0, 1), "C": (None, 4)}


def test_pitching_join_with_an_empty_side(spark):
    cur = _current(spark, [("A", D1, 3.0, 1.0, 1.1)], [])
    rows = merge.merge_pitching(cur).collect()
    assert [(r["team"], r["ERA"], r["QS"], r["date_2"]) for r in rows] == [("A", 3.0, None, None)]


def test_absent_source_table_means_absent_metrics_not_neutral_ones(spark):
    """With pitch2 empty, QS is absent: an area of [ERA, QS] is ERA alone, not ERA averaged with 0.5."""
    fmap = FeatureMap([("pitching", "mix", 1, "ERA", 1, True), ("pitching", "mix", 1, "QS", 2, False)])
    cur = _current(spark, [("A", D1, 3.0, 1.0, 1.1), ("B", D1, 5.0, 1.0, 1.1)], [])
    rows = merge.category_rows(cur)
    carded = scoring.with_stats(rows, scoring.population_stats(rows, fmap))
    got = {r["team"]: r["score"] for r in scoring.area_scores(carded, scoring.Card(fmap)).collect()}
    assert got == {"A": 1.0, "B": 0.0}


def test_ties_for_leaders_go_to_the_smallest_keys(spark):
    fmap = FeatureMap([("batting", "x", 1, "H", 1, False)])
    scores = spark.createDataFrame(
        [("batting", t, "x", 1, 0.5) for t in ["D", "B", "C", "A"]], "category string, team string, area string, area_pos int, score double"
    )
    assert [r["team"] for r in compare.top_k(scores, fmap, k=3).orderBy("rank").collect()] == ["A", "B", "C"]


def test_no_rows_give_no_scores_but_the_full_header(spark):
    fmap = FeatureMap([("batting", "x", 1, "H", 1, False)])
    rows = merge.category_rows(merge.current_rows(conform.stored_rows({"hit": spark.createDataFrame([], spec.stored_schema("hit"))})))
    carded = scoring.with_stats(rows, scoring.population_stats(rows, fmap))
    out = scoring.area_scores(carded, scoring.Card(fmap))
    assert out.columns == ["category", "team", "area", "area_pos", "score"] and out.count() == 0


def test_radar_polygons_close_on_their_first_point(spark):
    fmap = FeatureMap([("c", "a1", 1, "H", 1, False), ("c", "a2", 2, "HR", 1, False), ("c", "a3", 3, "AB", 1, False)], {"c": ["hit"]})
    cmp = spark.createDataFrame(
        [("c", "T", f"a{i}", i, 0.1 * i, 0.5) for i in (1, 2, 3)],
        "category string, team string, area string, area_pos int, score double, benchmark_score double",
    )
    pts = sorted((r["series"], r["point_pos"], r["area"], round(r["angle"], 9), r["value"]) for r in compare.radar_points(cmp, fmap).collect())
    team = [p for p in pts if p[0] == "team"]
    assert [p[1] for p in team] == [0, 1, 2, 3]
    assert team[3][2:] == team[0][2:]
    assert team[1][3] == pytest.approx(2 * 3.141592653589793 / 3)


def test_as_of_rows_agree_for_ranges_and_date_lists(spark):
    from pennant.operators import history

    rows = []
    for team, dates in {"A": [1, 3, 7], "B": [5], "C": [9, 10]}.items():
        for d in dates:
            rows.append((team, dt.date(2025, 9, d), d, None, 1))
    rows.append(("A", None, 99, None, 1))  # an undated row never counts
    hit = spark.createDataFrame(rows, spec.stored_schema("hit"))
    merged = conform.stored_rows({"hit": hit})
    days = [dt.date(2025, 9, d) for d in range(2, 9)]
    via_range = history.as_of_rows(merged, days)
    via_list = history.as_of_rows(merged, days + [dt.date(2025, 9, 20)]).where(F.col("as_of") <= dt.date(2025, 9, 8))
    a = sorted((r["as_of"], r["team"], r["date"]) for r in via_range.collect())
    b = sorted((r["as_of"], r["team"], r["date"]) for r in via_list.collect())
    assert a == b
    latest_a = {r[0].day: r[2].day for r in a if r[1] == "A"}
    assert latest_a == {2: 1, 3: 3, 4: 3, 5: 3, 6: 3, 7: 7, 8: 7}
    assert not any(r[1] == "C" for r in a)


def test_recent_form_counts_innings_in_thirds_and_leaves_out_rates(spark):
    from pennant.operators import history

    rows = [("A", dt.date(2025, 9, 1), 3.1, 1449.1, 1.2), ("A", dt.date(2025, 9, 8), 3.0, 1502.0, 1.1)]
    merged = conform.stored_rows({"pitch1": spark.createDataFrame(rows, spec.stored_schema("pitch1"))})
    got = history.recent_form(merged, dt.date(2025, 9, 8)).collect()
    assert [(r["metric"], r["change"]) for r in got] == [("IP", pytest.approx(52 + 2 / 3))]


def test_game_dates_end_with_the_text_and_have_real_times(spark):
    from pennant.functions.text import feed_date

    given = ["2025-04-01", "2025-04-01 23:59:59", "2025-04-01\n", "2025-04-01 99:99:99"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(given)], "i int, t string").select("i", feed_date("t").alias("d")).orderBy("i").collect()
    assert [r.d is not None for r in got] == [True, True, False, False]


def test_streams_read_a_feed_of_several_files(spark, data_root, tmp_path):
    from pennant.plans import stream_jobs

    feed = spark.read.parquet(f"{data_root}/sf0.001/stat_feed.parquet")
    feed.repartition(3).write.parquet(str(tmp_path / "stat_feed.parquet"))
    rows = lambda folder: sorted(map(str, stream_jobs.stream_dedupe_latest(spark, folder).collect()))
    assert rows(str(tmp_path)) == rows(f"{data_root}/sf0.001") != []
