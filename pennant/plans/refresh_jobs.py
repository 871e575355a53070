"""Refresh jobs: bootstrap, incremental refresh, backfill, catch-up and publishing scores.

``refresh_store`` keeps a store that lasts from run to run.  The other jobs work on
a store of their own in a new run folder under the shared folder
(``spark.checkpoint.dir``).  A store starts from the league folder's stored tables,
which are only ever read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant import spec
from pennant.operators import conform, diagnose, incremental, merge
from pennant.plans.league import League, Scored
from pennant.session import new_run_dir
from pennant.sources import tables
from pennant.sources.export import mark_complete, read_csv_by_header, write_csv
from pennant.sources.outputs import publish_snapshot
from pennant.sources.store import DailyStore
from pennant.spec import RefreshRules

AS_OF = dt.date(2025, 10, 5)
CATCH_UP_FROM = dt.date(2025, 9, 29)

ROW_COLUMNS = ["table_name", "team", "date", *spec.METRICS]


def _new_store(spark: SparkSession, lg: League, job: str) -> DailyStore:
    return DailyStore(spark, f"{new_run_dir(spark, job)}/store").start(lg.data_dir, lg.watermarks)


def extract_ranges(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, rules: RefreshRules = RefreshRules()) -> DataFrame:
    return incremental.extract_ranges(tables.read_watermarks(spark, data_dir), as_of, rules)


def refresh_status(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, rules: RefreshRules = RefreshRules()) -> DataFrame:
    """Per stored table: range, due, and how many valid lines and keys the refresh fetches."""
    lg = League(spark, data_dir)
    return incremental.refresh_status(lg.feed, lg.watermarks, as_of, rules)


def refresh_store(
    spark: SparkSession, data_dir: str, store_path: str, as_of: dt.date, rules: RefreshRules = RefreshRules()
) -> incremental.RefreshResult:
    """Refresh a store that lasts: the first run starts it from the league folder, later runs go on from it."""
    lg = League(spark, data_dir)
    store = DailyStore(spark, store_path)
    if not store.exists:
        store.start(data_dir, lg.watermarks)
    return incremental.refresh(store, incremental.FeedSource(lg.feed), as_of, rules)


def refresh_result(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, rules: RefreshRules = RefreshRules()):
    return refresh_store(spark, data_dir, f"{new_run_dir(spark, 'refresh')}/store", as_of, rules)


def refresh_incremental(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return refresh_result(spark, data_dir, as_of).merged.select(*ROW_COLUMNS)


def advance_watermarks(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return refresh_result(spark, data_dir, as_of).state


def refresh_from_source(
    spark: SparkSession, data_dir: str, tables_between: incremental.TypedTables, as_of: dt.date = AS_OF, rules: RefreshRules = RefreshRules()
) -> DataFrame:
    """Refresh the stored tables from a source of one's own; returns every merged row.

    ``tables_between(start, end)`` is asked once, for typed rows per table dated from
    start to end; see ``incremental.TableSource``.
    """
    store = _new_store(spark, League(spark, data_dir), "refresh-typed")
    return incremental.refresh(store, incremental.TableSource(tables_between), as_of, rules).merged.select(*ROW_COLUMNS)


def catch_up_refresh(
    spark: SparkSession, data_dir: str, first: dt.date = CATCH_UP_FROM, last: dt.date = AS_OF,
    rules: RefreshRules = RefreshRules(),
) -> DataFrame:
    """Daily incremental refreshes over [first, last], each from the state the previous one left.

    Returns the merged rows after the last run.
    """
    lg = League(spark, data_dir)
    store = _new_store(spark, lg, "catch-up")
    day = first
    result = None
    while day <= last:
        result = incremental.refresh(store, incremental.FeedSource(lg.feed), day, rules)
        day += dt.timedelta(days=1)
    return result.merged.select(*ROW_COLUMNS)


def backfill_merged(lg: League) -> DataFrame:
    """Every valid feed line merged into the stored rows, regardless of marks (not written)."""
    return merge.merge_rows(lg.stored_rows, lg.feed_winners)


def backfill_daily_tables(spark: SparkSession, data_dir: str, rules: RefreshRules = RefreshRules()) -> DataFrame:
    lg = League(spark, data_dir)
    store = DailyStore(spark, f"{new_run_dir(spark, 'backfill')}/store")
    run_time = dt.datetime.now().replace(microsecond=0)
    bad = conform.quarantine(lg.feed)
    return incremental.backfill(store, lg.stored_rows, lg.feed_winners, rules, run_time, bad).select(*ROW_COLUMNS)


def bootstrap_tables(spark: SparkSession, data_dir: str, seed_dir: str | None = None) -> DataFrame:
    """The five stored tables, each from its primary, else a seed, else empty; conformed, copies kept."""
    from pennant.sources.bootstrap import load_with_fallback

    parts = [load_with_fallback(spark, data_dir, seed_dir, t) for t in spec.TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*ROW_COLUMNS)


def refresh_and_publish_scores(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Refresh incrementally, rescore everyone on the merged tables and publish the snapshot for as_of."""
    lg = League(spark, data_dir)
    res = refresh_result(spark, data_dir, as_of)
    scores = Scored(res.merged, lg.fmap, lg.rules, None).scores
    snap = scores.select(F.lit(as_of).alias("as_of"), "category", "team", "area", "area_pos", "score")
    return publish_snapshot(spark, snap, "score-snapshots", as_of)


def report_changes(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The weak-metric findings that a refresh brings into or takes out of the teams' reports."""
    lg = League(spark, data_dir)
    side = lambda rows, after: rows.select(F.lit(after).alias("after"), *ROW_COLUMNS)
    rows = side(lg.stored_rows, False).unionByName(side(refresh_result(spark, data_dir, as_of).merged, True))
    scored = Scored(rows, lg.fmap, lg.rules, "exact", keys=("after", "team"))
    return diagnose.finding_changes(scored.carded, scored.card)


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored table as headed UTF-8 CSV in its own folder of a new export; read back.

    The export is marked complete after its last table, so ``latest_complete``
    never gives readers a half-written one.
    """
    lg = League(spark, data_dir)
    root = new_run_dir(spark, "csv-export")
    parts = []
    for t in spec.TABLES:
        path = f"{root}/{spec.stored_name(t)}"
        src = lg.stored[t]
        cols = []
        for f in spec.stored_schema(t).fields:
            c = F.col(f.name)
            if f.dataType.typeName() == "double":
                c = F.when(~F.isnan(c), c)
            cols.append(c.alias(f.name))
        write_csv(src.select(*cols), path)
        back = read_csv_by_header(spark, path, spec.stored_schema(t))
        parts.append(conform.conform_stored(back, t, strip_keys=False))
    mark_complete(spark, root)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*ROW_COLUMNS)
