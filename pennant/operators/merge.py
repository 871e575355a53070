"""Keeping one row per key: last arrival, stored-versus-new, latest and oldest rows.

All reductions are expressed as ``max``/``min`` over a struct whose leading
fields encode the priority.  Struct comparison orders NULL below any value, which
is exactly "nulls first" in the declared tie-break.

Spark aggregates structs by sorting.  Per team, where many rows become one, it does so
before and after the shuffle, so a team sending a third of all lines is reduced in
every task before it moves.  Per team and game date, where most rows stay, they are
shuffled first and sorted once (``_greatest``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant import spec

KEY = ["table_name", "team", "date"]


def _unpack(df: DataFrame, keep: list[str], struct_col: str, fields: list[str]) -> DataFrame:
    return df.select(*keep, *[F.col(f"{struct_col}.{f}").alias(f) for f in fields])


def _greatest(rows: DataFrame, value: Column) -> DataFrame:
    """The greatest ``value`` of every KEY, as ``b``.

    Rows are dealt by a hash of the key before they are sorted, so a task sorts its share
    of the shuffle and not all it has read, and the hash decides most comparisons.  The
    value is built before the shuffle: the aggregate would box each of its fields.
    """
    dealt = rows.select(*KEY, value.alias("b"), F.xxhash64(*KEY).alias("key_hash")).repartition("key_hash")
    return dealt.groupBy("key_hash", *KEY).agg(F.max("b").alias("b")).drop("key_hash")


def keep_last_arrival(valid_feed: DataFrame) -> DataFrame:
    """Per (table_name, team, date) the whole row of the line with the highest seq.

    Re-delivered copies share a seq and are whole-row equal, so replaying
    lines changes nothing and no prior de-duplication is needed.  Metric
    columns ride along untouched, so this runs equally on parsed rows and on
    ``conform.feed_keys`` rows whose metric text is parsed afterwards.
    """
    best = _greatest(valid_feed, F.struct("seq", *spec.METRICS))
    return _unpack(best, KEY, "b", ["seq", *spec.METRICS])


def stack_rows(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored rows then feed rows, with origin and seq (NULL for stored rows)."""
    s = stored.select(F.lit("stored").alias("origin"), F.lit(None).cast("long").alias("seq"), *KEY, *spec.METRICS)
    f = feed.select(F.lit("feed").alias("origin"), "seq", *KEY, *spec.METRICS)
    return s.unionByName(f)


def merge_stacked(stacked: DataFrame) -> DataFrame:
    """One whole row per (table_name, team, date); NULL dates form one group.

    The feed row with the highest seq wins (new beats stored); failing that,
    the stored row that sorts last by its metrics in declared order, nulls
    first.  Fields are never merged across rows.
    """
    prio = F.struct(
        (F.col("origin") == "feed").alias("is_feed"),
        F.col("seq"),
        *[F.col(m) for m in spec.METRICS],
    )
    return _unpack(_greatest(stacked, prio), KEY, "b", spec.METRICS)


def merge_rows(stored: DataFrame, feed: DataFrame) -> DataFrame:
    return merge_stacked(stack_rows(stored, feed))


def upsert(current: DataFrame, new: DataFrame, by_arrival: bool = False) -> DataFrame:
    """One whole row per key of both, with the ``seq`` it came with.

    A new row replaces the current one; ``by_arrival`` instead keeps the higher ``seq``,
    below which rows without one lie, so that the same rows may come again later.
    """
    tag = lambda df, fresh: df.select(*KEY, F.struct(fresh.alias("fresh"), "seq", *spec.METRICS).alias("b"))
    old = tag(current, F.lit(False))
    rows = old.unionByName(tag(new, F.lit(not by_arrival)))
    return _unpack(_greatest(rows, F.col("b")), KEY, "b", ["seq", *spec.METRICS])


def reduce_stored(stored: DataFrame) -> DataFrame:
    """One row per (table_name, team, date) of stored rows: the one sorting last by its metrics."""
    return _unpack(_greatest(stored, F.struct(*spec.METRICS)), KEY, "b", spec.METRICS)


def _table_struct(table: str) -> F.Column:
    return F.struct(
        F.col("date").isNotNull().alias("dated"),
        F.col("date"),
        *[F.col(m) for m in spec.TABLE_METRICS[table]],
    )


def current_rows(rows: DataFrame, keys: tuple[str, ...] = ("team",)) -> DataFrame:
    """Each entity's most recent row of every table, side by side.

    One aggregate over all five tables at once: for every table a struct
    (dated, date, metrics...) holding the row with the greatest date -- and,
    within that date, the row sorting last by its metrics (nulls first).  A
    team whose only rows have NULL dates keeps such a row.  Columns: keys,
    then one struct per table (NULL when the team has no row there).
    """
    aggs = [
        F.max(F.when(F.col("table_name") == t, _table_struct(t))).alias(t)
        for t in spec.TABLES
    ]
    return rows.groupBy(*keys).agg(*aggs)


def latest_rank() -> Column:
    """A row as a struct that is greater the later the row is.

    Rows with a game date precede those without, then the later date counts, then a feed
    line before a stored row, then the higher ``seq``, then the metrics.  So the latest
    rows of two sets of rows give the latest of both, in any order and however often.
    """
    return F.struct(F.col("date").isNotNull().alias("dated"), "date", F.col("seq").isNotNull().alias("sent"), "seq", *spec.METRICS).alias("row")


def latest_ranked(rows: DataFrame) -> DataFrame:
    """Each team's latest row of every daily table, as ``latest_rank`` gives it.

    Every table is reduced by itself, so that what is sorted holds its own metrics only.
    """
    out = []
    for table, own in spec.TABLE_METRICS.items():
        rank = F.struct(F.col("date").isNotNull().alias("dated"), "date", F.col("seq").isNotNull().alias("sent"), "seq", *own)
        last = rows.where(F.col("table_name") == table).select("team", rank.alias("row")).groupBy("team").agg(F.max("row").alias("row"))
        others = [F.lit(None).cast(spec.METRIC_TYPES[m]).alias(m) for m in spec.METRICS if m not in own]
        out.append(last.select("team", "row.*", *others).select(F.lit(table).alias("table_name"), "team", latest_rank()))
    return reduce(DataFrame.unionByName, out)


def ranked_rows(ranked: DataFrame, *keep: str) -> DataFrame:
    return ranked.select(*keep, "table_name", "team", "row.date", *[F.col(f"row.{m}").alias(m) for m in spec.METRICS])


def latest_row(current: DataFrame, table: str, keys: tuple[str, ...] = ("team",)) -> DataFrame:
    return current.where(F.col(table).isNotNull()).select(
        *keys, *[F.col(f"{table}.{c}").alias(c) for c in ["date", *spec.TABLE_METRICS[table]]]
    )


def oldest_row(rows: DataFrame, table: str) -> DataFrame:
    """Each team's row with the least non-null date (NULL-dated only when nothing else)."""
    ms = spec.TABLE_METRICS[table]
    per_day = rows.where(F.col("table_name") == table).groupBy("team", "date").agg(
        F.max(F.struct(*ms)).alias("b")
    )
    first = per_day.groupBy("team").agg(
        F.min(F.struct(F.col("date").isNull().alias("undated"), F.col("date"), F.col("b"))).alias("o")
    )
    return first.select("team", F.col("o.date").alias("date"), *[F.col(f"o.b.{m}").alias(m) for m in ms])


def merge_pitching(current: DataFrame) -> DataFrame:
    """Both pitching tables' current rows per team, teams from either side."""
    return current.where(F.col("pitch1").isNotNull() | F.col("pitch2").isNotNull()).select(
        "team",
        F.col("pitch1.date").alias("date_1"),
        *[F.col(f"pitch1.{m}").alias(m) for m in spec.TABLE_METRICS["pitch1"]],
        F.col("pitch2.date").alias("date_2"),
        *[F.col(f"pitch2.{m}").alias(m) for m in spec.TABLE_METRICS["pitch2"]],
    )


def category_rows(
    current: DataFrame,
    keys: tuple[str, ...] = ("team",),
    category_tables: dict[str, list[str]] | None = None,
    population: str | None = None,
) -> DataFrame:
    """The raw metric row each entity is scored on, one per category it appears in.

    Columns: keys..., category, all 14 metrics (other tables' metrics NULL),
    and ``has_<table>`` flags telling which source tables hold the entity.
    With ``population``, the entities of that category have a row in every
    category, and ``in_category`` tells whether they appear in it.
    """
    entries, members = [], {}
    for cat, tables in (category_tables or spec.CATEGORY_TABLES).items():
        fields = [F.lit(cat).alias("category")]
        for m in spec.METRICS:
            t = spec.METRIC_TABLE[m]
            fields.append((F.col(f"{t}.{m}") if t in tables else F.lit(None).cast(spec.METRIC_TYPES[m])).alias(m))
        for t in spec.TABLES:
            fields.append((F.col(t).isNotNull() if t in tables else F.lit(False)).alias(f"has_{t}"))
        present = F.lit(False)
        for t in tables:
            present = present | F.col(t).isNotNull()
        members[cat] = present
        entries.append(F.struct(*fields, present.alias("in_category")) if population else F.when(present, F.struct(*fields)))
    if population:
        current = current.where(members[population])
    return (
        current.select(*keys, F.explode(F.array(*entries)).alias("r"))
        .where(F.col("r").isNotNull())
        .select(*keys, "r.*")
        .select("category", *keys, *spec.METRICS, *[f"has_{t}" for t in spec.TABLES], *(["in_category"] if population else []))
    )
