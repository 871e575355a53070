"""Similarity join of documents on word shingles, with token-combination prefixes.

A document is the set of its distinct word shingles.  Two documents link when
the Jaccard similarity of their sets reaches the threshold.  The join finds
every linked group without comparing all pairs:

1. Copies (equal sets) become one class with one representative.
2. Shingles get one global order, rare ones first.  A pair over the threshold
   shares most of its shingles, so it must share some within a short prefix.
   Rare shingles are indexed one by one.  Frequent ones, which alone would
   bring together crowds of unlike documents, are dealt into token classes and
   indexed as pairs of one class; the prefix is extended until dropping every
   shingle a linked partner may lack still leaves a single rare shingle or a
   pair in common.
3. Documents that share an index entry are candidates.  Their sizes, parity
   sketches of their sets and how many entries they share each bound how much
   the sets can have in common; those that may reach the threshold are verified
   exactly on their whole sets.  Entries that hold the same documents count as
   one.  Within an entry everyone is first compared with one pivot; only members
   that stay in different groups are compared further, each pair as a rule at
   the first entry it shares.

Signatures and sets are computed in the tasks with numpy; everything that
relates documents is a Spark join or aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pennant.llm import bitmap
from pennant.llm.components import components
from pennant.llm.words import BLANK_SEPARATED, by_size, mix, word_hashes
from pennant.sources.outputs import publish
from pennant.sources.tables import read_table

_U = np.uint64
#: At most so many shingles count as frequent, which bounds the list each task holds (16 MB).
FREQUENT_LIMIT = 1 << 21
#: A shingle in fewer documents than this is never frequent.
FREQUENT_FROM = 4
#: Parity sketch of a set: bit i tells whether an odd number of its shingles fall on i.
SKETCH_BITS = 256
SKETCH = [f"sketch_{i}" for i in range(SKETCH_BITS // 64)]
#: A candidate pair is compared by longer sketches before its whole sets are brought together.
LONG_SKETCH_BITS = 4096
#: So many of a document's least index entries go with it, to tell where a pair has met before.
LEAST = 8
#: Bytes of text whose shingles are computed at a time, which bounds the temporary arrays.
SLICE = 1 << 18
#: So many shingles are held by a task to find those that several of its sets have (32 MB).
HELD = 4_000_000
#: Settings of the join's own jobs.
SETTINGS = {
    # texts reach Python in small batches, as each is held by the JVM and by the worker
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # each job's output is written before the next begins, so nothing reads its shuffle files again
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Spark settings for the jobs that run inside; afterwards they are as before."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text with fewer words is one shingle."""
    words, bounds = word_hashes(column, BLANK_SEPARATED)
    keys = mix(np.arange(1, width + 1, dtype=_U)) | _U(1)
    n = len(words) - width + 1
    with np.errstate(over="ignore"):
        rolled = np.zeros(max(n, 0), dtype=_U)
        for j in range(width if n > 0 else 0):
            rolled += words[j : j + n] * keys[j]
        rolled = mix(rolled)
        out = []
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if hi - lo >= width:
                own = np.sort(rolled[lo : hi - width + 1])
                out.append(own[np.append(True, own[1:] != own[:-1])])
            elif hi > lo:
                out.append(mix(np.sum(words[lo:hi] * keys[: hi - lo], dtype=_U, keepdims=True)))
            else:
                out.append(np.empty(0, dtype=_U))
    return out


def _set_id(own: np.ndarray) -> int:
    """A 64-bit digest of the set, as a signed long."""
    return int(mix(np.array([np.sum(mix(own ^ _U(0xA5A5A5A5)), dtype=_U) + _U(len(own))], dtype=_U)).view(np.int64)[0])


def parity_sketches(sets: list[np.ndarray]) -> list[pa.Array]:
    """The sketches' columns.  Two sets differ in at least as many shingles as their sketches in bits."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * SKETCH_BITS
    place = (np.concatenate([*sets, np.empty(0, dtype=_U)]) % _U(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(row + place, minlength=len(sets) * SKETCH_BITS) & 1
    longs = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(sets), len(SKETCH))
    return [pa.array(longs[:, i]) for i in range(len(SKETCH))]


def long_sketch(own: np.ndarray) -> np.ndarray:
    odd = np.bincount((own % _U(LONG_SKETCH_BITS)).astype(np.int64), minlength=LONG_SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def repeated(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several sets hold, and how many do.  A single array may hold many sets; it is sorted in place."""
    values = np.concatenate(sets) if len(sets) > 1 else sets[0]
    values.sort()
    edge = np.diff((values[1:] == values[:-1]).astype(np.int8), prepend=np.int8(0), append=np.int8(0))
    first = np.flatnonzero(edge == 1)
    return values[first].view(np.int64), np.flatnonzero(edge == -1) - first + 1


def _describe(width: int):
    """Per document its set's size, digest and sketch; per task the shingles it saw in several different sets."""

    def run(batches):
        held, seen, size = np.empty(HELD, dtype=_U), set(), 0

        def flush():
            values, times = repeated([held[:size]])
            for i in range(0, len(values), 100_000):
                v = values[i : i + 100_000]
                none = pa.nulls(len(v), pa.int64())
                yield pa.RecordBatch.from_arrays([none, none, none, pa.array(v), pa.array(times[i : i + 100_000].astype(np.int64)), *[none] * len(SKETCH)], names)

        names = ["doc_id", "n_shingles", "set_id", "shingle", "times", *SKETCH]
        for batch in by_size(batches, "text", SLICE):
            sets = shingle_sets(batch.column("text"), width)
            ids = [_set_id(s) if len(s) else None for s in sets]
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()), none, none, *parity_sketches(sets)], names)
            for i, s in zip(ids, sets, strict=True):
                if i is None or i in seen:
                    continue
                if size + len(s) > len(held):
                    if size:
                        yield from flush()
                    seen, size = set(), 0
                    if len(s) > len(held):
                        held = np.empty(len(s), dtype=_U)
                seen.add(i)
                held[size : size + len(s)] = s
                size += len(s)
        if size:
            yield from flush()

    return run


def _bucket(n: int, ratio: float) -> int:
    return int(np.log(n) / np.log(ratio))


def signatures(own: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, bool]:
    """The index entries of a set, and whether rare shingles sufficed; two different sets over the threshold share an entry.

    ``own`` is sorted by hash, which with "rare before frequent" is the global order.
    """
    n = len(own)
    lacking = n - -(-n * percent // 100)  # shingles that a linked partner may lack
    if len(frequent):
        at = np.searchsorted(frequent, own)
        common = frequent[np.minimum(at, len(frequent) - 1)] == own
        rare, often = own[~common], own[common]
    else:
        rare, often = own, own[:0]
    if len(rare) > lacking:
        return rare[: lacking + 1], True
    out = [rare]
    ratio = 100 / percent
    for system in (_bucket(n, ratio), _bucket(n, ratio) + 1):  # a partner's length lies in the same or a neighbouring bucket
        classes = max(1, int((1 - percent / 100) * ratio ** (system - 1)))
        kind = (mix(often) % _U(classes)).astype(np.int64)
        first = np.zeros(len(often), dtype=bool)
        first[np.unique(kind, return_index=True)[1]] = True
        upto = int(np.searchsorted(np.cumsum(~first), lacking + 1 - len(rare))) + 1
        order = np.argsort(kind[:upto], kind="stable")
        token, kind = often[:upto][order], kind[:upto][order]
        step = 1
        while step < len(token) and (same := kind[step:] == kind[:-step]).any():
            with np.errstate(over="ignore"):
                out.append(mix(token[:-step][same] * _U(0x9E3779B97F4A7C15) + mix(token[step:][same]) + _U(system)))
            step += 1
    return np.concatenate(out), False


def _keep(batch: pa.RecordBatch, wanted) -> pa.RecordBatch:
    """The rows whose doc_id is in the bitmap."""
    ids = batch.column("doc_id")
    return batch.filter(pa.array(bitmap.contains(wanted.value, ids.fill_null(0).to_numpy(zero_copy_only=False)) & ~ids.is_null().to_numpy(zero_copy_only=False)))


def _first_index(width: int, percent: int, frequent, representatives):
    """The index entries of the sets' representatives, so that an entry comes once for every set that holds it."""

    def run(batches):
        for batch in batches:
            for part in by_size([_keep(batch, representatives)], "text", SLICE):
                entries = [signatures(own, frequent.value, percent)[0] for own in shingle_sets(part.column("text"), width) if len(own)]
                if entries:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries).view(np.int64))], ["entry"])

    return run


def _index(width: int, percent: int, frequent, wanted):
    """Rows ``(entry, set_id, n, rare)`` of the entries in a bitmap."""

    def run(batches):
        for batch in by_size(batches, "text", SLICE):
            entries, of, seen = [], [], set()
            for own in shingle_sets(batch.column("text"), width):
                if len(own) and (i := _set_id(own)) not in seen:
                    seen.add(i)
                    e, rare = signatures(own, frequent.value, percent)
                    e = e[bitmap.contains(wanted.value, e.view(np.int64))]
                    entries.append(e)
                    of.append((i, len(own), rare))
            if entries:
                times = [len(e) for e in entries]
                columns = [np.repeat(np.array(c), times) for c in zip(*of, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries).view(np.int64)), *map(pa.array, columns)], ["entry", "set_id", "n", "rare"])

    return run


def merged_entries(entries: DataFrame) -> DataFrame:
    """``entry, weight``: one entry for all that hold exactly the same sets, and how many these are.

    Alike documents share most of their entries, so this leaves few of them.
    Entries with a single set are left out.
    """
    members = entries.groupBy("entry").agg(F.count("*").alias("k"), *[F.bit_xor(F.xxhash64("set_id", F.lit(i))).alias(f"h{i}") for i in (0, 1)])
    return members.where("k > 1").groupBy("k", "h0", "h1").agg(F.min("entry").alias("entry"), F.count("*").alias("weight")).select("entry", "weight")


def _sets(width: int, wanted):
    def run(batches):
        for batch in batches:
            for part in by_size([_keep(batch, wanted)], "text", SLICE):
                sets = shingle_sets(part.column("text"), width)
                lists = []
                for values in (sets, [long_sketch(s) for s in sets]):
                    at = np.cumsum([0, *map(len, values)]).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(values).view(np.int64))))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *lists], ["doc_id", "n", "shingles", "sketch"])

    return run


def _with(suffix: str) -> list[Column]:
    """What a candidate's partner is compared by, under names of its own."""
    return [F.col(c).alias(c + suffix) for c in ("n", "rare", *SKETCH)]


class _Join:
    """The links verified so far."""

    def __init__(self, docs: DataFrame, width: int, percent: int):
        self.docs, self.width, self.percent, self.links = docs, width, percent, None

    def alike(self) -> Column:
        """Whether sizes and sketches of a pair allow a link; part of the join, so other pairs are never rows."""
        p = self.percent
        apart = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH), F.lit(0))
        sizes = (F.col("n") * 100 >= F.col("n_b") * p) & (F.col("n_b") * 100 >= F.col("n") * p)
        return sizes & (apart <= self.may_differ())

    def may_differ(self) -> Column:
        """How many shingles of a linked pair may lie in one of its sets only."""
        return F.expr(f"n + n_b - 2 * ceil({self.percent} * (n + n_b) / {100 + self.percent})")

    def may_link(self, pairs: DataFrame) -> DataFrame:
        """``a, b`` of the pairs that share enough entries; ``pairs`` has a row per shared entry with its weight, both sizes and kinds.

        A set indexed by rare shingles alone has all its entries before the others in
        the global order, so what it shares with another set is at most the entries
        they share and its remaining shingles.
        """
        p = self.percent
        shared = pairs.groupBy("a", "b").agg(F.sum("weight").alias("shared"), *[F.first(c).alias(c) for c in ("n", "rare", "n_b", "rare_b")])
        needed = F.expr(f"ceil({p} * (n + n_b) / {100 + p})")
        rest = lambda size: f"ceil({p} * {size} / 100) - 1"
        beyond = F.expr(f"CASE WHEN rare AND rare_b THEN greatest({rest('n')}, {rest('n_b')}) WHEN rare THEN {rest('n')} WHEN rare_b THEN {rest('n_b')} ELSE n + n_b END")
        return shared.where(F.col("shared") + beyond >= needed).select("a", "b")

    def verify(self, pairs: DataFrame) -> None:
        """Keep the pairs ``(a, b)`` whose whole sets reach the threshold."""
        spark = self.docs.sparkSession
        pairs = publish(spark, pairs, "pairs")
        wanted = bitmap.build(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id")
        sets = publish(spark, self.docs.mapInArrow(_sets(self.width, wanted), "doc_id long, n long, shingles array<long>, sketch array<long>"), "sets")
        wanted.destroy()

        def with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
            sides = [sets.select(F.col("doc_id").alias(end), F.col("n").alias(n), F.col(column).alias(value)) for end, n, value in (("a", "n", "x"), ("b", "n_b", "y"))]
            return pairs.join(sides[0], "a").join(sides[1], "b")

        apart = F.aggregate(F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
        close = publish(spark, with_both(pairs, sets, "sketch").where(apart <= self.may_differ()).select("a", "b").distinct(), "close_pairs")
        both = F.size(F.array_intersect("x", "y"))
        # whole sets are large: only those of close pairs are shuffled
        still = bitmap.build(close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id")
        whole = sets.select("doc_id", "n", "shingles").mapInArrow(lambda batches: (_keep(b, still) for b in batches), "doc_id long, n long, shingles array<long>")
        found = with_both(close, whole, "shingles")
        found = publish(spark, found.select("a", "b", both.alias("both"), "n", "n_b"), "links")
        still.destroy()
        found = found.where(100 * F.col("both") >= self.percent * (F.col("n") + F.col("n_b") - F.col("both"))).select("a", "b")
        self.links = found if self.links is None else self.links.union(found)


def _frequent(spark: SparkSession, repeated: DataFrame) -> np.ndarray:
    """Shingles seen in at least 4 sets, or in so many more that no more than the limit are left."""
    counted = publish(spark, repeated.groupBy("shingle").agg(F.sum("times").alias("times")).where(F.col("times") >= FREQUENT_FROM), "repeated_shingles")
    least, total = FREQUENT_FROM, counted.count()
    while total > FREQUENT_LIMIT:
        least *= 2
        total = counted.where(F.col("times") >= least).count()
    rows = counted.where(F.col("times") >= least).select("shingle").toArrow()
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    ``n_shingles`` is the number of distinct shingles of ``width`` words;
    ``component_id`` is the smallest doc_id that links of at least ``percent``
    per cent similarity reach, itself included.

    A text that is null or has no words has no shingles and links with nothing.
    Copies link with each other.  Rows that repeat a doc_id count as one document
    that has the links of each.  Rows without a doc_id get the component of their
    copies, if any has one, else null.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    with _settings(spark, SETTINGS):
        docs = docs.select("doc_id", "text")
        seen = publish(spark, docs.mapInArrow(_describe(width), "doc_id long, n_shingles long, set_id long, shingle long, times long, " + ", ".join(f"{c} long" for c in SKETCH)), "shingles")
        described = seen.where("shingle is null").select("doc_id", "n_shingles", "set_id", *SKETCH)
        frequent = spark.sparkContext.broadcast(_frequent(spark, seen.where("shingle is not null").select("shingle", "times")))
        classes = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("representative"), *[F.min(c).alias(c) for c in SKETCH])

        classes = publish(spark, classes, "classes")
        representatives = bitmap.build(classes, "representative")
        shared = docs.mapInArrow(_first_index(width, percent, frequent, representatives), "entry long").groupBy("entry").count().where("count > 1")
        wanted = bitmap.build(shared, "entry")
        representatives.destroy()
        entries = publish(spark, docs.mapInArrow(_index(width, percent, frequent, wanted), "entry long, set_id long, n long, rare boolean").distinct(), "entries")
        frequent.destroy()
        wanted.destroy()
        index = entries.join(merged_entries(entries), "entry").join(classes, "set_id").where("representative is not null")
        least = F.slice(F.array_sort(F.collect_set("entry").over(Window.partitionBy("set_id"))), 1, LEAST)  # a set's own entries
        index = publish(spark, index.select("entry", "weight", F.col("representative").alias("doc_id"), "n", "rare", least.alias("least"), *SKETCH), "index")

        groups = _link(spark, _Join(docs, width, percent), index)

    own = classes.join(groups, classes["representative"] == groups["node"], "left").select("set_id", F.coalesce("component", "representative").alias("component_id"))
    return described.join(own, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _link(spark: SparkSession, join: _Join, index: DataFrame) -> DataFrame:
    """Compare until no index entry holds two documents that are in different groups and were not compared."""

    def with_pivot(rows: DataFrame, turn: int) -> DataFrame:
        """Each document with one pivot it may link to, of the pivots of all its entries."""
        pivot = rows.groupBy("entry").agg(F.min(F.struct(F.xxhash64("doc_id", F.lit(turn)).alias("h"), "doc_id", "n", "rare", "component", *SKETCH)).alias("p"))
        pivot = pivot.select("entry", "p.*").select("entry", F.col("doc_id").alias("b"), F.col("component").alias("other"), *_with("_b"))
        return join.may_link(rows.join(pivot, "entry").where((F.col("component") != F.col("other")) & join.alike()).withColumnRenamed("doc_id", "a")).groupBy("a").agg(F.min("b").alias("b"))

    join.verify(with_pivot(index.withColumn("component", F.col("doc_id")), 0))
    rows, last, turn = index.count(), None, 0
    while True:
        groups = components(spark, join.links)
        grouped = publish(spark, index.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "grouped")
        open_ = grouped.groupBy("entry", "component").agg(F.count("*").alias("k")).groupBy("entry").agg(F.sum("k").alias("all"), F.sum(F.col("k") * F.col("k")).alias("within")).where("all * all > within")
        left = open_.agg(F.sum((F.col("all") * F.col("all") - F.col("within")) / 2)).first()[0] or 0
        if not left:
            return groups
        rest = grouped.join(open_.select("entry"), "entry", "left_semi")
        if left <= 2 * rows or (last is not None and 2 * left > last):  # pivots no longer settle much
            other = rest.select("entry", F.col("doc_id").alias("b"), F.col("component").alias("other"), F.col("least").alias("least_b"), *_with("_b"))
            # alike documents share many entries; all but the first are left out where their least entries show it
            first = F.coalesce(F.col("entry") <= F.array_min(F.array_intersect("least", "least_b")), F.lit(True))
            pairs = rest.withColumnRenamed("doc_id", "a").join(other, "entry").where((F.col("component") < F.col("other")) & join.alike() & first)
            join.verify(pairs.select("a", "b").distinct())
            return components(spark, join.links)
        last, turn = left, turn + 1
        join.verify(with_pivot(rest, turn))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus' near duplicates: at least 80 % of the distinct five-word shingles in common."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
