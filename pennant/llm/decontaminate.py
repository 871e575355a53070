"""Finding benchmark passages in a corpus with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and a document is
contaminated where one of them occurs in it.  Everything is DataFrame
expressions:

1. Each window is a set of three-word shingles.  Containment needs all of them,
   so one necessary shingle is enough to find the window: the one that the
   fewest windows hold.
2. The documents' shingles are joined with these prefix shingles only.
   Positions bound the match: the window must begin and end inside the text.
3. The few documents with candidates are read again and every candidate is
   compared word by word.

The prefix shingles are broadcast when their number is below a checked bound;
beyond it the same join shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm.joins import BROADCAST_ROWS, broadcast_if_small
from pennant.sources.outputs import publish
from pennant.sources.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z as a-z; none for null."""
    folded = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(folded, SEPARATORS), "")


def row_key(docs: DataFrame) -> Column:
    """Names a row by its doc_id and text; equal rows have equal keys."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _key(size: int, *w: Column) -> Column:
    return F.xxhash64(F.lit(size), *w[:size])


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item_id, words``: every ``window`` consecutive words of an item, or all of a shorter one's."""
    own = items.select("item_id", words(F.col("text")).alias("all")).where("size(all) > 0")
    at = own.select("item_id", "all", F.explode_outer(F.expr(f"sequence(1, greatest(size(all) - {window - 1}, 1))")).alias("i"))
    return at.select("item_id", F.slice("all", F.col("i"), F.lit(window)).alias("words")).distinct()


def prefixes(windows: DataFrame) -> DataFrame:
    """``window_id, size, key, before``: each window's rarest shingle and the words before it."""
    cut = windows.select("window_id", "words", F.least(F.size("words"), F.lit(SHINGLE)).alias("size"))
    cut = cut.select("*", F.explode_outer(F.expr("sequence(1, size(words) - size + 1)")).alias("i"))
    at = [F.get("words", F.col("i") + (j - 1)) for j in range(SHINGLE)]
    key = F.coalesce(*[F.when(F.col("size") == n, _key(n, *at)) for n in range(1, SHINGLE + 1)])
    cut = cut.select("window_id", "size", key.alias("key"), (F.col("i") - 1).alias("before"), F.size("words").alias("length"))
    rarity = cut.groupBy("key").agg(F.count("*").alias("held"))
    first = cut.join(rarity, "key").groupBy("window_id").agg(F.min(F.struct("held", "key", "before", "size", "length")).alias("p"))
    return first.select("window_id", "p.size", "p.key", "p.before", "p.length")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """One row per row of ``docs``: its benchmark passages.

    ``doc_id``; ``row_key``, a hash of doc_id and text; ``n_words``; ``passages``,
    an array of ``(start, length)`` in words, sorted, for every occurrence of a
    window; ``items``, the ids of the items they come from, as text, sorted.

    Texts that are null or hold no words have no passages, and such items no
    windows.  Equal rows get equal results.  Items that repeat an item_id count
    as one item; items without an id find passages but are not named.  Other
    columns of both tables are not read.
    """
    spark = docs.sparkSession
    held = publish(spark, item_windows(items, window), "benchmark_windows")
    windows = publish(spark, held.select("words").distinct().withColumn("window_id", F.monotonically_increasing_id()), "benchmark_distinct")
    prefix = publish(spark, prefixes(windows), "benchmark_prefixes")
    sizes = sorted(r[0] for r in prefix.select("size").distinct().collect())  # at most three
    prefix_side = broadcast_if_small(prefix, broadcast_rows)

    own = docs.select("doc_id", "text").withColumn("row_key", row_key(docs))
    split = own.select("doc_id", "row_key", words(F.col("text")).alias("w"))
    # one more place than words: its row carries the document itself through the join
    places = split.select(
        "doc_id", "row_key", F.size("w").alias("n_words"),
        F.posexplode_outer(F.arrays_zip(F.array_append("w", F.lit(None).cast("string")).alias("a"), F.expr("slice(w, 2, 2147483647)").alias("b"), F.expr("slice(w, 3, 2147483647)").alias("c"))).alias("pos", "s"),
    )
    at = [F.col("s.a"), F.col("s.b"), F.col("s.c")]
    if len(sizes) > 1:
        places = places.select("*", F.explode_outer(F.array(*map(F.lit, sizes))).alias("size"))
        key = F.coalesce(*[F.when(F.col("size") == n, _key(n, *at)) for n in sizes])
        itself = (F.col("pos") == F.col("n_words")) & (F.col("size") == sizes[0])
    else:
        key, itself = _key(sizes[0] if sizes else SHINGLE, *at), F.col("pos") == F.col("n_words")
    # a document's own row gets a key of its own, so that no key gathers them all
    places = places.select("doc_id", "row_key", "n_words", "pos", itself.alias("itself"), F.when(itself, F.xxhash64("row_key", "n_words")).otherwise(key).alias("key"))
    found = places.join(prefix_side.drop("size"), "key", "left").where("itself OR (pos >= before AND pos - before + length <= n_words)")
    found = publish(spark, found.select("doc_id", "row_key", "n_words", "itself", (F.col("pos") - F.col("before")).alias("start"), "window_id"), "benchmark_candidates")

    candidates = found.where("NOT itself").select("row_key", "start", "window_id").distinct().join(windows, "window_id")
    candidates = candidates.groupBy("row_key").agg(F.collect_list(F.struct("start", "words", "window_id")).alias("c"))
    candidates = publish(spark, candidates, "benchmark_by_document")
    again = own.select("row_key", "text").join(broadcast_if_small(candidates.select("row_key"), broadcast_rows), "row_key", "left_semi").dropDuplicates(["row_key"])
    again = again.join(candidates, "row_key").select("row_key", "c", words(F.col("text")).alias("w"))
    exact = again.select("row_key", F.size("w").alias("n"), F.expr("filter(c, x -> slice(w, x.start + 1, size(x.words)) = x.words)").alias("c"))
    # filtered only once written: a filter here would split the text again for every candidate
    exact = publish(spark, exact, "benchmark_passages").where("size(c) > 0")
    named = exact.select("row_key", F.explode(F.expr("array_distinct(transform(c, x -> x.window_id))")).alias("window_id")).join(windows.join(held.where("item_id IS NOT NULL"), "words").select("window_id", F.col("item_id").cast("string").alias("item")), "window_id")
    named = named.select("row_key", "item").distinct().groupBy("row_key").agg(F.array_sort(F.collect_list("item")).alias("items"))
    hits = exact.select("row_key", F.expr("array_sort(array_distinct(transform(c, x -> struct(x.start AS start, size(x.words) AS length))))").alias("passages")).join(named, "row_key", "left")
    none = F.array().cast("array<struct<start:int,length:int>>")
    return found.where("itself").select("doc_id", "row_key", "n_words").join(hits, "row_key", "left").select(
        "doc_id", "row_key", F.col("n_words").cast("long").alias("n_words"), F.coalesce("passages", none).alias("passages"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def covered_words(passages: Column) -> Column:
    """How many words the sorted passages cover; words in several count once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))
    add = lambda acc, p: F.struct((acc["n"] + F.greatest(p["start"] + p["length"] - F.greatest(acc["upto"], p["start"]), F.lit(0))).alias("n"), F.greatest(acc["upto"], p["start"] + p["length"]).alias("upto"))
    return F.aggregate(passages, start, add, lambda acc: acc["n"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for every document how many of its words lie in benchmark passages, and of which items."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = covered_words(F.col("passages"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"),
    )
