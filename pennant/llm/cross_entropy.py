"""Cross-entropy difference: how much a text reads like the target domain rather than the corpus at large.

Two bigram models are matched in everything but their counts: the target model
counts the target documents, the background model all documents.  Both tell
words and word pairs apart by 64-bit hashes and use the same smoothing.  A
document's score is its mean loss per word under the target model minus that
under the background model; lower is closer to the target.

A document's own words are taken out of the counts that score it.  Otherwise
every target document would look familiar to the model it helped to build.

The counts grow with the corpus, so no task holds them all.  Documents are dealt
into blocks of bounded size.  Each block sends its distinct words and pairs, with
their counts, to ranges of hashes; each range adds up what it gets and answers
every block with the sums for what that block asked.  A word or pair is sent once
by a block however often it occurs there, so frequent ones burden no task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm.joins import broadcast_if_small
from pennant.llm.words import ALPHANUMERIC, by_size, mix, word_hashes
from pennant.sources.outputs import publish
from pennant.sources.tables import read_table

#: Bytes of text in a block, and words and pairs in a range of hashes, on average.
BLOCK, RANGE = 16 << 20, 4 << 20
#: Weight of the smoother distribution behind each one, in words.
PRIOR = 8.0
#: Chance of any one word before anything is counted.
UNSEEN = 2.0**-20
_U = np.uint64


def words_and_pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word; hash of each word with the one before it (a text's first word has none); bounds of texts."""
    words, bounds = word_hashes(column, ALPHANUMERIC)
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    before[bounds[:-1][bounds[:-1] < bounds[1:]]] = 0
    with np.errstate(over="ignore"):
        return words, mix(before * _U(0x9E3779B97F4A7C15) ^ words), bounds


def _pack(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then their second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def _size(batches):
    """Bytes of text, words, and words of target documents in this task."""
    total = np.zeros(3, dtype=np.int64)
    for batch in by_size(batches, "text"):
        column = batch.column("text")
        n = np.diff(word_hashes(column, ALPHANUMERIC)[1])
        total += column.nbytes, n.sum(), n[batch.column("target").to_numpy(zero_copy_only=False).astype(bool)].sum()
    yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in total], ["bytes", "everything", "target"])


def _ask(ranges: int):
    def run(table: pa.Table) -> pa.Table:
        """A block's distinct words and pairs with their counts, one row for each range of hashes."""
        words, pairs, bounds = words_and_pairs(table["text"].combine_chunks())
        target = np.repeat(table["target"].to_numpy().astype(bool), np.diff(bounds))
        keys, everything = _distinct(np.concatenate([words, pairs]))
        some, times = _distinct(np.concatenate([words[target], pairs[target]]))
        counts = np.zeros(len(keys), dtype=np.int64)
        counts[np.searchsorted(keys, some)] = times
        number = ((keys >> _U(32)) * _U(ranges) >> _U(32)).astype(np.int64)
        held, at = np.unique(number, return_index=True)  # only ranges in which the block has keys
        upto = np.append(at[1:], len(keys))[: len(at)]
        rows = [(r, _pack(keys[a:b]), _pack(counts[a:b]), _pack(everything[a:b])) for r, a, b in zip(held.tolist(), at.tolist(), upto.tolist(), strict=True)]
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary(), pa.binary()))]
        return pa.Table.from_arrays([pa.array([table["block"][0].as_py()] * len(rows), pa.int64()), *columns], ["block", "range", "keys", "target", "everything"])

    return run


def _answer(table: pa.Table) -> pa.Table:
    """The sums over all blocks for the words and pairs of each block, in the order in which it sent them."""
    asked = [_unpack(x, np.uint64) for x in table["keys"].to_pylist()]
    keys, _ = _distinct(np.concatenate(asked))
    places = [np.searchsorted(keys, x) for x in asked]
    answers = []
    for name in ("target", "everything"):
        total = np.zeros(len(keys), dtype=np.int64)
        for place, counts in zip(places, table[name], strict=True):
            total[place] += _unpack(counts.as_py())
        answers.append(pa.array([_pack(total[place]) for place in places], pa.binary()))
    return pa.Table.from_arrays([table["block"], table["range"], *answers], ["block", "range", "target", "everything"])


def _own(key: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each word's or pair's key, a number below 2^40, occurs in its own text."""
    key = text * (1 << 40) + key
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])
    times = np.diff(np.append(np.flatnonzero(new), len(key)))
    out = np.empty(len(key), dtype=np.int64)
    out[order] = np.repeat(times, times)
    return out


def losses(c_word: np.ndarray, c_pair: np.ndarray, total: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Loss of each word in nats, from the counts of the word, of its pair and of all words; ``first`` marks texts' first words."""
    one = (c_word + PRIOR * UNSEEN) / (total + PRIOR)
    # the first word of a text has no word before it and follows the text's beginning
    before = np.append(0, c_word[:-1])
    before[first] = 0
    both = np.minimum(c_pair, before)
    return -np.log((both + PRIOR * one) / (before + PRIOR))


def _score(totals: tuple[int, int]):
    names = ["doc_id", "n_words", "target_loss", "background_loss", "score"]

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words, pairs, bounds = words_and_pairs(docs["text"].combine_chunks())
        place = np.unique(np.concatenate([words, pairs]), return_inverse=True)[1]
        word, pair = place[: len(words)], place[len(words) :]
        answers = answers.sort_by("range")
        counts = [np.concatenate([np.empty(0, np.int64), *map(_unpack, answers[name].to_pylist())]) for name in ("target", "everything")]
        n = np.diff(bounds)
        counted = [docs["target"].to_numpy().astype(np.int64), np.ones(len(n), dtype=np.int64)]
        sums = np.zeros((2, len(n)))
        # some texts at a time, which bounds the temporary arrays
        cuts = np.unique(np.append(np.searchsorted(bounds, np.arange(0, bounds[-1], 1 << 18)), len(n)))
        for i, j in zip(np.append(0, cuts[:-1]).tolist(), cuts.tolist(), strict=True):
            own, at = slice(bounds[i], bounds[j]), bounds[i : j + 1] - bounds[i]
            text = np.repeat(np.arange(j - i), n[i:j])
            if not len(text):
                continue
            own_word, own_pair = _own(word[own], text), _own(pair[own], text)
            for model in (0, 1):
                out = counted[model][i:j][text]
                loss = losses(counts[model][word[own]] - own_word * out, counts[model][pair[own]] - own_pair * out, totals[model] - n[i:j][text] * out, at[:-1][n[i:j] > 0])
                sums[model, i:j] = np.bincount(text, loss, j - i) / np.maximum(n[i:j], 1)
        return pa.Table.from_arrays([docs["doc_id"], pa.array(n, pa.int64()), *(pa.array(x, mask=n == 0) for x in (sums[0], sums[1], sums[0] - sums[1]))], names)

    return run


def cross_entropy_difference(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, target_loss, background_loss, score``.

    ``targets`` holds the doc_id of each target document.  Losses are nats per word.

    Texts that are null or hold no words have null losses and score.  Repeated ids in
    ``targets`` count once, null ids never; rows of ``docs`` that repeat a doc_id are
    counted and scored each.  With no target documents the target model knows
    nothing, and scores are high throughout.  Other columns are not read.
    """
    spark = docs.sparkSession
    targets = publish(spark, targets.where("doc_id IS NOT NULL").select("doc_id").distinct().withColumn("target", F.lit(True)), "target_ids")
    side = broadcast_if_small(targets)
    marked = docs.select("doc_id", "text").join(side, "doc_id", "left").select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    size = marked.mapInArrow(_size, "bytes long, everything long, target long").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("bytes", "everything", "target"))).first()
    # small corpora, too, should give every task a block and a range
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks, ranges = max(least, -(-size[0] // BLOCK)), max(least, -(-2 * size[1] // RANGE))
    # a row's own content names its block, so both readings of the rows agree on it
    dealt = marked.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInArrow(_ask(ranges), "block long, range long, keys binary, target binary, everything binary")
    answers = asked.groupBy("range").applyInArrow(_answer, "block long, range long, target binary, everything binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score((size[2], size[1])), "doc_id long, n_words long, target_loss double, background_loss double, score double")


def score_against_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by how much it reads like the documents labelled as good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return cross_entropy_difference(read_table(spark, data_dir, "documents"), good)
