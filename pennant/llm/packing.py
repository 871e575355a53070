"""Packing documents into training sequences with a steady mixture of sources.

Each source is a queue of tokens.  The token stream is filled in windows (one
training batch each), and in every window each source gets its target share of
tokens, served by deficit round-robin: a source earns credit at its rate, a
quantum of its queue is served when the credit covers it, and what is left over
or owed is carried on.

Replaying all earlier windows to know the deficits at a given one would need one
task for everything.  Instead the round-robin is written in closed form: the
``j``-th quantum of a source with rate ``r`` is due at time ``j / r``, and the
stream is all quanta in the order they are due.  How much each source has given
by any point of the stream, and so every deficit there, follows from the queue
totals alone, so each task places its own documents and deficits carry across
windows and partitions.  No token is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm.words import by_size
from pennant.session import new_run_dir
from pennant.sources.tables import read_table

SEQUENCE = 1024
#: Sequences in a window, the unit whose mixture is held to the target.
WINDOW_SEQUENCES = 64
QUANTUM = 256
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL = {"<|endoftext|>": 50256}


#: A run of white space that the pattern above can no longer split, looked for where runs begin.
BLANK_RUN = re.compile(r"(?<!\s)\s{100000}")


def load_encoder(ranks_file: str):
    """Encoder of text to ids from a rank file (base64 token and id per line).

    Texts with very long runs of white space are encoded by the slower ``tokenizers``
    library instead, from the same vocabulary in a ``.json`` file beside the rank file.
    """
    import tiktoken

    with open(ranks_file, "rb") as fh:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, fh)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    @cache
    def plain():
        from tokenizers import Tokenizer

        return Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")

    def encode(text: str) -> np.ndarray:
        if BLANK_RUN.search(text):
            return np.array(plain().encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return encoding.encode_to_numpy(text, allowed_special="all")

    return encode


class Mixture:
    """What each source has given after any number of tokens of the stream."""

    def __init__(self, totals: list[int], rates: list[float] | None = None, quantum: int = QUANTUM):
        self.totals, self.quantum = np.array(totals, dtype=np.int64), quantum
        rates = np.array(rates if rates is not None else totals, dtype=np.float64)
        if (rates <= 0).any():
            raise ValueError("every source that holds tokens needs a rate above 0")
        self.rates = rates / rates.sum() / quantum
        self.end = float((self.totals / self.rates / quantum).max() * 1.001 + 4 / self.rates.min()) if len(totals) else 0.0

    def served(self, time: np.ndarray) -> np.ndarray:
        """Tokens of each source due by each time."""
        return np.minimum(self.totals, self.quantum * np.floor(time[:, None] * self.rates).astype(np.int64))

    def given(self, tokens: np.ndarray) -> np.ndarray:
        """Tokens of each source among the first ``tokens`` of the stream."""
        # the latest time by which no more than that is due, found over the bit patterns of doubles
        lo, hi = np.zeros(len(tokens), np.int64), np.full(len(tokens), np.float64(self.end).view(np.int64))
        while (hi - lo > 1).any():
            mid = lo + (hi - lo) // 2
            below = self.served(mid.view(np.float64)).sum(1) <= tokens
            lo, hi = np.where(below, mid, lo), np.where(below, hi, mid)
        done = self.served(lo.view(np.float64))
        due = self.served(hi.view(np.float64)) - done
        rest = (tokens - done.sum(1))[:, None] - (np.cumsum(due, 1) - due)
        return done + np.clip(rest, 0, due)


def _tokenize(ranks_file: str):
    """Token ids of each document, ended by id 0, and its place in its source's queue within the task."""
    schema = ["doc_id", "source", "part", "at", "n_tokens", "ids"]

    def run(batches):
        from pyspark import TaskContext

        part, encode, queue = TaskContext.get().partitionId(), load_encoder(ranks_file), {}
        for batch in by_size(batches, "text"):
            at, sizes, ids = [], [], []
            for source, text in zip(batch.column("source").to_pylist(), batch.column("text").to_pylist(), strict=True):
                own = np.append(encode(text or ""), 0).astype("<u2")
                at.append(queue.get(source, 0))
                queue[source] = at[-1] + len(own)
                sizes.append(len(own))
                ids.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array([part] * len(at), pa.int32()), pa.array(at, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())], schema)

    return run


def _place(mixture: Mixture, number: dict, window: int, sequence: int):
    """Cut each document where its window or sequence ends."""
    total = int(mixture.totals.sum())
    schema = ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]

    def windows_of(source, begins, ends):
        """Windows that may hold these parts of a queue, with the queue places where each begins and ends and the source's place in it."""
        j = np.unique(np.concatenate([np.arange(a // mixture.quantum, (b - 1) // mixture.quantum + 1) for a, b in zip(begins, ends, strict=True)]))
        upto = mixture.served((j + 1) / mixture.rates[source]).sum(1)
        slack = mixture.quantum * (len(mixture.totals) + 1)
        lo, hi = np.maximum(upto - slack, 0) // window, np.minimum(upto + slack, total - 1) // window
        w = np.unique(np.concatenate([lo + k for k in range(int((hi - lo).max()) + 1)]))
        w = w[w * window < total]
        first, last = mixture.given(w * window), mixture.given(np.minimum((w + 1) * window, total))
        before = (last - first)[:, :source].sum(1) + w * window
        used = last[:, source] > first[:, source]
        return first[used, source], last[used, source], before[used]

    def run(batches):
        for batch in batches:
            ids, source = batch.column("ids"), [number[s] for s in batch.column("source").to_pylist()]
            begin = batch.column("begin").to_numpy()
            size = batch.column("n_tokens").to_numpy()
            kinds, out = np.array(source), []
            for s in np.unique(kinds):
                rows = np.flatnonzero(kinds == s)
                first, last, before = windows_of(s, begin[rows], begin[rows] + size[rows])
                at = np.searchsorted(first, begin[rows], side="right") - 1
                first, last, before = first.tolist(), last.tolist(), before.tolist()
                for row, w in zip(rows.tolist(), at.tolist(), strict=True):
                    own, a, b = np.frombuffer(ids[row].as_buffer(), "<u2").astype("<u4"), int(begin[row]), int(begin[row] + size[row])
                    q = a
                    while q < b:
                        if q >= last[w]:
                            w += 1
                        if not first[w] <= q < last[w]:
                            raise AssertionError("a part of a queue lies in no window")
                        place = before[w] + q - first[w]
                        upto = min(b, last[w], q + sequence - place % sequence)
                        out.append((row, q - a, upto - q, place // sequence, place % sequence, own[q - a : upto - a].tobytes()))
                        q = upto
            for i in range(0, len(out), 5000):
                row, start, length, seq, offset, cut = zip(*out[i : i + 5000], strict=True)
                take = pa.array(row, pa.int64())
                long = lambda x: pa.array(x, pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(take), batch.column("source").take(take), long(start), long(length), batch.column("n_tokens").take(take), long(seq), long(offset), pa.array(cut, pa.binary())], schema)

    return run


def pack(docs: DataFrame, ranks_file: str, targets: dict | None = None, sequence: int = SEQUENCE, window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """Pack all documents into sequences; one row per piece of a document.

    ``doc_id, source, start, length, doc_tokens, sequence_id, offset, token_ids``
    (little-endian unsigned 32-bit).  A document is its text's ids followed by id 0;
    a null text is empty.  All sequences are full but the last.

    ``targets`` gives each source's share of tokens; a source that runs out leaves
    its share to the others.  By default each share is the source's part of all
    tokens, so that the mixture stays the same to the end.  Documents without a
    source form a source of their own.  Rows that repeat a doc_id are packed each.
    Other columns of ``docs`` are not read.  The number of sources must be small
    enough for one list of totals in every task.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "tokens")
    schema = "doc_id long, source string, part int, at long, n_tokens long, ids binary"
    docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text").mapInArrow(_tokenize(ranks_file), schema).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.schema(schema).parquet(path)

    parts = tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    totals = {r["source"]: r["n"] for r in parts.groupBy("source").agg(F.sum("n").alias("n")).orderBy("source").collect()}
    rates = None if targets is None else [float(targets[s]) for s in totals]
    mixture = Mixture(list(totals.values()), rates)
    before = parts.selectExpr("source", "part", "sum(n) OVER (PARTITION BY source ORDER BY part) - n AS before")
    placed = tokens.join(before, ["source", "part"]).select("doc_id", "source", (F.col("before") + F.col("at")).alias("begin"), "n_tokens", "ids")
    return placed.mapInArrow(
        _place(mixture, {s: i for i, s in enumerate(totals)}, sequence * window_sequences, sequence),
        "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary",
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, n_tokens, token_ids``: the packed sequences themselves, ready to write."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda acc, p: F.concat(acc, p["token_ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("token_ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences with the corpus' own mixture of sources."""
    return digests(pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def digests(pieces: DataFrame) -> DataFrame:
    """The layout of the pieces, with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
