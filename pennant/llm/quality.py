"""Document quality by co-training two classifiers that see different things.

One classifier sees the text: how it is spelled, punctuated and repeated.  The
other sees the page's metadata: source, language and length.  Each starts from
the labelled documents.  In every round, each labels the unlabelled documents
it is surest of, and the other learns from them.  Finally both are calibrated on
labelled documents that neither has learned from, and their calibrated votes are
combined into one score for every document.

All unlabelled documents take part.  Their features are written once; every task
then scores its own documents and adds up what a Newton step needs of them, so
only sums of a fixed size reach Spark's driver.  Which documents were handed over
follows from the earlier rounds' models and is worked out anew in each pass.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm.samples import balanced_ids
from pennant.llm.words import BLANK_SEPARATED, by_size, text_bytes, words_of
from pennant.sources.outputs import publish
from pennant.sources.tables import read_table

#: Most labelled documents of either kind to fit on.
SAMPLE = 4000
ROUNDS = 4
#: Share of the unlabelled documents that a classifier hands over in a round, and how sure it must be.
HANDED, SURE = 0.1, 0.95
#: A document is kept unless its score is below this; well under 0.5, as losing a good document costs more.
KEEP_FROM = 0.2
METADATA_SLOTS = 256
#: Labelled documents whose features are spelled out at a time on Spark's driver.
BLOCK = 500
#: So many tasks' sums are added up in one task, and at most so many reach Spark's driver.
TOGETHER = 8
#: Bins per unit of a logit in which documents are ranked, and the largest logit.
FINE, LARGEST = 64, 30

_BYTE = np.arange(256)
_KINDS = {
    "upper": (_BYTE >= 65) & (_BYTE <= 90), "digit": (_BYTE >= 48) & (_BYTE <= 57),
    "mark": np.isin(_BYTE, list(b".,;:!?'\"()-")), "shout": _BYTE == 33,
    "symbol": np.isin(_BYTE, list(b"#$%&*+/<=>@[\\]^_`{|}~")), "line": _BYTE == 10,
}


def text_features(column: pa.Array) -> np.ndarray:
    """Shares between 0 and 1, and the length, of each whole text; 0 for texts without words."""
    data, at = text_bytes(column)
    words, bounds, _ = words_of(data, at, BLANK_SEPARATED)
    size, n = np.maximum(np.diff(at), 1), np.diff(bounds)
    share = [np.diff(np.append(0, np.cumsum(kind[data]))[at]) for kind in _KINDS.values()]
    again = np.append(False, words[1:] == words[:-1])
    again[bounds[:-1][n > 0]] = False
    repeated = np.diff(np.append(0, np.cumsum(again))[bounds]) / np.maximum(n, 1)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]) / np.maximum(n, 1)
    # a long text repeats common words anyway, so what counts is how far below the usual it is
    scarce = np.maximum(0, 1 - distinct * np.sqrt(np.maximum(n, 1)) / 4) * (n > 16)
    per_word = [x / np.maximum(n, 1) for x in share]
    dense = np.minimum(np.stack([*(x / size for x in share), *per_word, repeated, distinct, scarce], 1), 3.0)
    return np.hstack([dense, np.minimum(dense * 4, 1.0), np.log1p(n)[:, None] / 8, (n == 0)[:, None]]).astype(np.float64)


def metadata_slots(source: list, lang: list, n_chars: list) -> np.ndarray:
    """Slots of the source, the language, the length class, and the source with the length class."""
    out = np.zeros((len(source), 4), dtype=np.uint8)
    for i, (s, g, n) in enumerate(zip(source, lang, n_chars, strict=True)):
        long = int(np.log2(max(n or 0, 0) + 1))
        out[i] = [zlib.crc32(name.encode()) % METADATA_SLOTS for name in (f"source {s}", f"lang {g}", f"length {long}", f"{s} {long}")]
    return out


def metadata_features(slots: np.ndarray) -> np.ndarray:
    """1 in each of a document's slots, 0 elsewhere."""
    out = np.zeros((len(slots), METADATA_SLOTS), dtype=np.uint8)
    out[np.arange(len(slots))[:, None], slots] = 1
    return out


@dataclass
class Logistic:
    mean: np.ndarray
    scale: np.ndarray
    weight: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weight[:-1] + self.weight[-1], -LARGEST, LARGEST)


def _blocks(n: int) -> list[slice]:
    return [slice(i, i + BLOCK) for i in range(0, n, BLOCK)]


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Logistic:
    """Ridge-penalized logistic regression by Newton's method, both labels weighted alike."""
    mean = x.mean(0)
    scale = np.maximum(np.sqrt(sum(((x[b] - mean) ** 2).sum(0) for b in _blocks(len(x))) / len(x)), 1e-3)
    weight = np.zeros(x.shape[1] + 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    each = np.where(y > 0.5, 0.5 / share, 0.5 / (1 - share))
    penalty = np.append(np.full(x.shape[1], ridge), 1e-3)
    for _ in range(12):
        slope, curve = penalty * weight, np.diag(penalty)
        for b in _blocks(len(x)):
            a = np.hstack([(x[b] - mean) / scale, np.ones((len(x[b]), 1))])
            p = 1 / (1 + np.exp(-np.clip(a @ weight, -30, 30)))
            slope += a.T @ (each[b] * (p - y[b]))
            curve += (a.T * (each[b] * np.maximum(p * (1 - p), 1e-5))) @ a
        step = np.linalg.solve(curve, slope)
        weight -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
    return Logistic(mean, scale, weight)


@dataclass
class Model:
    views: list[Logistic]
    votes: Logistic

    def scores(self, views: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each view's own score and the combined one."""
        logits = [m.logits(x) for m, x in zip(self.views, views, strict=True)]
        both = self.votes.logits(np.stack(logits, 1))
        return tuple(1 / (1 + np.exp(-x)) for x in (*logits, both))


@dataclass
class Turn:
    """One round: both models, and for each the ranks below and above which it hands documents over."""

    models: list[Logistic]
    cuts: list[tuple[float, float]]


def _rank(logits: np.ndarray, luck: np.ndarray) -> np.ndarray:
    """Orders documents by logit, and those in one fine bin by their ``luck`` from 0 to 1."""
    return np.floor(logits * FINE) + luck


def _handed(turns: list[Turn], views: list[np.ndarray], luck: np.ndarray) -> list[np.ndarray]:
    """The labels that unlabelled documents have got for each view so far; NaN for none."""
    own, sure = [np.full(len(luck), np.nan) for _ in views], np.log(SURE / (1 - SURE))
    for turn in turns:
        for k, other in ((0, 1), (1, 0)):
            logits = turn.models[k].logits(views[k])
            rank, left = _rank(logits, luck), np.isnan(own[other])
            own[other][left & (logits < -sure) & (rank < turn.cuts[k][0])] = 0
            own[other][left & (logits > sure) & (rank >= turn.cuts[k][1])] = 1
    return own


def _newton_sums(model: Logistic, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For either label: sums of the features and their squares, slope and curvature of the loss; NaN labels are left out."""
    out = []
    for label in (0, 1):
        a = np.hstack([x[y == label], np.ones((int((y == label).sum()), 1))])
        p = 1 / (1 + np.exp(-model.logits(a[:, :-1])))
        out.append(np.vstack([a.sum(0), (a * a).sum(0), a.T @ (p - label), (a.T * np.maximum(p * (1 - p), 1e-5)) @ a]))
    return np.stack(out)


def _newton_step(model: Logistic, sums: np.ndarray, ridge: float = 1.0) -> tuple[Logistic, float]:
    """The model after one step as in ``logistic``, from the sums over all documents, and how far it moved."""
    n = sums[:, 0, -1]
    mean = sums[:, 0, :-1].sum(0) / n.sum()
    scale = np.maximum(np.sqrt(np.maximum(sums[:, 1, :-1].sum(0) / n.sum() - mean**2, 0)), 1e-3)
    share = np.clip(n[1] / n.sum(), 1e-3, 1 - 1e-3)
    both = sums[0] * (0.5 / (1 - share)) + sums[1] * (0.5 / share)
    # the sums are of plain features; this turns them into those of standardized ones
    turn = np.diag(np.append(1 / scale, 1.0))
    turn[:-1, -1] = -mean / scale
    plain = model.weight[:-1] / model.scale
    weight = np.append(plain * scale, model.weight[-1] + plain @ (mean - model.mean))
    penalty = np.append(np.full(len(mean), ridge), 1e-3)
    step = np.linalg.solve(turn @ both[3:] @ turn.T + np.diag(penalty), turn @ both[2] + penalty * weight)
    far = np.abs(step).max()
    return Logistic(mean, scale, weight - step * min(1.0, 4 / max(far, 1e-9))), far


def _total(pool: DataFrame, sums) -> np.ndarray:
    """``sums(views, luck)`` added up over all unlabelled documents: in each task, then in groups of tasks until few are left."""

    def add(batches):
        total = 0
        for batch in batches:
            for text, slots, luck in zip(*(batch.column(c) for c in ("text", "slots", "luck")), strict=True):
                luck = np.frombuffer(luck.as_py())
                views = [np.frombuffer(text.as_py(), np.float32).reshape(len(luck), -1).astype(np.float64), metadata_features(np.frombuffer(slots.as_py(), np.uint8).reshape(-1, 4))]
                total = total + sums(views, luck)
        yield from row(total)

    def join(batches):
        total = 0
        for batch in batches:
            for own in batch.column("sums"):
                total = total + np.frombuffer(own.as_py())
        yield from row(total)

    def row(total):
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    rows, parts = pool.mapInArrow(add, "sums binary"), pool.rdd.getNumPartitions()
    while parts > TOGETHER:
        parts = -(-parts // TOGETHER)
        rows = rows.repartition(parts).mapInArrow(join, "sums binary")
    return sum(np.frombuffer(r.sums) for r in rows.collect())


def _cuts(counts: np.ndarray, few: int) -> tuple[float, float]:
    """Ranks that part the ``few`` lowest and the ``few`` highest documents from the rest, from the documents in each bin."""
    ends = []
    for own in (counts, counts[::-1]):
        upto = np.cumsum(own)
        at = int(np.searchsorted(upto, few))
        ends.append(len(own) if at == len(own) else at + (few - upto[at] + own[at]) / own[at])
    return ends[0] - LARGEST * FINE, len(counts) - ends[1] - LARGEST * FINE


def co_train(views: list[np.ndarray], label: np.ndarray, pool: DataFrame, rounds: int = ROUNDS) -> Model:
    """``views`` and ``label`` are of labelled documents, ``pool`` holds the others.  Without both labels every document scores high."""
    if len(np.unique(label)) < 2:
        flat = lambda n, w: Logistic(np.zeros(n), np.ones(n), np.append(np.zeros(n), w))
        return Model([flat(v.shape[1], 0.0) for v in views], flat(2, 4.0))
    known = np.arange(len(label))
    rest, taught = known[::4], np.setdiff1d(known, known[::4])
    if len(np.unique(label[taught])) < 2 or len(np.unique(label[rest])) < 2:
        rest = taught = known
    shown, told = [v[taught] for v in views], label[taught]
    models = [logistic(v, told) for v in shown]
    pool = publish(pool.sparkSession, pool.mapInArrow(_packed, "text binary, slots binary, luck binary"), "quality_features")
    turns, bins = [], 2 * LARGEST * FINE + 1
    for _ in range(rounds if not pool.isEmpty() else 0):

        def ranks(views, luck, turns=tuple(turns), models=tuple(models)):
            own = _handed(turns, views, luck)
            counts = [np.bincount((np.floor(models[k].logits(views[k])[np.isnan(own[1 - k])] * FINE)).astype(np.int64) + LARGEST * FINE, minlength=bins) for k in (0, 1)]
            return np.concatenate([*counts, [len(luck)]]).astype(np.float64)

        found = _total(pool, ranks)
        few = max(1, int(found[-1] * HANDED / 2))
        turns.append(Turn(models, [_cuts(found[:bins], few), _cuts(found[bins:-1], few)]))
        for _ in range(12):

            def sums(views, luck, turns=tuple(turns), models=tuple(models)):
                return np.concatenate([_newton_sums(m, v, y).ravel() for m, v, y in zip(models, views, _handed(turns, views, luck), strict=True)])

            all_, at, steps = _total(pool, sums), 0, []
            for m, v in zip(models, shown, strict=True):
                own = sum(_newton_sums(m, v[b], told[b]) for b in _blocks(len(told)))
                steps.append(_newton_step(m, own + all_[at : at + own.size].reshape(own.shape)))
                at += own.size
            models = [m for m, _ in steps]
            if max(far for _, far in steps) < 0.01:
                break
    return Model(models, logistic(np.stack([m.logits(v[rest]) for m, v in zip(models, views, strict=True)], 1), label[rest], ridge=0.1))


def _slots(batch: pa.RecordBatch) -> np.ndarray:
    return metadata_slots(*(batch.column(c).to_pylist() for c in ("source", "lang", "n_chars")))


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [text_features(batch.column("text")), metadata_features(_slots(batch))]


def _features(batches):
    """Each document's features as bytes, which take little room where they are gathered."""
    for batch in by_size(batches, "text"):
        columns = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (text_features(batch.column("text")), _slots(batch))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *columns], ["doc_id", "label", "text", "slots"])


def _packed(batches):
    """The features of many documents in each row."""
    for batch in by_size(batches, "text"):
        luck = batch.column("luck").to_numpy().view(np.uint64) / 2.0**64
        columns = text_features(batch.column("text")).astype(np.float32), _slots(batch), np.minimum(luck, 1 - 2.0**-20)
        yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["text", "slots", "luck"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Co-train on at most ``sample`` documents of either label, ``labels(doc_id, quality)``, and all other documents."""
    chosen = F.broadcast(publish(docs.sparkSession, balanced_ids(labels, "quality", sample), "quality_sample"))
    docs = docs.select("doc_id", "text", "source", "lang", F.col("n_chars").cast("long"))
    rows = docs.join(chosen, "doc_id").mapInArrow(_features, "doc_id long, label int, text binary, slots binary").toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    text, slots = (np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in (("text", np.float64), ("slots", np.uint8)))
    views = [text.reshape(len(rows), text_features(pa.array([""])).shape[1])[order], metadata_features(slots.reshape(len(rows), 4)[order])]
    others = docs.join(chosen, "doc_id", "left_anti").withColumn("luck", F.xxhash64("doc_id", "text"))
    return co_train(views, rows["label"].to_numpy()[order].astype(np.float64), others)


def quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, text_score, metadata_score, score, keep`` for each row of ``docs``; scores run from 0 to 1, good texts high.

    A null text counts as empty; null metadata are a class of their own.  Other
    columns than doc_id, text, source, lang and n_chars are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in by_size(batches, "text"):
            scores = shared.value.scores(_views(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, scores), pa.array(scores[-1] >= KEEP_FROM)], ["doc_id", "text_score", "metadata_score", "score", "keep"])

    return docs.select("doc_id", "text", "source", "lang", F.col("n_chars").cast("long")).mapInArrow(run, "doc_id long, text_score double, metadata_score double, score double, keep boolean")


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose score is high enough, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in by_size(batches, "text"):
            yield batch.filter(pa.array(shared.value.scores(_views(batch))[-1] >= KEEP_FROM))

    # a name with a dot would be taken for a field of a struct
    rows = docs.withColumn("n_chars", F.col("n_chars").cast("long")).toDF(*[f"column {i}" if "." in c else c for i, c in enumerate(docs.columns)])
    return rows.mapInArrow(run, rows.schema).toDF(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from its text and its metadata."""
    docs = read_table(spark, data_dir, "documents")
    return quality(docs, train(docs, read_table(spark, data_dir, "labels")))
