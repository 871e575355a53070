"""Document fingerprints as invertible Bloom lookup sketches.

A text's paragraphs, cut into pieces of at most 16 words, are hashed into the
cells of a small table; each cell holds a count, the XOR of its digests and the
XOR of their checks.  Subtracting the tables of two versions cancels all pieces
they share.  A cell left with one piece names it; taking that piece out of its
other cells frees more, until the table is empty and every differing digest is
known.  When too many pieces differ for the table, the pair is tried again with
a table four times as large.

Whole batches of pairs are built and peeled together with numpy.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pennant.llm.words import POWER, BLANK_SEPARATED, by_size, mix, text_bytes, words_of

_U = np.uint64
#: Rows of a table; each piece lies in one cell of each.
ROWS = 3
#: Cells in a row of the stored fingerprint, and of the first attempt to compare.
CELLS = 8
LONGEST = 16


def pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of each text's pieces, and which text each belongs to.

    A piece ends with its paragraph (line), after a word whose hash says so, which
    keeps later pieces the same when something is inserted before them, and after
    16 words.  A piece that occurs again in a text gets another digest each time.
    """
    data, at = text_bytes(column)
    words, bounds, begin = words_of(data, at, BLANK_SEPARATED)
    if not len(words):
        return np.empty(0, _U), np.empty(0, np.int64)
    text = np.repeat(np.arange(len(column)), np.diff(bounds))
    line = np.cumsum(data == 10)[begin]
    new = np.ones(len(words), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1]) | ((words[:-1] >> _U(8)) & _U(7) == 0)
    place = np.arange(len(words)) - np.maximum.accumulate(np.where(new, np.arange(len(words)), 0))
    new |= place % LONGEST == 0
    first = np.flatnonzero(new)
    with np.errstate(over="ignore"):
        digest = mix(np.add.reduceat(words * POWER[place % LONGEST], first))
        text = text[first]
        order = np.lexsort((digest, text))
        d, t = digest[order], text[order]
        same = np.append(False, (d[1:] == d[:-1]) & (t[1:] == t[:-1]))
        run = np.arange(len(d)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(d))))
        return mix(d + run.astype(_U) * _U(0x9E3779B97F4A7C15)), t


def _cells(digest: np.ndarray, table: np.ndarray, cells: int) -> np.ndarray:
    """Where each digest lies: one cell in each row of its table."""
    spread = mix(digest ^ _U(cells))
    return np.stack([(table * ROWS + r) * cells + ((spread >> _U(21 * r)) & _U(cells - 1)).astype(np.int64) for r in range(ROWS)])


def _check(digest: np.ndarray) -> np.ndarray:
    return (mix(digest ^ _U(0x5BD1E995)) >> _U(32)).astype(np.uint32)


def sketch(digest: np.ndarray, table: np.ndarray, n: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, digests and checks of ``n`` tables."""
    count, keys, checks = np.zeros(n * ROWS * cells, np.int64), np.zeros(n * ROWS * cells, _U), np.zeros(n * ROWS * cells, np.uint32)
    for at in _cells(digest, table, cells):
        count += np.bincount(at, minlength=len(count))
        np.bitwise_xor.at(keys, at, digest)
        np.bitwise_xor.at(checks, at, _check(digest))
    return count, keys, checks


def peel(count, keys, checks, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Take every nameable digest out of subtracted tables: its table, itself, +1 or -1; and which tables are not empty."""
    found = []
    while True:
        at = np.flatnonzero(np.abs(count) == 1)
        at = at[checks[at] == _check(keys[at])]
        if not len(at):
            break
        table, digest, sign = at // (ROWS * cells), keys[at], count[at]
        order = np.lexsort((digest, table))
        table, digest, sign = table[order], digest[order], sign[order]
        one = np.append(True, (table[1:] != table[:-1]) | (digest[1:] != digest[:-1]))
        table, digest, sign = table[one], digest[one], sign[one]
        found.append((table, digest, sign))
        for own in _cells(digest, table, cells):
            np.subtract.at(count, own, sign)
            np.bitwise_xor.at(keys, own, digest)
            np.bitwise_xor.at(checks, own, _check(digest))
    left = ((count != 0) | (keys != 0)).reshape(-1, ROWS * cells).any(1)
    table, digest, sign = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0, _U), np.empty(0, np.int64))
    return table, digest, sign, left


def differences(one, two, n: int, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests in which ``n`` pairs of texts differ: pair, digest, and +1 if only in the first, -1 if only in the second."""
    found, pairs = [], np.arange(n)
    while len(pairs):
        number = np.full(n, -1)
        number[pairs] = np.arange(len(pairs))
        tables = []
        for digest, text in (one, two):
            own = number[text]
            tables.append(sketch(digest[own >= 0], own[own >= 0], len(pairs), cells))
        (c1, k1, h1), (c2, k2, h2) = tables
        table, digest, sign, left = peel(c1 - c2, k1 ^ k2, h1 ^ h2, cells)
        done = ~left[table]
        found.append((pairs[table[done]], digest[done], sign[done]))
        pairs, cells = pairs[left], cells * 4
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0, _U), np.empty(0, np.int64))


def _texts(digest: np.ndarray, text: np.ndarray, n: int) -> pa.Array:
    count, keys, checks = sketch(digest, text, n, CELLS)
    cells = np.empty(len(count), dtype=[("count", "<u4"), ("digest", "<u8"), ("check", "<u4")])
    cells["count"], cells["digest"], cells["check"] = count, keys, checks
    return pa.array([base64.b64encode(row.tobytes()).decode() for row in cells.reshape(n, -1)], pa.string())


def compare_versions(df: DataFrame, text: str, others: list[str], keep: list[str], digests: bool = False) -> DataFrame:
    """Fingerprint the column ``text`` and each of ``others``, and compare ``text`` with them row by row.

    Returns the columns ``keep``; ``<column>_fingerprint`` for each text column; and
    for each of ``others`` ``<column>_likeness``, the share of all pieces that both
    texts have (1.0 for two texts without words).  With ``digests``, also
    ``<column>_removed`` and ``<column>_added``, the digests of the pieces that only
    ``text`` or only the other has.

    A null text counts as empty.  Equal texts have equal fingerprints.
    """
    schema = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep] + [f"`{c}_fingerprint` string" for c in (text, *others)] + [f"`{c}_likeness` double" for c in others]
    schema += [f"`{c}_{kind}` array<long>" for c in others for kind in ("removed", "added")] if digests else []

    def run(batches):
        for batch in by_size(batches, text, 1 << 20):
            n = batch.num_rows
            own = pieces(batch.column(text))
            held = np.bincount(own[1], minlength=n)
            prints, likeness, changed = [_texts(*own, n)], [], []
            for c in others:
                other = pieces(batch.column(c))
                prints.append(_texts(*other, n))
                pair, digest, sign = differences(own, other, n)
                removed, added = np.bincount(pair[sign > 0], minlength=n), np.bincount(pair[sign < 0], minlength=n)
                union = held + added
                likeness.append(pa.array(np.where(union == 0, 1.0, (held - removed) / np.maximum(union, 1))))
                if digests:
                    for which in (1, -1):
                        order = np.lexsort((digest[sign == which], pair[sign == which]))
                        at = np.append(0, np.cumsum(np.bincount(pair[sign == which], minlength=n))).astype(np.int32)
                        changed.append(pa.ListArray.from_arrays(pa.array(at), pa.array(digest[sign == which][order].view(np.int64))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *prints, *likeness, *changed], [s.split("`")[1] for s in schema])

    return df.select(*dict.fromkeys([*keep, text, *others])).mapInArrow(run, ", ".join(schema))
