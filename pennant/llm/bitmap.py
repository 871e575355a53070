"""A membership filter of bounded size: a bitmap of hashed keys, broadcast to the tasks.

It lets a scan drop most rows that a later exact join would drop anyway, before
they are shuffled.  A key that was put in is always found; other keys are found
now and then, more often the fuller the bitmap gets, so the exact join stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.words import mix

#: The bitmap has 2**20 words of 64 bits: 8 MB in each task, whatever the input.
WORDS = 1 << 20


def _place(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    spread = mix(keys.astype(np.int64, copy=False).view(np.uint64))
    return (spread % np.uint64(WORDS)).astype(np.int64), np.left_shift(np.uint64(1), (spread >> np.uint64(40)) & np.uint64(63))


def build(df: DataFrame, key: str) -> Broadcast:
    """The bitmap of a column of longs.  At most one row per word reaches Spark's driver."""

    def partial(batches):
        words = np.zeros(WORDS, dtype=np.uint64)
        for batch in batches:
            np.bitwise_or.at(words, *_place(batch.column(0).drop_null().to_numpy(zero_copy_only=False)))
        used = np.flatnonzero(words)
        for i in range(0, len(used), 50_000):
            part = used[i : i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(words[part].view(np.int64))], ["word", "bits"])

    rows = df.select(key).mapInArrow(partial, "word int, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(WORDS, dtype=np.uint64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return df.sparkSession.sparkContext.broadcast(words)


def contains(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at, bit = _place(keys)
    return (words[at] & bit) != 0
