"""Steps of the near duplicate join that run within tasks."""

import time
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from pennant.llm import bitmap
from pennant.llm.near_duplicates import _first_index, near_duplicates, repeated


def test_repeated_shingles_are_counted_once_for_every_set():
    sets = [np.array(s, dtype=np.uint64) for s in ([1, 5, 2**63 + 1], [5, 7], [5, 2**63 + 1], [])]
    values, times = repeated(sets)
    assert values.view(np.uint64).tolist() == [5, 2**63 + 1] and times.tolist() == [3, 2]
    assert [len(x) for x in repeated([np.array([3], dtype=np.uint64)])] == [0, 0]


def test_copies_add_no_index_entries():
    # texts made up for the test; 1 stands for its copies 2 and 3
    texts = ["a b c d e f g"] * 3 + ["h i j k l m n", None]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([1, 2, 3, 4, None], pa.int64()), "text": texts})
    words = np.zeros(bitmap.WORDS, dtype=np.uint64)
    np.bitwise_or.at(words, *bitmap._place(np.array([1, 4])))
    rows = _first_index(5, 80, SimpleNamespace(value=np.empty(0, dtype=np.uint64)), SimpleNamespace(value=words))([batch])
    entries = [e for b in rows for e in b.column("entry").to_pylist()]
    assert entries and len(entries) == len(set(entries))


def test_shingles_of_a_large_batch_take_little_memory():
    # made up for the test: 4 MB of text in one batch
    texts = [" ".join(f"{i}w{j}" for j in range(500)) for i in range(1200)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(1200), pa.int64()), "text": texts})
    every = SimpleNamespace(value=np.full(bitmap.WORDS, 2**64 - 1, dtype=np.uint64))
    run = _first_index(5, 80, SimpleNamespace(value=np.empty(0, dtype=np.uint64)), every)
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in run([batch])) == 1200 * 100
        assert tracemalloc.get_traced_memory()[1] < 25e6
    finally:
        tracemalloc.stop()


def test_shuffle_files_go_with_the_job_that_wrote_them(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = (files.apply(i).getName() for i in range(files.size()))
        return {n for n in names if n.startswith("shuffle_") and n.endswith(".data")}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, was = shuffled(), spark.conf.get(setting)
    # texts made up for the test
    near_duplicates(spark.createDataFrame([(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "h i j k l m n")], "doc_id long, text string"))
    end = time.time() + 20
    while (left := shuffled() - before) and time.time() < end:
        time.sleep(0.2)
    assert not left and spark.conf.get(setting) == was
