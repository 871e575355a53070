"""Steps of the quality classifiers: fits in little memory, sums over many tasks."""

import tracemalloc

import numpy as np
import pyarrow as pa

from pennant.llm import quality


def test_a_fit_spells_out_few_documents_at_a_time():
    chance = np.random.default_rng(7)
    slots = (chance.integers(0, 60, (8000, 4)) + [0, 60, 120, 180]).astype(np.uint8)
    label = (chance.random(8000) < np.where(slots[:, 0] > 30, 0.8, 0.2)).astype(np.float64)
    tracemalloc.start()
    try:
        model = quality.logistic(quality.metadata_features(slots), label)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 8e6  # as doubles, the features alone take 16 MB
    found = model.logits(quality.metadata_features(slots)) > 0
    assert (found == (slots[:, 0] > 30)).mean() > 0.95


def test_sums_of_many_tasks_are_complete_and_few_reach_the_driver(spark, monkeypatch):
    def pack(batches):
        for batch in batches:
            for i in batch.column("id").to_pylist():
                columns = np.full((2, 3), i, np.float32), np.zeros((2, 4), np.uint8), np.full(2, 0.5)
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["text", "slots", "luck"])

    reached = []
    collect = type(spark.range(0)).collect
    monkeypatch.setattr(type(spark.range(0)), "collect", lambda df: reached.append(collect(df)) or reached[-1])
    for parts in (1, 8, 70):
        pool = spark.range(0, 100, 1, parts).mapInArrow(pack, "text binary, slots binary, luck binary")
        found = quality._total(pool, lambda views, luck: np.array([views[0].sum(), views[1].sum(), len(luck)], np.float64))
        assert found.tolist() == [6 * 4950, 100 * 2 * 1, 200]
    assert [len(rows) for rows in reached] == [1, 8, 2]
