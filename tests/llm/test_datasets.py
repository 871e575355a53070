"""Whitening, dataset manifests and resharding on rows made up for the test, against plain computations."""

import collections
import hashlib
import itertools
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from pennant.llm import manifest, resharding, whitening


def vectors():
    rnd = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rnd.standard_normal((300, 20)) * np.linspace(1, 3, 20) @ np.linalg.qr(rnd.standard_normal((20, 20)))[0])]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]  # one vector very often
    return rows, [(None, rows[3][1]), (1, None), (2, [None] * 20), (3, [float("nan")] + [0.0] * 19), (4, [float("inf")] * 20), (5, [1.0, 2.0]), (6, [])]


def test_whitening_equals_a_direct_solution(spark):
    good, odd = vectors()
    df = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>").repartition(7)
    rows = df.where(whitening.is_complete(F.col("embedding"))).select("vec_id", whitening.fixed_point(F.col("embedding")).alias("x"))
    model = whitening.fit(rows, "x")
    x = np.floor(64 * np.array([v for _, v in good])).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    assert model.count == len(distinct) == 300 and (model.total == distinct.sum(0)).all()
    value, axes = np.linalg.eigh(np.cov(distinct.T - distinct.mean(0)[:, None], bias=True))
    np.testing.assert_allclose(model.variance, value[::-1][:16], rtol=1e-10)
    np.testing.assert_allclose(np.abs((axes[:, ::-1][:, :16] * model.components).sum(0)), 1, atol=1e-10)
    assert model.identity_error < 1e-10
    out = {r.vec_id: r for r in whitening.whiten(rows, "x", model, ["vec_id"]).collect()}
    assert set(out) == {i for i, _ in good} | {None}  # odd vectors are left out, a missing id is not
    for k in (0, 7, 299):
        assert out[k].deviation == sum((model.count * int(a) - int(s)) ** 2 for a, s in zip(x[k], model.total, strict=True))
        np.testing.assert_allclose(out[k].whitened, (x[k] - distinct.mean(0)) @ model.components / np.sqrt(model.variance), atol=1e-8)
    assert out[1005].whitened == out[7].whitened


def test_eigenvalues_in_clusters_are_all_found(spark):
    rnd = np.random.default_rng(2)
    q = np.linalg.qr(rnd.standard_normal((40, 40)))[0]
    value = np.array([9.0] * 12 + [5.0, 5.0 + 1e-7] + [1.0] * 20 + [0.0] * 6)  # repeated, nearly equal, and none
    a = q * value @ q.T
    found, axes = whitening.principal_components(spark, (a + a.T) / 2, 40)
    np.testing.assert_allclose(found, sorted(value[value > 0], reverse=True), atol=1e-10)
    np.testing.assert_allclose(axes.T @ axes, np.eye(34), atol=1e-8)


def test_whitening_without_variance_or_rows(spark):
    one = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id long, x array<long>")
    model = whitening.fit(one, "x")
    assert [(r.deviation, r.whitened) for r in whitening.whiten(one, "x", model, []).collect()] == [(0, []), (0, [])]
    assert whitening.fit(one.where("false"), "x") is None
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(os.path.join(folder, "embeddings.parquet"))
    assert whitening.whitened_embeddings(spark, folder).collect() == []


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_plain_trees(spark, levels):
    groups = {None: 3, "a": 37, "b": 1, "é": 16}
    rows = [(g, i if i else None, sha(str(g), str(i)), sha("new", str(i)) if i % 3 == 1 else None) for g, n in groups.items() for i in range(n)]
    df = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, now string").repartition(5)
    found = {(r.lang, r.doc_id): r for r in manifest.prove(df, "lang", "doc_id", "leaf", "now", levels).collect()}
    trees = {g: tree([r[2] for r in rows if r[0] == g]) for g in groups}
    over = tree([t[-1][0] for t in trees.values()])
    assert len(found) == len(rows)
    for g, key, leaf, now in rows:
        r = found[g, key]
        assert (r.leaf, r.subroot, r.root) == (leaf, trees[g][-1][0], over[-1][0])
        node, copy = leaf, now
        for k, at in enumerate(r.path):
            node = sha(at.left, node, at.right)
            if now:
                copy = sha(at.left, copy, at.right)
                assert r.copies[k + 1] == copy
        assert node == r.root and (r.copies is None) == (now is None)
    assert manifest.prove(df.where("false"), "lang", "doc_id", "leaf", "now").collect() == []


@pytest.mark.parametrize("levels", [2, 12])
def test_versions_share_all_but_the_changed_row(spark, levels):
    groups = {"a": 21, "b": 1, "c": 6}
    rows = [(g, i, sha(g, str(i)), sha("new", g, str(i)) if i % 5 == 0 else None) for g, n in groups.items() for i in range(n)]
    df = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, now string").repartition(3)
    trees = [tree([r[2] for r in rows if r[0] == g]) for g in groups]
    below = {}
    for levels_up in [*trees, tree([t[-1][0] for t in trees])]:
        for low, high in itertools.pairwise(levels_up):
            below |= {node: low[2 * i : 2 * i + 2] for i, node in enumerate(high)}
    leaves = lambda node, links: [x for child in links[node] for x in leaves(child, links)] if node in links else [node]
    found = manifest.prove(df, "lang", "doc_id", "leaf", "now", levels).where("version IS NOT NULL").collect()
    assert len(found) == sum(r[3] is not None for r in rows)
    for r in found:
        assert [v.digest for v in r.version] == r.copies and not {v.digest for v in r.version} & set(below)
        links = below | {v.digest: [x for x in (v.left, v.right) if x] for v in r.version[1:]}
        assert leaves(r.copies[-1], links) == [now if (g, i) == (r.lang, r.doc_id) else leaf for g, i, leaf, now in rows]


def test_leaf_digests_tell_values_from_nulls(spark):
    df = spark.createDataFrame([(1, "é"), (None, None), (2, "")], "n int, t string")
    assert [r[0] for r in df.select(manifest.leaf_digest([F.col("n"), F.col("t")])).collect()] == [sha("1:12:é"), sha("--"), sha("1:20:")]


def test_transfers_cost_as_little_as_any():
    rnd = np.random.default_rng(4)
    for _ in range(60):
        m, n = rnd.integers(1, 4, 2)
        supply, cost = rnd.integers(0, 4, m), rnd.integers(0, 6, (m, n))
        room = rnd.multinomial(supply.sum() + rnd.integers(0, 3), np.ones(n) / n)
        flow = resharding.cheapest_transfers(supply, room, cost)
        assert (flow.sum(1) == supply).all() and (flow.sum(0) <= room).all() and (flow >= 0).all()
        units = [i for i, s in enumerate(supply) for _ in range(s)]
        ways = (w for w in itertools.product(range(n), repeat=len(units)) if all(w.count(j) <= room[j] for j in range(n)))
        assert (flow * cost).sum() == min(sum(cost[i, j] for i, j in zip(units, w, strict=True)) for w in ways)


@pytest.mark.parametrize("files", [1, 5, 11])
def test_resharding_keeps_all_rows_and_balances_bytes(spark, files):
    rows = [(i if i % 50 else None, None if i % 41 == 0 else "é" * (i * 7919 % 900) if i % 9 else "word " * 2000, i, "x") for i in range(1500)]
    rows += [rows[5]] * 400
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, `n.chars` int, slot string").repartition(files).write.parquet(path)
    out = resharding.reshard(spark.read.parquet(path), [1, 1, 2])
    assert out.columns == ["doc_id", "text", "n.chars", "shard", "slot"]
    got = out.collect()
    assert collections.Counter(tuple(r)[:3] for r in got) == collections.Counter(r[:3] for r in rows)
    slots, size = collections.defaultdict(list), collections.Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        size[r.shard] += len((r.text or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    total = sum(size.values())
    assert [abs(size[j] - share * total / 4) < 0.005 * total for j, share in enumerate([1, 1, 2])] == [True] * 3


def test_resharding_leaves_files_alone_that_fit(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for k, texts in enumerate((["a" * 99] * 60, ["b" * 99] * 20, ["c" * 99] * 40)):
        spark.createDataFrame([(k, t) for t in texts], "doc_id int, text string").coalesce(1).write.mode("append").parquet(folder)
    got = resharding.reshard(spark.read.parquet(folder), [1, 1, 1]).withColumn("file", F.input_file_name()).collect()
    assert sorted(collections.Counter(r.shard for r in got).values()) == [40, 40, 40]
    home = {r.shard for r in got if r.doc_id == 2}
    assert len(home) == 1 and sum(r.doc_id == 0 for r in got if r.shard not in home) == 60


def test_resharding_an_empty_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "documents.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(path)
    assert resharding.reshard(spark.read.parquet(path), [1] * 8).collect() == []
