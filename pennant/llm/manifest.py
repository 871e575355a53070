"""A manifest that proves which rows a dataset held: one hash tree per group, and one over the groups.

Rows lie in order below their group's tree.  Every two neighbouring digests are
hashed into one, until one is left; a digest without a neighbour is hashed alone.
The tree is cut into aligned blocks of 4,096 leaves: a task builds a block's twelve
levels, and the blocks' tops are the leaves of the next, far smaller table, so no
task holds more than a block however large a group is.

Trees persist: nodes are added and never changed.  A changed row makes a new version
of the tree, which copies only the row's ancestors and links to every other node: to
those inside the block where the block is built, to those above it by the path that
the block's top has.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.joins import broadcast_if_small
from pennant.operators.ordering import with_position
from pennant.sources.outputs import publish

#: Levels in a block: 4,096 leaves.
LEVELS = 12
#: Blocks whose paths are broadcast, about 1.5 KB each.
BROADCAST_BLOCKS = 20_000
PATH = "array<struct<left: string, right: string>>"
COPIES = "array<struct<digest: string, left: string, right: string>>"


def leaf_digest(columns: list[Column]) -> Column:
    """Hex SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and its text, or ``-`` for null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _hash(*parts: bytes) -> bytes:
    return hashlib.sha256(b"".join(parts)).hexdigest().encode()


class _Nodes:
    """Tree nodes that are only ever added, so that versions of a tree share them.

    A node is a number, with its digest and the numbers of the nodes below it.  Node 0
    stands for none and has an empty digest.
    """

    def __init__(self) -> None:
        self.digest = np.array([b""], dtype="S64")
        self.left = self.right = np.zeros(1, dtype=np.int64)

    def _add(self, digest: list[bytes], left: np.ndarray, right: np.ndarray) -> np.ndarray:
        first = len(self.digest)
        self.digest = np.concatenate([self.digest, np.array(digest, dtype="S64")])
        self.left, self.right = np.concatenate([self.left, left]), np.concatenate([self.right, right])
        return np.arange(first, len(self.digest))

    def leaves(self, digest: list[bytes]) -> np.ndarray:
        none = np.zeros(len(digest), dtype=np.int64)
        return self._add(digest, none, none)

    def over(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """New nodes, each over one or two that are there."""
        return self._add([_hash(*both) for both in zip(self.digest[left].tolist(), self.digest[right].tolist(), strict=True)], left, right)

    def beside(self, root: int, pos: np.ndarray, height: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Go down from ``root`` to the leaves at ``pos``; what stands left and right of each way, from the leaves up."""
        at, out = np.full(len(pos), root), []
        for k in reversed(range(height)):
            odd = pos >> k & 1 == 1
            out.append((np.where(odd, self.left[at], 0), np.where(odd, 0, self.right[at])))
            at = np.where(odd, self.right[at], self.left[at])
        return out[::-1]

    def replace(self, root: int, pos: np.ndarray, digest: list[bytes], height: int) -> np.ndarray:
        """One new version per leaf at ``pos``: copies its ancestors over the nodes that ``root`` has; returns the copies, leaves first, roots last."""
        copies = [self.leaves(digest)]
        for left, right in self.beside(root, pos, height):
            copies.append(self.over(np.where(left > 0, left, copies[-1]), np.where(left > 0, copies[-1], right)))
        return np.stack(copies, axis=1)


def _block(table: pa.Table, most: int) -> pa.Table:
    """Build one block: each leaf's path to the block's top, the versions of changed leaves, and the top on the first row."""
    table = table.sort_by("pos")
    m, height = table.num_rows, min(most, (table.column("n")[0].as_py() - 1).bit_length())
    before, now = table.column("leaf").to_pylist(), table.column("now").to_pylist()
    nodes = _Nodes()
    level = nodes.leaves([x.encode() for x in before])
    for _ in range(height):
        level = nodes.over(*np.append(level, level[:0] if len(level) % 2 == 0 else 0).reshape(-1, 2).T)
    root = level[0]
    changed = np.array([new is not None and new != old for old, new in zip(before, now, strict=True)])
    versions = nodes.replace(root, np.flatnonzero(changed), [now[i].encode() for i in np.flatnonzero(changed)], height).reshape(-1)
    text = lambda at: pa.array(nodes.digest[at].tolist(), pa.binary()).cast(pa.string())
    beside = nodes.beside(root, np.arange(m), height)
    left, right = (np.array([both[k] for both in beside], dtype=np.int64).T.reshape(-1) for k in (0, 1))
    path = pa.ListArray.from_arrays(pa.array(np.arange(m + 1) * height, pa.int32()), pa.StructArray.from_arrays([text(left), text(right)], ["left", "right"]))
    copies = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(changed)) * (height + 1), pa.int32()),
        pa.StructArray.from_arrays([text(versions), text(nodes.left[versions]), text(nodes.right[versions])], ["digest", "left", "right"]),
        mask=pa.array(~changed),
    )
    return table.append_column("path", path).append_column("copies", copies).append_column("top", pa.array([nodes.digest[root].decode()] + [None] * (m - 1), pa.string()))


def _climb(leaves: DataFrame, most: int, high: int) -> DataFrame:
    """Adds ``path``, ``copies`` and ``root`` to leaves (tree, n, pos, leaf, now, ...) of trees with at most ``most`` leaves, in blocks ``high`` levels high."""
    spark = leaves.sparkSession
    leaves = leaves.withColumn("block", F.shiftright("pos", high))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema] + [f"path {PATH}", f"copies {COPIES}", "top string"])
    built = publish(spark, leaves.groupBy("tree", "block").applyInArrow(lambda block: _block(block, high), schema), "manifest_blocks")
    tops = built.where("top IS NOT NULL").select(
        "tree", F.shiftright(F.col("n") + (1 << high) - 1, high).alias("n"), F.col("block").alias("pos"), F.col("top").alias("leaf"), F.lit(None).cast("string").alias("now")
    )
    if most > 1 << high:
        above = _climb(tops, -(-most >> high), high).select("tree", F.col("pos").alias("block"), F.col("path").alias("above"), "root")
    else:
        above = tops.select("tree", F.col("pos").alias("block"), F.array().cast(PATH).alias("above"), F.col("leaf").alias("root"))
    both = built.drop("top").join(broadcast_if_small(above, BROADCAST_BLOCKS), ["tree", "block"])
    return both.withColumn("copies", _copy_above("copies", "above")).withColumn("path", F.concat("path", "above")).drop("block", "above")


def _copy_above(copies: str, path: str) -> Column:
    """Continue versions along a path: each step copies one ancestor, over the last copy and the node beside it."""

    def step(done: Column, at: Column) -> Column:
        last = F.element_at(done, -1)["digest"]
        first = at["left"] == ""
        node = F.struct(
            F.sha2(F.concat(at["left"], last, at["right"]), 256).alias("digest"),
            F.when(first, last).otherwise(at["left"]).alias("left"), F.when(first, at["right"]).otherwise(last).alias("right"),
        )
        return F.concat(done, F.array(node))

    return F.when(F.col(copies).isNotNull(), F.aggregate(F.col(path), F.col(copies), step))


def prove(rows: DataFrame, group: str, order: str, leaf: str, now: str, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of all rows, and a version of it for each row that has changed.

    ``leaf`` is a row's digest as recorded, ``now`` its digest as found, null or equal
    where nothing changed.  Groups are ordered by name, null first, and the rows of a
    group by ``order``, null first, then by digest.  Returns ``group``, ``order`` and
    ``leaf`` with:

    * ``path``: what stands left and right of the row's ancestors, up to the root; both are empty for a digest hashed alone
    * ``subroot`` and ``root``: the top of the group's tree, and of the tree over the groups
    * ``copies``: of a changed row, the digests its version copied, from the row up to
      the version's root; null where nothing changed, and the root itself holds
    * ``version``: these copies as nodes, each with the digests of the one or two nodes
      below it, of which one is a copy and the other is shared with the manifest; so a
      version can be read from its root down

    No rows give no rows.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(group).alias("name"), F.col(order).alias("key"), F.col(leaf).alias("leaf"), F.col(now).alias("now"))
    placed = publish(spark, with_position(rows, [F.col("name").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf")], "at"), "manifest_leaves")
    groups = placed.groupBy("name").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    groups = publish(spark, with_position(groups, [F.col("first")], "tree"), "manifest_groups")
    size = groups.agg(F.max("n").alias("most"), F.count("*").alias("groups")).first()
    small = broadcast_if_small(groups.withColumnRenamed("name", "group"))
    leaves = placed.join(small, F.col("name").eqNullSafe(F.col("group"))).select("tree", "n", (F.col("at") - F.col("first")).alias("pos"), "leaf", "now", "name", "key")
    trees = publish(spark, _climb(leaves, size["most"] or 0, levels), "manifest_trees").withColumnRenamed("root", "subroot")
    tops = trees.where("pos = 0").select(
        F.lit(0).alias("tree"), F.lit(size["groups"]).alias("n"), (F.col("tree") - 1).alias("pos"), F.col("subroot").alias("leaf"), F.lit(None).cast("string").alias("now")
    )
    over = _climb(tops, size["groups"], levels).select((F.col("pos") + 1).alias("tree"), F.col("path").alias("above"), "root")
    out = trees.join(broadcast_if_small(over, BROADCAST_BLOCKS), "tree").withColumn("version", _copy_above("copies", "above"))
    return out.select(
        F.col("name").alias(group), F.col("key").alias(order), F.col("leaf").alias(leaf),
        F.concat("path", "above").alias("path"), "subroot", "root", F.col("version.digest").alias("copies"), "version",
    )


def siblings_digest(path: Column) -> Column:
    """Hex SHA-256 of all siblings on a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), ""), 256)
