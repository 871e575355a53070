"""Moving a stored corpus to shards of other sizes, with the fewest bytes moved.

The files of a table, in the order of their names, are dealt to the old shards in
turn.  How many bytes each old shard hands to each new one is a minimum-cost flow:
bytes that stay cost nothing, others one each.  A shard hands over the end of its
rows, so only the files where its rows are cut, or that leave it, are written
again; all others stay as they are.

Bytes are cut between documents.  A document of more than a thousandth of a shard
would spoil the balance, so such documents, a bounded number, are placed one by one
before the flow deals with the rest.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pennant.llm.joins import broadcast_if_small
from pennant.session import new_run_dir
from pennant.sources.outputs import publish
from pennant.sources.tables import read_table

SHARDS = 8
#: A document larger than a shard's size divided by this is placed by itself.
PARTS = 1000


def stored_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text, none for null, and one more for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def cheapest_transfers(supply: list[int], room: list[int], cost: np.ndarray) -> np.ndarray:
    """Bytes from each old shard (row) to each new one (column) at the least total cost.

    Costs are whole numbers.  What is left goes the cheapest way, which may take back
    earlier transfers, until nothing is left.  The room must hold the supply.
    """
    supply, room = np.array(supply, dtype=np.int64), np.array(room, dtype=np.int64)
    flow, far = np.zeros(cost.shape, dtype=np.int64), np.iinfo(np.int64).max // 4
    while supply.any():
        out, back = np.where(supply > 0, 0, far), np.full(len(supply), -1)
        into, via = np.full(len(room), far), np.full(len(room), -1)
        while True:
            ways = out[:, None] + cost
            closer = ways.min(0) < into
            if not closer.any():
                break
            into[closer], via[closer] = ways.min(0)[closer], ways.argmin(0)[closer]
            undone = np.where(flow > 0, into - cost, far)
            closer = undone.min(1) < out
            out[closer], back[closer] = undone.min(1)[closer], undone.argmin(1)[closer]
        j = to = int(np.where(room > 0, into, far).argmin())
        steps = []
        while True:
            i = int(via[j])
            steps.append((i, j, 1))
            if back[i] < 0:
                break
            j = int(back[i])
            steps.append((i, j, -1))
        amount = min([supply[i], room[to]] + [flow[step[:2]] for step in steps if step[2] < 0])
        for a, b, sign in steps:
            flow[a, b] += sign * amount
        supply[i] -= amount
        room[to] -= amount
    return flow


def _place_large(large: list, own: dict[str, int], held: np.ndarray, capacity: np.ndarray) -> tuple[list[tuple], np.ndarray]:
    """Where each large document goes: it stays while its shard has room, else goes where most room is."""
    placed, used = [], np.zeros(len(capacity), dtype=np.int64)
    homeless = []
    for r in sorted(large, key=lambda r: (-r["size"], r["file"], r["row"])):
        i = own[r["file"]]
        if i < len(capacity) and used[i] + r["size"] <= capacity[i]:
            used[i] += r["size"]
            placed.append((r["file"], r["row"], i))
        else:
            homeless.append(r)
    # what a shard holds of its own stays there as far as it fits
    load = np.maximum(used, np.minimum(held[: len(capacity)], capacity))
    for r in homeless:
        j = int((capacity - load).argmax())
        used[j] += r["size"]
        load[j] += r["size"]
        placed.append((r["file"], r["row"], j))
    return placed, used


def _ranges(files: list, own: dict[str, int], flow: np.ndarray) -> tuple[list[tuple[str, int]], dict[str, list[int]]]:
    """Cuts (file, byte) in the files' rows, and for each file the shards of its parts, in order."""
    cuts, targets = [], defaultdict(list)
    for i in range(len(flow)):
        # rows that stay come first
        order = sorted(np.flatnonzero(flow[i]).tolist(), key=lambda j: (j != i, j))
        ends = np.cumsum([flow[i, j] for j in order])
        at, k = 0, 0
        for f in (f for f in files if own[f["file"]] == i):
            targets[f["file"]].append(order[k] if order else min(i, flow.shape[1] - 1))
            while order and k + 1 < len(order) and ends[k] < at + f["small"]:
                cuts.append((f["file"], int(ends[k] - at)))
                k += 1
                targets[f["file"]].append(order[k])
            at += f["small"]
    return cuts, targets


def _layout_columns(names: list[str]) -> tuple[str, str]:
    """Names for a row's file and place that no column has."""
    mark = "_" * (1 + max((len(c) for c in names), default=0))
    return f"file{mark}", f"row{mark}"


def reshard(docs: DataFrame, capacities: list[int], old: int | None = None, text: str = "text") -> DataFrame:
    """Rearrange a table read from Parquet files; returns all its rows with ``shard`` and ``slot``.

    ``docs`` must come straight from its files.  ``capacities`` gives each new shard's
    share of the bytes.  The files are now dealt to ``old`` shards, by default as many as
    the new ones.  ``slot`` counts a shard's rows from 0, in the order in which its files
    hold them.  Columns of ``docs`` called like these two are left out.
    """
    spark = docs.sparkSession
    old = old or len(capacities)
    file, row = F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    sizes = publish(spark, docs.select(file, row, stored_size(text).alias("size")), "document_sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    share = np.cumsum([0, *capacities]).astype(object)
    capacity = np.diff([total * int(s) // int(share[-1]) for s in share]).astype(np.int64)
    limit = max(total // (len(capacity) * PARTS), 1)
    small = F.coalesce(F.sum(F.when(F.col("size") <= limit, F.col("size"))), F.lit(0))
    # one row per file, as in Spark's own list of files
    files = sorted(sizes.groupBy("file").agg(F.sum("size").alias("size"), small.alias("small")).collect())
    own = {f["file"]: k % old for k, f in enumerate(files)}
    held, supply = np.zeros(max(old, len(capacity)), dtype=np.int64), np.zeros(old, dtype=np.int64)
    for f in files:
        held[own[f["file"]]] += f["size"]
        supply[own[f["file"]]] += f["small"]

    large, used = _place_large(sizes.where(F.col("size") > limit).collect(), own, held, capacity)
    room = np.maximum(capacity - used, 0)
    cuts, targets = _ranges(files, own, cheapest_transfers(supply, room, 1 - np.eye(old, len(capacity), dtype=np.int64)))
    rows = _first_rows(sizes.where(F.col("size") <= limit), cuts)

    changed = {f for f, parts in targets.items() if parts != [own[f]]} | {f for f, _, j in large if j != own[f]}
    parts = [(f, a, b, j) for f in changed for a, b, j in zip([0, *rows[f]], [*rows[f], 2**62], targets[f], strict=True)]
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    columns, (in_file, at) = [F.col(f"`{c}`") for c in names], _layout_columns(names)
    with_place = lambda df, *more: df.select(file.alias(in_file), row.alias(at), *columns, *more)
    stored = with_place(docs)
    kept = stored.where(F.col(in_file).isin([f for f in own if f not in changed]))
    counts = dict(map(tuple, sizes.groupBy("file").count().collect()))
    listed = [(own[f], f, counts[f]) for f in own if f not in changed]
    rearranged = kept.select(in_file, at, *columns)
    if changed:
        part = F.broadcast(spark.createDataFrame(parts, "file string, start long, stop long, shard int"))
        alone = F.broadcast(spark.createDataFrame([x for x in large if x[0] in changed], "file string, row long, alone int"))
        moved = stored.where(F.col(in_file).isin(list(changed)))
        moved = moved.join(part, (moved[in_file] == part["file"]) & (moved[at] >= part["start"]) & (moved[at] < part["stop"]))
        moved = moved.join(alone, (moved[in_file] == alone["file"]) & (moved[at] == alone["row"]), "left")
        moved = moved.select(*[moved[f"`{c}`"] for c in names], F.coalesce(alone["alone"], part["shard"]).alias("shard"))
        path = new_run_dir(spark, "shards")
        moved.hint("rebalance", "shard").write.mode("errorifexists").partitionBy("shard").parquet(path)
        written = spark.read.schema(moved.schema).parquet(path)
        listed += [tuple(r) for r in written.groupBy("shard", file).count().collect()]
        rearranged = rearranged.union(with_place(written))
    slots, before = [], defaultdict(int)
    for j, f, n in sorted(listed):
        slots.append((f, j, before[j]))
        before[j] += n
    layout = broadcast_if_small(spark.createDataFrame(slots, "file string, shard int, first long"))
    out = rearranged.join(layout, rearranged[in_file] == layout["file"])
    return out.select(*[rearranged[f"`{c}`"] for c in names], layout["shard"], (layout["first"] + rearranged[at]).alias("slot"))


def _first_rows(sizes: DataFrame, cuts: list[tuple[str, int]]) -> dict[str, list[int]]:
    """The first row behind each cut: the one whose middle byte lies behind it."""
    rows = defaultdict(list)
    if cuts:
        at = sizes.sparkSession.createDataFrame([(k, *c) for k, c in enumerate(cuts)], "k int, file string, cut long")
        running = F.sum("size").over(Window.partitionBy("file").orderBy("row"))
        behind = sizes.where(F.col("file").isin(sorted({f for f, _ in cuts}))).withColumn("middle", running - F.col("size") / 2)
        found = behind.join(F.broadcast(at), "file").where("middle >= cut").groupBy("k").agg(F.min("row")).collect()
        first = dict(map(tuple, found))
        for k, (f, _) in enumerate(cuts):
            rows[f].append(first.get(k, 2**62))
    return rows


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents of a corpus folder into eight shards of nearly equal size."""
    out = reshard(read_table(spark, data_dir, "documents"), [1] * SHARDS)
    return out.select(
        "doc_id", stored_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
