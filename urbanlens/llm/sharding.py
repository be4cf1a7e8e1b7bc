"""Sharding by a k-d tree over metadata: near rows share a shard, and all shards hold about as many bytes.

The row table is split again and again at a weighted median along its widest dimension. The medians are
found by distributed histograms: tasks add up bytes per node and bin, and only bins come to the driver.
A heavy bin is looked at more closely until the cut is exact enough; rows with equal values are told
apart by a random part of their coordinates, so that a frequent value can be split too.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from urbanlens.llm.staging import staged

VALUE_BITS, TIE_BITS = 20, 20
EXTENT = 1 << (VALUE_BITS + TIE_BITS)
BINS = 4096
CUT_ERROR = 0.003  # of a shard's bytes
SLOT_PARTS = 64
ROWS_PER_TASK = 1_000_000  # the rows are narrow and read again for every cut


@dataclass
class Node:
    """A box of the metadata space that becomes ``leaves`` shards, and where it is cut."""

    leaves: int
    low: list[int]
    high: list[int]
    dimension: int = -1
    cut: int = 0
    below: list[int] = field(default_factory=list)


def coordinates(rows: DataFrame, weight: str, dimensions: Sequence[str]) -> DataFrame:
    """``row`` (the whole row), ``weight`` and ``x``: per dimension the value scaled to its range, then random bits.

    Text values are placed by a hash, which keeps equal ones together. NULL counts as the lowest value.
    """
    kinds = dict(rows.dtypes)
    numeric = [d for d in dimensions if kinds[d] != "string"]
    ends = rows.agg(F.lit(0), *[f(F.col(d).cast("double")) for d in numeric for f in (F.min, F.max)]).first()[1:]
    range_of = {d: (ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0) for i, d in enumerate(numeric)}
    top = 2**VALUE_BITS - 1

    def place(name: str) -> Column:
        value = F.col("row").getField(name)
        if name not in range_of:
            return F.coalesce(F.crc32(value.cast("binary")) % (top + 1), F.lit(0))
        low, high = range_of[name]
        return F.coalesce(((value.cast("double") - low) / (high - low or 1.0) * top).cast("long"), F.lit(0))

    drawn = rows.select(F.struct(*rows.columns).alias("row"), (F.rand(1) * 2**TIE_BITS).cast("long").alias("tie"))
    return drawn.select(
        "row", F.col("row").getField(weight).cast("long").alias("weight"),
        F.array(*[place(d) * 2**TIE_BITS + F.col("tie") for d in dimensions]).alias("x"),
    )


def _leaf_of(tree: list[Node], points: np.ndarray) -> np.ndarray:
    """The node without a cut that each point lies in."""
    dimension, cut = np.array([n.dimension for n in tree]), np.array([n.cut for n in tree])
    below = np.array([n.below or [i, i] for i, n in enumerate(tree)])
    at, rows = np.zeros(len(points), np.int64), np.arange(len(points))
    while (inner := dimension[at] >= 0).any():
        right = points[rows, np.maximum(dimension[at], 0)] >= cut[at]
        at = np.where(inner, below[at, right.astype(np.int64)], at)
    return at


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _histograms(rows: DataFrame, tree: list[Node], asked: dict[tuple[int, int], tuple[int, int]]) -> dict:
    """Bytes per bin for every (node, dimension) asked for, over its range from low to high."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {key: np.zeros(BINS) for key in asked}
        for batch in batches:
            points, weights = _points(batch), batch["weight"].to_numpy()
            leaves = _leaf_of(tree, points)
            for (node, d), (low, high) in asked.items():
                x = points[:, d]
                own = (leaves == node) & (x >= low) & (x < high)
                sums[node, d] += np.bincount((x[own] - low) // _step(low, high), weights[own], BINS)
        flat = [(n, d, int(b), int(s[b])) for (n, d), s in sums.items() for b in np.flatnonzero(s)]
        columns = list(zip(*flat)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "d", "bin", "bytes"])

    parts = rows.select("x", "weight").mapInArrow(run, "node long, d long, bin long, bytes long")
    found = {key: np.zeros(BINS) for key in asked}
    for r in parts.groupBy("node", "d", "bin").agg(F.sum("bytes").alias("bytes")).collect():
        found[r["node"], r["d"]][r["bin"]] = r["bytes"]
    return found


def _step(low: int, high: int) -> int:
    return -(-(high - low) // BINS)


def _cut_level(rows: DataFrame, tree: list[Node], open_nodes: list[int], error: float) -> None:
    """Cut every open node along its widest dimension where the bytes part in proportion to the leaves."""
    asked = {(i, d): (tree[i].low[d], tree[i].high[d]) for i in open_nodes for d in range(len(tree[i].low))}
    found, wanted, widest = _histograms(rows, tree, asked), {}, {}
    for i in open_nodes:
        node, widths = tree[i], []
        for d, (low, high) in enumerate(zip(node.low, node.high)):
            used = np.flatnonzero(found[i, d])
            widths.append((used[-1] - used[0] + 1) * _step(low, high) if len(used) else 0)
        widest[i] = int(np.argmax(widths))
        wanted[i] = found[i, widest[i]].sum() * (node.leaves // 2) / node.leaves
    asked = {(i, d): asked[i, d] for i, d in widest.items()}
    cuts: dict[int, int] = {}
    while asked:
        closer = {}
        for (i, d), (low, high) in asked.items():
            sums, step = found[i, d], _step(low, high)
            upto = np.cumsum(sums)
            b = min(int(np.searchsorted(upto, wanted[i])), BINS - 1)
            before = upto[b] - sums[b]
            if sums[b] > error and step > 1:
                wanted[i] -= before
                closer[i, d] = (low + b * step, min(high, low + (b + 1) * step))
            else:  # cut on the nearer side of the bin
                cuts[i] = min(high, low + (b + (upto[b] - wanted[i] <= wanted[i] - before)) * step)
        asked = closer
        if asked:
            found = _histograms(rows, tree, asked)
    for i, cut in cuts.items():
        node = tree[i]
        node.dimension, node.cut, node.below = widest[i], int(cut), [len(tree), len(tree) + 1]
        low, high = node.low.copy(), node.high.copy()
        high[node.dimension] = low[node.dimension] = node.cut
        tree += [Node(node.leaves // 2, node.low, high), Node(node.leaves - node.leaves // 2, low, node.high)]


def kd_shards(rows: DataFrame, weight: str, dimensions: Sequence[str], target: float) -> DataFrame:
    """Add ``shard`` to ``rows``, so that every shard's ``weight`` comes close to ``target``.

    ``weight`` is a positive long, ``dimensions`` are numbers or strings. Shards are numbered from 0 in
    the tree's order; a column of that name is replaced. There are as many as ``target`` goes into the
    whole weight, rounded, so some stay empty where rows are few. Repeated rows may part, and an empty
    table stays empty. ``rows`` is stored once, so leave wide columns out and join them later.
    """
    tasks = max(8, rows.count() // ROWS_PER_TASK)
    placed = staged(coordinates(rows, weight, dimensions).repartition(tasks), "shard_points")
    total = placed.agg(F.sum("weight")).first()[0] or 0
    tree = [Node(max(1, round(total / target)), [0] * len(dimensions), [EXTENT] * len(dimensions))]
    while open_nodes := [i for i, n in enumerate(tree) if n.leaves > 1 and n.dimension < 0]:
        _cut_level(placed, tree, open_nodes, CUT_ERROR * target)
    number = np.cumsum([n.dimension < 0 for n in tree]) - 1
    kept = [n for n, name in enumerate(rows.columns) if name.lower() != "shard"]
    schema = StructType([*(rows.schema.fields[n] for n in kept), StructField("shard", IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = number[_leaf_of(tree, _points(batch))] if batch.num_rows else []
            columns = batch["row"].flatten()
            yield pa.RecordBatch.from_arrays([*(columns[n] for n in kept), pa.array(shard, pa.int32())], schema.names)

    return placed.mapInArrow(run, schema)


def number_rows(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, which counts each shard's rows from 0 without gaps.

    A shard is numbered in parts, each from where the one before it ends, so that no task has to sort a
    whole shard. ``sharded`` is read twice, so pass a stored table.
    """
    part = F.pmod(F.xxhash64(*[c for c in sharded.columns if c != "shard"]), F.lit(SLOT_PARTS))
    rows = sharded.withColumn("_part", part)
    sizes = rows.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("shard", "_part").orderBy(*[c for c in sharded.columns if c != "shard"])
    numbered = rows.withColumn("_row", F.row_number().over(order) - 1)
    return numbered.join(starts, ["shard", "_part"]).withColumn("slot", F.col("_start") + F.col("_row")).drop(
        "_part", "_start", "_row"
    )
