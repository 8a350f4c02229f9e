"""A random forest of two classes, grown level by level with all rows where they are.

Features are cut into at most 32 bins, so that a row takes a byte per feature. Rows are
kept in blocks, and a block remembers in which node of each tree its rows are. At each
level a task counts its rows by node, bin and class; the counts are added up by tree,
and each tree's best splits are found from them. Rows in finished leaves take no more work.

How often a tree draws a row depends on the seed and the row's own values, and counts are
whole numbers: the forest does not change with the order or the partitions of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
#: Rows of one block; a row's place in it fits 16 bits.
BLOCK = 1 << 16
#: Rows of each class whose quantiles are the candidate thresholds; every row counts in the choice among them.
QUANTILE_ROWS = 50_000
#: Nodes whose counts a task holds at a time, and rows times trees that are kept at a time.
NODES, PLACES = 100_000, 10**9
#: Least and most rows of a partition of blocks; between them, each core gets two partitions.
LEAST, MOST = 5_000, 1_000_000

#: Places are stored after so many levels; moving rows once more costs less than storing them at each level.
STORED = 3

#: Draws with replacement come close to a Poisson distribution of mean 1: the number of draws for each 16-bit random number.
_CHANCES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
DRAWS = np.searchsorted(_CHANCES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)

NODE_SCHEMA = pa.schema(
    [("tree", pa.int32()), ("id", pa.int32()), ("left", pa.int32()), ("right", pa.int32()), ("feature", pa.int32()),
     ("threshold", pa.float64()), ("gain", pa.float64()), ("negatives", pa.int64()), ("positives", pa.int64())]
)


@dataclass
class Block:
    """Binned rows; `places` has for each tree the rows that it still works on, their nodes and how often each was drawn."""

    bins: np.ndarray
    positive: np.ndarray
    draw: np.ndarray
    places: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass
class Splits:
    """Of each node of a level: the feature and last bin that go left (gain 0: none), and the class counts on the left."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    left: np.ndarray


def thresholds(rows: DataFrame, features: Sequence[str], sizes: tuple[int, int]) -> list[np.ndarray]:
    """Candidate thresholds of each feature: quantiles of either class, as both weigh the same. `rows` has _positive and _draw."""
    thin = [max(1, size // QUANTILE_ROWS) for size in sizes]
    chosen = F.pmod("_draw", F.when(F.col("_positive"), thin[1]).otherwise(thin[0])) == 0
    shares = F.array(*[F.lit((i + 0.5) / (BINS // 2)) for i in range(BINS // 2)])
    # Grouped by feature too, so that several tasks share the work.
    values = rows.filter(chosen).select("_positive", F.posexplode(F.array(*features)).alias("feature", "value"))
    found = values.groupBy("feature", "_positive").agg(F.percentile("value", shares).alias("borders")).collect()
    # One fewer than there are bins.
    return [np.unique([b for r in found if r["feature"] == i for b in r["borders"][: BINS // 2 - r["_positive"]]]) for i in range(len(features))]


def _binned(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many borders lie below each value; with so few of them, comparing with all is faster than a search."""
    bins = np.zeros(len(values), np.uint8)
    for border in borders:
        bins += values > border
    return bins


def _blocks(rows: DataFrame, features: Sequence[str], borders: list[np.ndarray], size: int) -> RDD:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = [_binned(np.asarray(batch[f]), b) for f, b in zip(features, borders, strict=True)]
            positive = batch["_positive"].to_numpy(zero_copy_only=False)
            parts = np.column_stack(bins), positive, np.asarray(batch["_draw"]).view(np.uint64)
            yield pa.RecordBatch.from_pydict({str(i): pa.array([part.tobytes()], pa.binary()) for i, part in enumerate(parts)})

    def join(packed: list) -> Block:
        bins, positive, draw = (np.frombuffer(b"".join(p), kind) for p, kind in zip(zip(*packed), (np.uint8, bool, np.uint64), strict=True))
        return Block(bins, positive, draw, {})

    def gather(packed: Iterator) -> Iterator[Block]:
        held, size = [], 0
        for row in packed:
            more = len(row[1])
            if held and size + more > BLOCK:
                yield join(held)
                held, size = [], 0
            held.append(row)
            size += more
        if held:
            yield join(held)

    # However the rows were stored, all cores get equally many: each level ends with its slowest task.
    parts = max(1, min(2 * rows.sparkSession.sparkContext.defaultParallelism, size // LEAST), size // MOST)
    packed = rows.select(*features, "_positive", "_draw").mapInArrow(pack, "`0` binary, `1` binary, `2` binary")
    return packed.repartition(parts).rdd.mapPartitions(gather)


def _drawn(block: Block, trees: Sequence[int], seed: int, draws: np.ndarray = DRAWS) -> Block:
    """The block with all drawn rows in the trees' roots."""
    places = {}
    for tree in trees:
        key = np.random.default_rng([seed, tree]).integers(1 << 63, dtype=np.uint64)
        mixed = (block.draw ^ key) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        times = draws[mixed >> np.uint64(48)]
        rows = np.flatnonzero(times)
        places[tree] = rows.astype(np.uint16), np.zeros(len(rows), np.uint16), times[rows]
    return Block(block.bins, block.positive, block.draw[:0], places)


def _moved(block: Block, splits: dict[int, Splits], children: dict[int, np.ndarray]) -> Block:
    """The block one level down; `children` has the number of each node's left and right child, -1 for leaves."""
    places, width = {}, len(block.bins) // len(block.positive)
    for tree, ways in children.items():
        rows, node, times = block.places[tree]
        value = block.bins[rows.astype(np.int64) * width + splits[tree].feature[node]]
        child = ways.ravel()[node.astype(np.int64) * 2 + (value > splits[tree].cut[node])]
        on = np.flatnonzero(child >= 0)
        places[tree] = rows[on], child[on].astype(np.min_scalar_type(ways.size)), times[on]
    return Block(block.bins, block.positive, block.draw, places)


def _counted(blocks: Iterator[Block], tried: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Drawn rows of a partition by tree, as an array over class (all, positive), tried feature, node and bin."""
    total: dict[int, np.ndarray] = {}
    for block in blocks:
        width = len(block.bins) // len(block.positive)
        for tree, (rows, node, times) in block.places.items():
            if not len(rows):
                continue
            nodes, tries = tried[tree].shape
            if tree not in total:
                total[tree] = np.zeros((2, tries, nodes * BINS), np.uint32)
            start, first, weight = rows.astype(np.int64) * width, node.astype(np.int64) * BINS, times.astype(float)
            fraud = np.flatnonzero(block.positive[rows])
            for i in range(tries):
                place = first + block.bins[start + tried[tree][:, i][node]]
                total[tree][0, i] += np.bincount(place, weight, nodes * BINS).astype(np.uint32)
                total[tree][1, i] += np.bincount(place[fraud], weight[fraud], nodes * BINS).astype(np.uint32)
    for tree, counts in total.items():
        yield tree, counts.reshape(2, counts.shape[1], -1, BINS)


def _best(counts: np.ndarray, tried: np.ndarray, weights: tuple[float, float]) -> tuple[Splits, np.ndarray]:
    """Each node's split with the highest gain in Gini impurity, and the nodes' class counts."""
    below = np.cumsum(counts, axis=3, dtype=np.int64)
    below[0] -= below[1]
    whole = below[..., -1:]
    scale = np.array(weights).reshape(2, 1, 1, 1)

    def impurity(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight, and weight times impurity."""
        negative, positive = sizes * scale
        weight = negative + positive
        return weight, 2 * negative * positive / np.maximum(weight, 1e-300)

    (weight, before), (_, left), (_, right) = impurity(whole), impurity(below), impurity(whole - below)
    gain = (before - left - right) / np.maximum(weight, 1e-300)
    gain[(below.sum(axis=0) == 0) | ((whole - below).sum(axis=0) == 0)] = 0
    flat, nodes = gain.transpose(1, 0, 2).reshape(gain.shape[1], -1), np.arange(gain.shape[1])
    at = flat.argmax(axis=1)
    attempt, cut = at // BINS, at % BINS
    # A gain within the rounding error is none.
    found = np.where(flat[nodes, at] > 1e-12, flat[nodes, at], 0)
    return Splits(tried[nodes, attempt], cut, found, below[:, attempt, nodes, cut].T), whole[:, 0, :, 0].T


def _table(tree: int, ids: np.ndarray, counts: np.ndarray, left=-1, right=-1, feature=-1, threshold=np.nan, gain=-1.0) -> pa.Table:
    columns = tree, ids, left, right, feature, threshold, gain, counts[:, 0], counts[:, 1]
    return pa.table([pa.array(np.broadcast_to(c, len(ids)), f.type) for c, f in zip(columns, NODE_SCHEMA, strict=True)], NODE_SCHEMA)


def _grow(
    blocks: RDD, trees: Sequence[int], borders: list[np.ndarray], sizes: tuple[int, int], weights: tuple[float, float],
    tries: int, max_depth: int, seed: int,
) -> Iterator[pa.Table]:
    """Grow some trees; yields tables of nodes."""

    def chosen(tree: int, depth: int, nodes: int) -> np.ndarray:
        """The features that each node tries."""
        return np.random.default_rng([seed, tree, depth]).random((nodes, len(borders))).argsort(axis=1)[:, :tries]

    share = blocks.context.broadcast
    ids, size = {t: np.zeros(1, int) for t in trees}, dict.fromkeys(trees, 1)
    places, stored = blocks.map(lambda block: _drawn(block, trees, seed)), []
    for depth in range(max_depth):
        tried = share({t: chosen(t, depth, len(nodes)) for t, nodes in ids.items()})
        counts = places.mapPartitions(lambda part, tried=tried: _counted(part, tried.value))
        counts = counts.reduceByKey(np.add, min(len(ids), places.getNumPartitions()))
        found = dict(counts.map(lambda c, tried=tried: (c[0], _best(c[1], tried.value[c[0]], weights))).collect())
        # The newest stored places now exist; older ones are no longer read.
        while len(stored) > 1:
            stored.pop(0).unpersist()
        splits, children, below = {}, {}, {}
        for tree, nodes in ids.items():
            if tree not in found:
                # It drew no row at all.
                yield _table(tree, nodes, np.array([sizes]))
                continue
            best, whole = found[tree]
            cut = np.flatnonzero(best.gain > 0)
            pairs = np.full((len(nodes), 2), -1)
            pairs[cut] = size[tree] + np.arange(2 * len(cut)).reshape(-1, 2)
            size[tree] += 2 * len(cut)
            limit = np.full(len(nodes), np.nan)
            limit[cut] = [borders[f][b] for f, b in zip(best.feature[cut], best.cut[cut], strict=True)]
            leaf = best.gain <= 0
            yield _table(tree, nodes, whole, *pairs.T, np.where(leaf, -1, best.feature), limit, np.where(leaf, -1.0, best.gain))
            kids, inside = pairs[cut].ravel(), np.stack([best.left[cut], (whole - best.left)[cut]], axis=1).reshape(-1, 2)
            # Only nodes with both classes can be split again.
            on = (inside > 0).all(axis=1) & (depth + 1 < max_depth)
            yield _table(tree, kids[~on], inside[~on])
            if on.any():
                ways = np.full((len(nodes), 2), -1)
                ways[cut] = np.where(on, np.cumsum(on) - 1, -1).reshape(-1, 2)
                splits[tree], children[tree], below[tree] = best, ways, kids[on]
        if not below:
            break
        ids, plan = below, share((splits, children))
        places = places.map(lambda block, plan=plan: _moved(block, *plan.value))
        if depth % STORED == STORED - 1:
            stored.append(places.persist(StorageLevel.MEMORY_AND_DISK))
    for old in stored:
        old.unpersist()


def stored_nodes(spark: SparkSession, path: str) -> DataFrame:
    """The nodes of a forest saved as the last stage of a pipeline at `path`; `weight` and `positive` are sums of the training weight."""
    nodes = spark.read.parquet(f"{path}/stages/*RandomForestClassifier*/data").select("treeID", "nodeData.*")
    return nodes.select(
        "treeID", "id", F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
        F.col("split.featureIndex").alias("feature"), F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
        F.get("impurityStats", F.lit(1)).alias("positive"),
        F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b).alias("weight"),
    )


class Trees:
    """A forest as arrays, to score many rows at a time. A leaf is its own child, so that all rows take equally many steps."""

    def __init__(self, nodes: pd.DataFrame):
        self.trees = []
        for _, tree in nodes.sort_values(["treeID", "id"]).groupby("treeID"):
            own, ways = np.arange(len(tree)), tree[["left", "right"]].to_numpy()
            leaf = ways[:, 0] < 0
            children = np.where(leaf[:, None], own[:, None], ways)
            depth, level = 0, children[:1][~leaf[:1]].ravel()
            while len(level):
                depth, level = depth + 1, children[level][~leaf[level]].ravel()
            feature, threshold = np.where(leaf, 0, tree["feature"]), np.where(leaf, 0.0, tree["threshold"])
            share = (tree["positive"] / tree["weight"]).to_numpy()
            self.trees.append((depth, feature, threshold, children.ravel(), share))

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The mean fraud share of the leaves that each row falls in; `values` has a row per feature."""
        size, flat = values.shape[1], values.ravel()
        total, rows = np.zeros(size), np.arange(size)
        for depth, feature, threshold, children, share in self.trees:
            start, at = feature * size, np.zeros(size, np.int64)
            for _ in range(depth):
                at = children[2 * at + (flat[start[at] + rows] > threshold[at])]
            total += share[at]
        return total / len(self.trees)


def grow(
    rows: DataFrame, features: Sequence[str], label: str, counts: dict[int, int], weights: dict[int, float],
    num_trees: int, max_depth: int, tries: int, seed: int,
) -> pa.Table:
    """The nodes of all trees: class counts of the drawn rows, and the split of those that have children.

    `counts` and `weights` are the rows and the weight of each class, 0 and 1. `tries` features,
    chosen anew for each node, compete for its split.
    """
    sizes = counts[0], counts[1]
    rows = rows.select(*[F.col(f).cast("double").alias(f) for f in features], (F.col(label) == 1).alias("_positive"),
                       F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in sorted(rows.columns)]).alias("_draw"))
    borders = thresholds(rows, features, sizes)
    blocks = _blocks(rows, features, borders, sum(sizes)).persist(StorageLevel.MEMORY_AND_DISK)
    # A node that can be split holds at least one row of the rarer class.
    widest = min(1 << max(max_depth - 1, 0), min(sizes))
    parts, start = [], 0
    while start < num_trees:
        at_once = max(1, min(NODES // widest, PLACES // sum(sizes)))
        trees = range(start, min(start + at_once, num_trees))
        grown = list(_grow(blocks, trees, borders, sizes, (weights[0], weights[1]), tries, max_depth, seed))
        # Levels are mostly far narrower than they could be: the next trees will hardly be twice as wide as these.
        widest = min(widest, 2 * max(table.num_rows for table in grown))
        parts, start = parts + grown, trees.stop
    blocks.unpersist()
    return pa.concat_tables(parts)
