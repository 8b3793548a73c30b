"""Boosted trees for a 0/1 label, grown from histograms that Spark adds up.

Feature values are replaced once by the number of their bin, one byte each, and the rows are
kept in blocks.  For every level of a tree each task counts its rows and adds their gradients by
node, feature and bin; the driver sees only these sums and picks the splits.  Rounds continue
from the stored score of every row, so a longer fit never starts again.

Gradients are added as whole numbers and rows are drawn by a hash of their key.  The model
therefore depends on the rows alone, not on how they are spread or ordered.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.config import ModelParams

# Tasks get these functions by value, so executors need only numpy, pandas and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
BLOCK_ROWS = 65_536
# A task costs Spark about as much time as counting so many rows takes.
TASK_ROWS = 4 * BLOCK_ROWS
# Rows, chosen by hash, whose quantiles separate the bins.
QUANTILE_ROWS = 50_000
# Rounds between two updates of the stored scores.
STORED_ROUNDS = 5
# A count and a sum of gradients share one double: gradients are whole numbers of 1/UNIT, rows of ROW.
UNIT, ROW = 2.0 ** 17, 2.0 ** 35
# Leaf values are whole numbers of 1/LEAF_UNIT, so their sums are exact in any order.
LEAF_UNIT = 2.0 ** 20
# A cut that no bin exceeds: all rows go left.
NO_CUT = 255

Trees = tuple[np.ndarray, np.ndarray, np.ndarray]  # features, cuts, leaf values; one row for each tree


def binned(values: Sequence[np.ndarray], edges: Sequence[np.ndarray]) -> np.ndarray:
    """Bin numbers, one row for each feature; values up to an edge lie below it."""
    bins = np.empty((len(edges), len(values[0])), np.uint8)
    for row, value, edge in zip(bins, values, edges, strict=True):
        if np.isnan(value).any():
            raise ValueError("features must not be missing")
        row[:] = np.searchsorted(edge, value)
    return bins


def nodes(bins: np.ndarray, features: np.ndarray, cuts: np.ndarray, levels: int) -> np.ndarray:
    """The node, counted within its level, that each row reaches after ``levels`` levels."""
    cuts = cuts.astype(np.uint8)  # numpy compares bytes with bytes several times faster than with longer numbers
    node = np.zeros(bins.shape[1], np.uint8)
    for level in range(levels):
        right = np.zeros(bins.shape[1], bool)
        for k in range(1 << level):
            at = (1 << level) - 1 + k
            if cuts[at] != NO_CUT:
                right |= (node == k) & (bins[features[at]] > cuts[at])
        node = 2 * node + right
    return node


def scores(bins: np.ndarray, trees: Trees) -> Iterator[np.ndarray]:
    """What each tree adds to the rows' log-odds."""
    for features, cuts, values in zip(*trees, strict=True):
        yield values[nodes(bins, features, cuts, len(values).bit_length() - 1)]


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-score))


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: the edges of each feature's bins, and the trees."""

    names: tuple[str, ...]
    edges: list[np.ndarray]
    trees: Trees
    gains: np.ndarray

    def first(self, rounds: int) -> BoostedTrees:
        return BoostedTrees(self.names, self.edges, tuple(x[:rounds] for x in self.trees), self.gains[:rounds])

    @property
    def importances(self) -> np.ndarray:
        """Share of each feature in all that splits gained."""
        used = self.trees[1] != NO_CUT
        gained = np.bincount(self.trees[0][used], self.gains[used], len(self.names))
        return gained / gained.sum() if gained.sum() > 0 else gained

    @property
    def toDebugString(self) -> str:
        """The trees in full, below one line with their number."""
        return "\n".join([f"{len(self.gains)} trees", self.to_json()])

    def probability(self) -> Column:
        """The probability of label 1, from the feature columns."""
        edges, trees = self.edges, self.trees

        @F.pandas_udf("double")
        def of_rows(*columns: pd.Series) -> pd.Series:
            bins = binned([c.to_numpy(float) for c in columns], edges)
            return pd.Series(probability(sum(scores(bins, trees), np.zeros(bins.shape[1]))))

        return of_rows(*self.names)

    def bins(self) -> Column:
        """All that the model reads of a row: one byte for each feature."""
        edges = self.edges

        @F.pandas_udf("binary")
        def of_rows(*columns: pd.Series) -> pd.Series:
            raw = binned([c.to_numpy(float) for c in columns], edges).T.tobytes()
            return pd.Series([raw[i: i + len(edges)] for i in range(0, len(raw), len(edges))], dtype=object)

        return of_rows(*self.names)

    def to_json(self) -> str:
        return json.dumps({"names": self.names, "edges": [e.tolist() for e in self.edges],
                           "trees": [x.tolist() for x in self.trees], "gains": self.gains.tolist()})

    @staticmethod
    def from_json(text: str) -> BoostedTrees:
        made = json.loads(text)
        features, cuts, values = made["trees"]
        return BoostedTrees(tuple(made["names"]), [np.array(e, float) for e in made["edges"]],
                            (np.array(features, int), np.array(cuts, int), np.array(values, float)),
                            np.array(made["gains"], float))


# A block: bins, labels, hashed keys, scores so far, and the summed loss after each of the last rounds.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def blocks(rows: DataFrame, names: Sequence[str], edges: list[np.ndarray], tasks: int) -> RDD:
    """Rows with ``label`` and ``key`` as blocks, dealt evenly to ``tasks`` tasks."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def block() -> pa.RecordBatch:
            bins, labels, keys = (np.concatenate(x, axis=-1) for x in zip(*held, strict=True))
            held.clear()
            return pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "labels": [labels.tobytes()],
                                               "keys": [keys.tobytes()]})

        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                part = whole.slice(start, BLOCK_ROWS)
                if held and sum(len(x[1]) for x in held) + part.num_rows > BLOCK_ROWS:
                    yield block()
                label, key, *values = (c.to_numpy(zero_copy_only=False) for c in part.columns)
                held.append((binned(values, edges), label.astype(np.uint8), key.astype(np.uint32)))
        if held:
            yield block()

    def opened(row) -> Block:
        labels = np.frombuffer(row.labels, np.uint8)
        return (np.frombuffer(row.bins, np.uint8).reshape(len(edges), -1), labels,
                np.frombuffer(row.keys, np.uint32), np.zeros(len(labels), np.float32), np.zeros(0))

    plain = rows.select(F.col("label").cast("int"), "key", *(F.col(name).cast("double") for name in names))
    return (plain.mapInArrow(packed, "bins binary, labels binary, keys binary").repartition(tasks)
            .rdd.map(opened).persist(StorageLevel.MEMORY_AND_DISK))


def scored(stored: RDD, trees: Trees) -> RDD:
    """Blocks whose scores include more trees, with the loss after each of them."""
    def add(block: Block) -> Block:
        bins, labels, keys, score, _ = block
        losses, sign = [], 1 - 2.0 * labels
        for more in scores(bins, trees):
            score = score + more.astype(np.float32)
            losses.append(np.logaddexp(0, sign * score).sum())
        return bins, labels, keys, score, np.array(losses)

    return stored.map(add).persist(StorageLevel.MEMORY_AND_DISK)


def summed(stored: RDD, of_block: Callable[[Block], np.ndarray]) -> np.ndarray:
    """The sum of an array that each block gives; tasks send one array each."""
    def task(part: Iterator[Block]) -> Iterator[np.ndarray]:
        total = None
        for block in part:
            total = of_block(block) if total is None else total + of_block(block)
        return iter([] if total is None else [total])

    return sum(stored.mapPartitions(task).collect())


def bin_sums(bins: np.ndarray, node: np.ndarray, weight: np.ndarray, n_nodes: int) -> np.ndarray:
    """The weights of all rows by feature, node and bin.

    Two features share one pass over the rows, by both their bins; whole weights keep the sums exact.
    """
    first = node.astype(np.intp) * BINS ** 2
    sums = []
    for f in range(0, len(bins), 2):
        one, other = bins[f], bins[min(f + 1, len(bins) - 1)]
        pair = np.bincount(first + (one.astype(np.uint16) * BINS + other), weight, n_nodes * BINS ** 2)
        pair = pair.reshape(n_nodes, BINS, BINS)
        sums += [pair.sum(2), pair.sum(1)]
    return np.array(sums[:len(bins)])


def histograms(stored: RDD, since: Trees, grown: tuple[np.ndarray, np.ndarray], level: int,
               chosen: np.ndarray, draw: tuple[int, int]) -> np.ndarray:
    """Rows and gradients by node of a level, chosen feature and bin: an array of 2 x nodes x features x bins.

    ``since`` are the trees that the stored scores lack.  ``draw`` holds a factor, which
    mixes the keys anew for each tree, and the mixed key below which a row takes part.
    """
    factor, below = np.uint32(draw[0]), draw[1]

    def of_block(block: Block) -> np.ndarray:
        bins, labels, keys, score, _ = block
        for more in scores(bins, since):
            score = score + more.astype(np.float32)
        gradient = np.rint((labels - probability(score)) * UNIT)
        weight = np.where(keys * factor < below, gradient + ROW, 0.0)
        both = bin_sums(bins[chosen], nodes(bins, *grown, level), weight, 1 << level)
        count = np.rint(both / ROW)
        return np.array([count, both - count * ROW]).swapaxes(1, 2)

    return summed(stored, of_block)


def grow(stored: RDD, since: Trees, params: ModelParams, number: int,
         n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One more tree: features, cuts, leaf values and gains.

    A leaf moves its rows by the learning rate times the mean gradient over 1/4, the
    largest curvature of the loss.
    """
    rng = np.random.default_rng([params.seed, number])
    chosen = np.sort(rng.choice(n_features, max(1, round(params.feature_fraction * n_features)), replace=False))
    draw = int(rng.integers(1 << 31)) * 2 + 1, round(params.subsample * 2 ** 32)
    inner = (1 << params.max_depth) - 1
    features, cuts, gains = np.zeros(inner, int), np.full(inner, NO_CUT), np.zeros(inner)
    for level in range(params.max_depth):
        count, total = histograms(stored, since, (features, cuts), level, chosen, draw)
        left_n, left = count.cumsum(-1), total.cumsum(-1) / UNIT
        n, whole = left_n[..., -1:], left[..., -1:]
        right_n, right = n - left_n, whole - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where((left_n > 0) & (right_n > 0),
                            left ** 2 / left_n + right ** 2 / right_n - whole ** 2 / n, 0)
        flat = gain.reshape(len(gain), -1)
        best, node = flat.argmax(-1), np.arange(len(flat))
        split = flat[node, best] > 1e-9
        at = slice(len(flat) - 1, 2 * len(flat) - 1)
        features[at], cuts[at] = chosen[best // BINS], np.where(split, best % BINS, NO_CUT)
        gains[at] = np.where(split, flat[node, best], 0)
    pick = node, best // BINS, np.where(split, best % BINS, BINS - 1)
    sums = np.stack([left[pick], right[pick]], -1).ravel()
    counts = np.stack([left_n[pick], right_n[pick]], -1).ravel()
    values = 4 * params.learning_rate * sums / np.maximum(counts, 1)
    return features, cuts, np.rint(values * LEAF_UNIT) / LEAF_UNIT, gains


def quantiles(values: np.ndarray) -> np.ndarray:
    """The values that cut sorted numbers into BINS parts of equal size, interpolated as Spark's percentile does."""
    if not len(values):
        return np.zeros(0)
    values = np.sort(values)
    place = np.arange(1, BINS) / BINS * (len(values) - 1)
    below, above = np.floor(place).astype(int), np.ceil(place).astype(int)
    between = (above - place) * values[below] + (place - below) * values[above]
    return np.where(values[below] == values[above], values[below], between)


def bin_edges(rows: DataFrame, names: Sequence[str], n_rows: int) -> list[np.ndarray]:
    """Values that separate each feature's bins, from the quantiles of at most about QUANTILE_ROWS rows."""
    some = rows.where(F.col("key") < F.lit(min(2 ** 32, 2 ** 32 * QUANTILE_ROWS // max(1, n_rows))))
    found = some.select(*(F.col(name).cast("double") for name in names)).toArrow()
    return [np.unique(quantiles(found[name].to_numpy())) for name in names]


def boost(rows: DataFrame, names: Sequence[str], params: ModelParams,
          enough: Callable[[list[float]], bool]) -> tuple[BoostedTrees, list[float]]:
    """Grow trees on the 'train' rows until ``enough`` of the mean losses on 'validation' rows.

    ``rows`` have symbol, trade_date, split, label and the features.  At most
    ``max_rounds`` trees are grown.  Without validation rows ``enough`` gets a loss of
    NaN for each round.
    """
    keyed = rows.withColumn("key", F.xxhash64("symbol", "trade_date").bitwiseAND(F.lit(2 ** 32 - 1)))
    sizes = dict(keyed.groupBy("split").count().collect())
    parts = {part: keyed.where(F.col("split") == part) for part in ("train", "validation")}
    if not sizes.get("train"):
        raise ValueError("there are no rows to train on")
    edges = bin_edges(parts["train"], names, sizes["train"])
    most = rows.sparkSession.sparkContext.defaultParallelism
    train, tested = (blocks(parts[part], names, edges, min(most, 1 + sizes.get(part, 0) // TASK_ROWS))
                     for part in parts)
    grown, losses = [], []

    def trees(since: int = 0) -> Trees:
        """The trees from a round on, as arrays."""
        inner = (1 << params.max_depth) - 1
        some = grown[since:]
        return (np.array([t[0] for t in some], int).reshape(-1, inner),
                np.array([t[1] for t in some], int).reshape(-1, inner),
                np.array([t[2] for t in some], float).reshape(-1, inner + 1))

    while len(grown) < params.max_rounds and not enough(losses):
        stored = len(grown)
        for number in range(stored, min(params.max_rounds, stored + STORED_ROUNDS)):
            grown.append(grow(train, trees(stored), params, number, len(names)))
        before, (train, tested) = (train, tested), (scored(x, trees(stored)) for x in (train, tested))
        train.count()
        if sizes.get("validation"):
            losses += (summed(tested, lambda block: block[4]) / sizes["validation"]).tolist()
        else:
            losses += [float("nan")] * (len(grown) - stored)
        for old in before:
            old.unpersist()
    train.unpersist()
    tested.unpersist()
    return BoostedTrees(tuple(names), edges, trees(), np.array([t[3] for t in grown])), losses
