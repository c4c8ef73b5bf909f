"""Decision trees grown on a binned summary of the training rows.

Trees only ask on which side of a cut a value lies.  So the columns are cut into bins at quantiles, and Spark counts the
rows and the positive ones in every combination of bins.  This summary stands for all rows, however many there are, and has
a bounded size: if there are more than ``CELLS`` combinations, each column gets half as many bins.  A fit needs nothing
else.  Whole fits run side by side, one to a task, which makes a search over a grid or over folds one Spark job.

All trees split by one rule.  Every cell has two sums, ``a`` and ``b``, and a side of a split is worth a² / (b + penalty).
With gradients and curvatures of the log loss this grows boosted trees with a penalty on leaf values; with positive rows
and rows it halves the Gini impurity, as forests do.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.sources.state import stored

BINS = 64
#: Combinations of bins in a training summary, at most.
CELLS = 4_000_000


@dataclass
class Summary:
    """Cells of the training table: the bin of each column, rows, positive rows, and the part of the data they belong to."""

    bins: np.ndarray  # columns x cells
    rows: np.ndarray
    positives: np.ndarray
    part: np.ndarray

    def where(self, keep: np.ndarray) -> "Summary":
        return Summary(self.bins[:, keep], self.rows[keep], self.positives[keep], self.part[keep])

    def merged(self) -> "Summary":
        """All parts as one: combinations of bins that several parts hold become one cell."""
        bins, cell = np.unique(self.bins, axis=1, return_inverse=True)
        rows, positives = (np.bincount(cell.ravel(), x, bins.shape[1]) for x in (self.rows, self.positives))
        return Summary(bins, rows, positives, np.zeros(bins.shape[1], np.int64))


@dataclass
class Tree:
    """A full binary tree: node i asks whether the bin of ``column[i]`` is above ``cut[i]`` and leads to 2i + 1 or 2i + 2."""

    column: np.ndarray
    cut: np.ndarray
    leaves: np.ndarray

    @cached_property
    def reached(self) -> np.ndarray:
        """For every column and bin, the leaves that a row with this bin may still reach, as bits; for up to 64 leaves."""
        value, count = np.arange(256), len(self.leaves)
        bits = np.full((int(self.column.max(initial=0)) + 1, len(value)), (1 << count) - 1, np.uint64)
        for level in range(count.bit_length() - 1):
            half = count >> (level + 1)
            for i in range(1 << level):
                low = ((1 << half) - 1) << (2 * half * i)
                node = (1 << level) - 1 + i
                bits[self.column[node]] &= ~np.where(value > self.cut[node], np.uint64(low), np.uint64(low << half))
        return bits

    def leaf_of(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of every row, from its bins (columns x rows)."""
        if 1 < len(self.leaves) <= 64:
            left = self.reached[0][bins[0]]
            for allowed, b in zip(self.reached[1:], bins[1:]):
                left &= allowed[b]
            return np.frexp(left.astype(float))[1] - 1  # one bit is left
        node, at = np.zeros(bins.shape[1], np.int64), np.arange(bins.shape[1])
        for _ in range(len(self.leaves).bit_length() - 1):
            node = 2 * node + 1 + (bins[self.column[node], at] > self.cut[node])
        return node - len(self.column)


def _sums(bins: np.ndarray, pairs: list[np.ndarray], weights: tuple[np.ndarray, ...], node: np.ndarray, nodes: int, width: int, of: np.ndarray | None = None) -> np.ndarray:
    """Sums of each weight by column, node and bin over the cells ``of``, or all; ``node`` has an entry for each of these.

    With many cells, two columns are counted at once and then told apart.
    """
    own = lambda x: x if of is None else x.take(of)
    weights, out = [own(x) for x in weights], np.empty((len(weights), len(bins), nodes, width))
    together = len(node) > 4 * nodes * width * width
    for c in range(0, len(bins), 2) if together else range(len(bins)):
        two = together and c + 1 < len(bins)
        shape = (nodes, width, width) if two else (nodes, width)
        place = node * (width * width if two else width) + own(pairs[c // 2] if two else bins[c])
        for i, x in enumerate(weights):
            found = np.bincount(place, x, math.prod(shape)).reshape(shape)
            if two:
                out[i, c], out[i, c + 1] = found.sum(2), found.sum(1)
            else:
                out[i, c] = found
    return out


def grow(bins: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int, penalty: float = 0.0, allow: Callable | None = None) -> tuple[Tree, np.ndarray, np.ndarray]:
    """A tree whose leaves hold a / (b + penalty), the leaf of every cell, and what each column's splits have gained.

    ``allow`` gets the sums of b by column, node and bin, and returns which cuts may be taken.
    """
    columns, cells = bins.shape
    width = int(bins.max()) + 1 if cells else 1
    # the numbers of each node's cells, left to right; a split divides its node's numbers in two
    held, gained = [np.arange(cells)], np.zeros(columns)
    pairs = [bins[c].astype(np.int32) * width + bins[c + 1] for c in range(0, columns - 1, 2)] if cells > 4 * width * width else []
    chosen, cuts = [], []
    worth = lambda x, y: np.divide(x * x, y + penalty, out=np.zeros_like(x), where=y > 1e-12)
    for level in range(depth):
        nodes = 1 << level
        if level == 0:
            sums = _sums(bins, pairs, (a, b), np.zeros(cells, np.int64), 1, width)
        else:  # of the two sides of a split, the one with fewer cells is added up; the other is what is left
            parent, sizes = np.arange(nodes // 2), np.array([len(x) for x in held]).reshape(-1, 2)
            fewer = sizes.argmin(1)
            one = _sums(bins, pairs, (a, b), parent.repeat(sizes.min(1)), nodes // 2, width, np.concatenate([held[i] for i in 2 * parent + fewer]))
            rest = np.where(sums[1] - one[1] > 1e-11 * sums[1], sums - one, 0.0)  # rounding must not fill empty bins
            sums = np.empty((2, columns, nodes, width))
            sums[:, :, 2 * parent + fewer], sums[:, :, 2 * parent + 1 - fewer] = one, rest
        left_a, left_b = sums.cumsum(3)
        right_a, right_b = left_a[:, :, -1:] - left_a, left_b[:, :, -1:] - left_b
        gain = worth(left_a, left_b) + worth(right_a, right_b) - worth(left_a[:, :, -1:], left_b[:, :, -1:])
        gain[(left_b <= 1e-12) | (right_b <= 1e-12)] = 0.0
        if allow is not None:
            gain = np.where(allow(sums[1]), gain, 0.0)
        gain = gain.transpose(1, 0, 2).reshape(nodes, -1)
        best = gain.argmax(1)
        most = gain[np.arange(nodes), best]
        column, cut = best // width, np.where(most > 1e-12, best % width, width)  # nothing is above the last cut
        np.add.at(gained, column, np.maximum(most, 0.0))
        chosen.append(column)
        cuts.append(cut)
        sides = []
        for own, c, most in zip(held, column, cut):
            above = bins[c].take(own) > most
            sides += [own.take(np.flatnonzero(~above)), own.take(np.flatnonzero(above))]
        held = sides
    node = np.empty(cells, np.int64)
    for i, own in enumerate(held):
        node[own] = i
    leaf_a, leaf_b = (np.bincount(node, x, 1 << depth) for x in (a, b))
    leaves = np.divide(leaf_a, leaf_b + penalty, out=np.zeros(1 << depth), where=leaf_b > 1e-12)
    return Tree(np.concatenate(chosen), np.concatenate(cuts), leaves), node, gained


def boost(data: Summary, rounds: int, depth: int, rate: float, penalty: float) -> Iterator[tuple[Tree, float]]:
    """Boosted trees for the log loss, one after another, each with the margin that all scores start from.

    A leaf's value is its summed gradient over its curvature plus ``penalty``, times ``rate``.
    """
    share = np.clip(data.positives.sum() / max(data.rows.sum(), 1), 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    margin = np.full(len(data.rows), start)
    for _ in range(rounds):
        probability = 1 / (1 + np.exp(-margin))
        tree, leaf, _ = grow(data.bins, data.positives - data.rows * probability, data.rows * probability * (1 - probability), depth, penalty)
        tree.leaves *= rate
        margin += tree.leaves[leaf]
        yield tree, start


def stumps(data: Summary, rounds: int) -> Iterator[Tree]:
    """Trees with one question each, by real AdaBoost: a side's value is half the log odds of its weighted positive rows."""
    margin = np.zeros(len(data.rows))
    for _ in range(rounds):
        positives, negatives = data.positives * np.exp(-margin), (data.rows - data.positives) * np.exp(margin)
        tree, side, _ = grow(data.bins, positives, positives + negatives, 1)
        held = np.bincount(side, minlength=2) > 0
        share = np.where(held, np.clip(tree.leaves, 1e-15, 1 - 1e-15), 0.5)  # a side without rows adds nothing
        tree.leaves = 0.5 * np.log(share / (1 - share))
        margin += tree.leaves[side]
        yield tree


def forest(data: Summary, trees: int, depth: int, columns: int, random: np.random.Generator) -> Iterator[Tree]:
    """Trees on resampled rows; every node chooses among ``columns`` columns drawn for it."""
    for _ in range(trees):
        drawn = random.poisson(data.positives).astype(float)
        yield grow(data.bins, drawn, drawn + random.poisson(data.rows - data.positives), depth, allow=some_columns(columns, random))[0]


def log_loss(data: Summary, margin: np.ndarray) -> float:
    """Mean log loss of the rows behind the cells."""
    wrong = data.positives * np.logaddexp(0, -margin) + (data.rows - data.positives) * np.logaddexp(0, margin)
    return float(wrong.sum() / data.rows.sum())


def some_columns(count: int, random: np.random.Generator) -> Callable:
    """Every node chooses among ``count`` columns drawn for it."""
    return lambda b: (random.random(b.shape[:2]).argsort(0).argsort(0) < count)[:, :, None]


def random_cuts(count: int, low: np.ndarray, high: np.ndarray, random: np.random.Generator) -> Callable:
    """Every node has one cut in each of ``count`` columns, drawn between the smallest and the largest value it holds.

    ``low`` and ``high`` are the least and the greatest value of each bin; columns x bins.
    """

    def allow(b: np.ndarray) -> np.ndarray:
        held = b > 0
        columns, nodes, width = b.shape
        first, last = held.argmax(2), width - 1 - held[:, :, ::-1].argmax(2)
        c = np.arange(columns)[:, None]
        value = low[c, first] + random.random((columns, nodes)) * (high[c, last] - low[c, first])
        cut = (value[:, :, None] > high[:, None, :width]).sum(2)
        one = np.arange(width) == np.clip(cut, first, np.maximum(last - 1, first))[:, :, None]
        return one & some_columns(count, random)(b)

    return allow


def bin_edges(df: DataFrame, columns: Sequence[str], bins: int = BINS) -> dict[str, list[float]]:
    """Cut points of each column near its quantiles; a value equal to a cut point lies below it.

    Values are counted in groups that agree in sign, exponent and their first eight binary digits.  So the counts stay few
    however many rows there are, and the cut points do not depend on how the rows are spread.
    """
    value = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("x")) for i, c in enumerate(columns)]))
    step = F.when(F.col("x") != 0, F.pow(F.lit(2.0), F.floor(F.log2(F.abs("x"))) - 8)).otherwise(1.0)
    groups = df.select(value.alias("v")).select("v.*").groupBy("column", (F.floor(F.col("x") / step) * step).alias("group"))
    counts = groups.agg(F.count("*").alias("n"), F.max("x").alias("top")).toPandas().sort_values(["column", "top"])
    edges = {}
    for i, c in enumerate(columns):
        own = counts[counts["column"] == i]
        up_to = own["n"].cumsum().to_numpy()
        wanted = np.arange(1, bins) * (up_to[-1] / bins) if len(own) else np.zeros(0)
        edges[c] = sorted(set(own["top"].to_numpy()[np.searchsorted(up_to, wanted)].tolist()) - {own["top"].max()})
    return edges


def summarise(df: DataFrame, columns: Sequence[str], label: str, part: str | None = None, bins: int = BINS) -> tuple[DataFrame, dict[str, list[float]]]:
    """The training summary of ``df`` in packed blocks, and the cut points of its bins.

    ``part``, an integer column, keeps parts of the data apart, such as folds; where rows belong to several parts, it is an
    array of them.  Rows with a null label are left out; other columns hold no nulls.
    """
    rows = df.where(F.col(label).isNotNull())
    edges = bin_edges(rows, columns, bins)
    names = [f"bin_{i}" for i in range(len(columns))]
    parts = F.col(part) if part else F.lit(0)
    several = bool(part) and dict(df.dtypes)[part].startswith("array")
    kind = "array<int>" if several else "int"

    def binned_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(np.searchsorted(edges[c], batch.column(n).to_numpy()).astype(np.int16)) for c, n in zip(columns, names)]
            yield pa.record_batch([*found, batch.column("part"), batch.column("positive")], [*names, "part", "positive"])

    values = [F.coalesce(F.col(c).cast("double"), F.lit(float("-inf"))).alias(n) for c, n in zip(columns, names)]
    plain = rows.select(*values, parts.cast(kind).alias("part"), (F.col(label) > 0).cast("long").alias("positive"))
    binned = stored(plain.mapInArrow(binned_rows, ", ".join(f"{n} short" for n in names) + f", part {kind}, positive long"), "binned")
    if several:
        binned = binned.withColumn("part", F.explode("part"))
    # with every other cut point gone, a value's bin has half its number
    halved = lambda k: [F.shiftright(n, k).cast("short").alias(n) for n in names]
    most = max(0, *[len(e).bit_length() - 1 for e in edges.values()])
    # how often to halve is estimated first, so that hardly ever more than CELLS combinations are counted and written
    combinations = [F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*halved(k), "part"), 16)).alias(f"n_{k}") for k in range(most)]
    found = binned.agg(*combinations).first() if most else []
    times = next((k for k, n in enumerate(found) if n <= 1.05 * CELLS), most)
    while True:
        cells = stored(binned.groupBy(*halved(times), "part").agg(F.count("*").alias("rows"), F.sum("positive").alias("positives")), "cells")
        if times >= most or cells.count() <= CELLS:
            break
        times += 1
    for _ in range(times):
        edges = {c: e[1::2] for c, e in edges.items()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins_ = np.stack([batch.column(n).to_numpy() for n in names]).astype(np.uint8)
            counts = np.stack([batch.column(n).to_numpy() for n in ("rows", "positives", "part")]).astype(np.int64)
            yield pa.record_batch([pa.array([bins_.tobytes()]), pa.array([counts.tobytes()])], ["bins", "counts"])

    return cells.mapInArrow(pack, "bins binary, counts binary").checkpoint(eager=True), edges


def side_by_side(blocks: DataFrame, fits: int, run: Callable[[int, Summary], pd.DataFrame], schema: str) -> DataFrame:
    """Call ``run`` with each number below ``fits`` and the whole summary, in a task of its own."""

    def one(key: tuple, packed: pd.DataFrame) -> pd.DataFrame:
        counts = [np.frombuffer(x, np.int64).reshape(3, -1) for x in packed["counts"]]
        bins = np.hstack([np.frombuffer(x, np.uint8).reshape(-1, c.shape[1]) for x, c in zip(packed["bins"], counts)])
        rows, positives, part = np.hstack(counts)
        order = np.lexsort((part, *bins))  # sums are then added up in the same order in every run
        return run(key[0], Summary(bins, rows.astype(float), positives.astype(float), part).where(order))

    copies = blocks.withColumn("fit", F.explode(F.sequence(F.lit(0), F.lit(fits - 1))))
    return copies.repartition(fits, "fit").groupBy("fit").applyInPandas(one, schema)


class _BoostedParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns", typeConverter=TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label column", typeConverter=TypeConverters.toString)
    rounds = Param(Params._dummy(), "rounds", "trees", typeConverter=TypeConverters.toInt)
    depth = Param(Params._dummy(), "depth", "questions on the way to a leaf", typeConverter=TypeConverters.toInt)
    rate = Param(Params._dummy(), "rate", "share of each tree's values that is added", typeConverter=TypeConverters.toFloat)
    penalty = Param(Params._dummy(), "penalty", "added to the curvature of a leaf", typeConverter=TypeConverters.toFloat)
    trees = Param(Params._dummy(), "trees", "the fitted trees as JSON", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="label", rounds=150, depth=6, rate=0.1, penalty=5.0, trees="{}")


class PenalizedBoostedTrees(Estimator, _BoostedParams, DefaultParamsReadable, DefaultParamsWritable):
    """Gradient-boosted trees for a 0/1 label with an L2 penalty on leaf values."""

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol="label", rounds=150, depth=6, rate=0.1, penalty=5.0):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "PenalizedBoostedTreesModel":
        columns = self.getOrDefault(self.inputCols)
        settings = [self.getOrDefault(p) for p in (self.rounds, self.depth, self.rate, self.penalty)]
        blocks, edges = summarise(dataset, columns, self.getOrDefault(self.labelCol))

        def run(_: int, data: Summary) -> pd.DataFrame:
            start, trees = 0.0, []
            for tree, start in boost(data, *settings):
                trees.append([tree.column.tolist(), tree.cut.tolist(), tree.leaves.tolist()])
            return pd.DataFrame({"trees": [json.dumps({"start": start, "trees": trees})]})

        fitted = side_by_side(blocks, 1, run, "trees string").first()
        found = json.loads(fitted["trees"]) if fitted else {"start": 0.0, "trees": []}
        model = PenalizedBoostedTreesModel()
        model._set(inputCols=columns, trees=json.dumps({**found, "edges": [edges[c] for c in columns]}))
        return model


class PenalizedBoostedTreesModel(Model, _BoostedParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``score``, the probability of label 1."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        found = json.loads(self.getOrDefault(self.trees))
        edges = [np.array(e, float) for e in found["edges"]]
        trees = [Tree(np.array(c), np.array(t), np.array(v)) for c, t, v in found["trees"]]

        @F.pandas_udf("double")
        def score(*values: pd.Series) -> pd.Series:
            bins = np.stack([np.searchsorted(e, v.to_numpy(float)) for e, v in zip(edges, values)])
            margin = np.full(bins.shape[1], found["start"])
            for tree in trees:
                margin += tree.leaves[tree.leaf_of(bins)]
            return pd.Series(1 / (1 + np.exp(-margin)))

        return dataset.withColumn("score", score(*[F.col(c).cast("double") for c in self.getOrDefault(self.inputCols)]))
