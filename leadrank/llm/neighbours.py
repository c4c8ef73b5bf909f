"""Approximate nearest neighbours by inner product: a forest of random-projection trees.

Each tree halves the space again and again at the median of a random projection.  A search walks all trees with one
priority queue, always opening the branch whose border is closest to the query, until it has opened enough leaves.  The
vectors in these leaves are then ranked by their exact inner product.

How many leaves that takes depends on the vectors: few if they form clusters, a good part of the table if they don't.  So
the true neighbours of a fixed number of query vectors are found first, and every search opens as many leaves as hold
nearly all of them.

The trees are built on a bounded sample; every vector is indexed.  Equal vectors are one entry of the index, with as
many of their ids as any result can hold, so a vector that repeats a million times costs what a single one does.
Vectors get one more coordinate that makes all lengths equal, which turns the largest inner product into the smallest angle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadrank.llm.store import table, written
from leadrank.llm.vectors import finite, matrix, of_usual_length, ranked_answers

#: Vectors that the trees are built on, at most.
SAMPLE = 20_000
TREES = 8
#: Vectors wanted in a leaf, and leaves that a search opens at least, over all trees.
LEAF = 256
OPENED = 256
#: Share of the true neighbours that must lie in the opened leaves, measured on so many query vectors.
RECALL = 0.95
PROBES = 100
#: Vectors that one task compares at once: neighbouring leaves of one tree, or a block of the table.
BRANCH = 65_536


@dataclass
class Tree:
    """Inner nodes 0, 1, ...; a child below zero is leaf -1 - child."""

    normals: np.ndarray
    borders: np.ndarray
    children: np.ndarray

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64) if len(self.normals) else np.full(len(vectors), -1)
        while len(open_ := np.flatnonzero(node >= 0)):
            at = node[open_]
            side = np.einsum("ij,ij->i", vectors[open_], self.normals[at]) > self.borders[at]
            node[open_] = self.children[at, side.astype(int)]
        return -1 - node


def grow(sample: np.ndarray, leaf: float, random: np.random.Generator) -> Tree:
    """A tree over the sample whose leaves hold about ``leaf`` of its rows."""
    normals, borders, children, leaves = [], [], [], 0
    work = [(np.arange(len(sample)), None, 0)]
    while work:
        rows, parent, side = work.pop()
        child = -1 - leaves
        if len(rows) > max(leaf, 1):
            a, b = sample[random.choice(rows, 2, replace=False)]
            normal = a - b if np.any(a != b) else random.normal(size=sample.shape[1])
            projected = sample[rows] @ normal
            border = float(np.median(projected))
            right = projected > border
            if 0 < right.sum() < len(rows):
                child = len(normals)
                normals.append(normal / np.linalg.norm(normal))
                borders.append(border / np.linalg.norm(normal))
                children.append([0, 0])
                work += [(rows[~right], child, 0), (rows[right], child, 1)]
        if child < 0:
            leaves += 1
        if parent is not None:
            children[parent][side] = child
    return Tree(np.array(normals).reshape(-1, sample.shape[1]), np.array(borders), np.array(children, np.int64).reshape(-1, 2))


def open_leaves(forest: list[Tree], query: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """(tree, leaf) of the ``leaves`` most promising leaves, through one queue over all trees."""
    queue = [(0.0, t, 0 if len(tree.normals) else -1) for t, tree in enumerate(forest)]
    out = []
    while queue and len(out) < leaves:
        far, t, node = heapq.heappop(queue)
        tree = forest[t]
        while node >= 0:
            margin = float(tree.normals[node] @ query) - tree.borders[node]
            side = int(margin > 0)
            heapq.heappush(queue, (far + margin * margin, t, int(tree.children[node, 1 - side])))
            node = int(tree.children[node, side])
        out.append((t, -1 - node))
    return out


def leaves_to_open(forest: list[Tree], probes: list[tuple[np.ndarray, np.ndarray]], least: int) -> int:
    """The fewest leaves, but at least ``least``, that hold ``RECALL`` of all true neighbours.

    ``probes`` are pairs of a query and the matrix of its neighbours.  Every neighbour is in some leaf of each tree, so
    opening more and more leaves finds them all in the end.
    """
    every = sum(len(tree.normals) + 1 for tree in forest)
    most = least
    while most < every:
        needed = []
        for query, near in probes:
            turn = {leaf: i for i, leaf in enumerate(open_leaves(forest, query, most), 1)}
            needed += list(np.min([[turn.get((t, leaf), most + 1) for leaf in tree.leaf_of(near)] for t, tree in enumerate(forest)], 0))
        leaves = int(sorted(needed)[int(np.ceil(RECALL * len(needed))) - 1]) if needed else 1
        if leaves <= most:
            return max(least, leaves)
        most *= 2
    return every


def _largest(scores: np.ndarray, count: int, slack: float) -> np.ndarray:
    """Where the ``count`` largest scores are, and all that are less than ``slack`` below them."""
    some = scores[::16]  # sets a first bar that few scores pass
    rows = np.flatnonzero(scores >= np.partition(some, -count)[-count] - slack) if len(some) > count else np.arange(len(scores))
    return rows[scores[rows] >= np.partition(scores[rows], -count)[-count] - slack] if len(rows) > count else rows


def compare_all(entries: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """For every vector of ``asked``, the ``k`` + 1 entries with the largest inner product in each block of ``entries``.

    This measures the index on a few query vectors; no search is answered by it.
    """
    blocks = max(-(-entries.count() // BRANCH), 4 * entries.sparkSession.sparkContext.defaultParallelism)
    parts = max(1, -(-asked.count() // BRANCH))
    one_of = lambda n: F.pmod(F.xxhash64("entry"), F.lit(n)).cast("int")
    each_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def compare(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(members) and len(asking):
            vectors, entry = np.stack(members["embedding"]), members["entry"].to_numpy()
            queries, who = np.stack(asking["embedding"]), asking["entry"].to_numpy()
            slack = 1e-12 * np.sqrt((vectors**2).sum(1).max() * (queries**2).sum(1))  # for rounding, which the exact sums settle
            for start in range(0, len(who), 64):
                for i, scores in enumerate(queries[start : start + 64] @ vectors.T, start):
                    rows = _largest(scores, k + 1, slack[i])
                    score = (vectors[rows] * queries[i]).sum(1)
                    best = np.lexsort((entry[rows], -score))[: k + 1]
                    out.append((np.full(len(best), who[i]), entry[rows][best], score[best]))
        return pd.DataFrame(dict(zip(("asking", "entry", "score"), map(np.concatenate, zip(*out)))))

    members = entries.select("entry", "embedding", one_of(blocks).alias("block"), each_of(parts).alias("part"))
    asking = asked.select("entry", "embedding", each_of(blocks).alias("block"), one_of(parts).alias("part"))
    return members.groupBy("block", "part").cogroup(asking.groupBy("block", "part")).applyInPandas(compare, "asking long, entry long, score double")


def _probes(entries: DataFrame, asked: DataFrame, k: int, lift) -> list[tuple[np.ndarray, np.ndarray]]:
    """Some of the vectors of ``asked``, each with the matrix of its ``k`` true neighbours."""
    some = written(asked.orderBy(F.xxhash64("entry", F.lit("probe")), "entry").limit(PROBES), "probes")
    best = Window.partitionBy("asking").orderBy(F.desc("score"), "entry")
    near = compare_all(entries, some, k).where("asking <> entry").withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k)
    near = near.select("asking", "entry").join(entries.select("entry", "embedding"), "entry").toArrow()
    asking, vectors = near.column("asking").to_numpy(), lift(matrix(near.column("embedding")))
    some = some.toArrow()
    return [
        (np.append(q, 0.0), vectors[asking == who])
        for who, q in zip(some.column("entry").to_numpy(), matrix(some.column("embedding")))
        if (asking == who).any()
    ]


def _candidates(entries: DataFrame, asked: DataFrame, k: int, opened: int | None) -> DataFrame:
    """asking, entry and score of the best entries found for every vector of ``asked``, from each place searched."""
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    n, longest = entries.agg(F.count("*"), F.max(length)).first()
    sample = matrix(entries.orderBy(F.xxhash64("entry"), "entry").limit(SAMPLE).select("embedding").toArrow().column(0))
    lift = lambda m: np.hstack([m, np.sqrt(np.maximum(longest - (m**2).sum(1, keepdims=True), 0.0))])
    random = np.random.default_rng(5)
    forest = [grow(lift(sample), max(2.0, LEAF * len(sample) / n), random) for _ in range(TREES)]
    leaves = min(len(t.normals) + 1 for t in forest)
    if opened is None:
        opened = leaves_to_open(forest, _probes(entries, asked, k, lift), OPENED)
    per_branch = max(1, int(BRANCH * leaves / n))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lifted = lift(matrix(batch.column("embedding")))
            for t, tree in enumerate(forest):
                leaf = tree.leaf_of(lifted)
                where = [pa.array(np.full(len(leaf), t)), pa.array(leaf // per_branch), pa.array(leaf)]
                yield pa.record_batch([*where, batch.column("entry"), batch.column("embedding")], ["tree", "branch", "leaf", "entry", "embedding"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, q in enumerate(matrix(batch.column("embedding"))):
                found: dict[tuple[int, int], list[int]] = {}
                for t, leaf in open_leaves(forest, np.append(q, 0.0), opened):
                    found.setdefault((t, leaf // per_branch), []).append(leaf)
                rows += [(t, branch, leaves, i) for (t, branch), leaves in found.items()]
            taken = batch.take(pa.array([r[3] for r in rows], pa.int64()))
            where = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.list_(pa.int64())))]
            yield pa.record_batch([*where, taken.column("entry"), taken.column("embedding")], ["tree", "branch", "leaves", "entry", "embedding"])

    def compare(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"asking": np.zeros(0, np.int64), "entry": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(members) and len(asking):
            members = members.sort_values(["leaf", "entry"])
            vectors, entry, leaf = np.stack(members["embedding"]), members["entry"].to_numpy(), members["leaf"].to_numpy()
            for who, q, leaves in zip(asking["entry"], asking["embedding"], asking["leaves"]):
                low, high = np.searchsorted(leaf, leaves), np.searchsorted(leaf, leaves, "right")
                rows = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
                if len(rows) > 4 * k + 8:  # a margin for rounding, which the exact sums below settle
                    rows = rows[np.argpartition(-(vectors[rows] @ q), 2 * k + 4)[: 2 * k + 4]]
                score = (vectors[rows] * q).sum(1)
                best = np.lexsort((entry[rows], -score))[: k + 1]
                out.append(pd.DataFrame({"asking": who, "entry": entry[rows][best], "score": score[best]}))
        return pd.concat(out)

    index = entries.select("entry", "embedding").mapInArrow(
        place, "tree long, branch long, leaf long, entry long, embedding array<double>"
    )
    opened_by = asked.mapInArrow(ask, "tree long, branch long, leaves array<long>, entry long, embedding array<double>")
    return (
        index.groupBy("tree", "branch")
        .cogroup(opened_by.groupBy("tree", "branch"))
        .applyInPandas(compare, "asking long, entry long, score double")
        .distinct()
    )


def nearest(vectors: DataFrame, queries, k: int = 20, opened: int | None = None) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query row.

    ``vectors`` has ``vec_id`` (integer) and ``embedding`` (an array of numbers; the most frequent length counts);
    ``queries`` is a condition on its columns that picks the query rows.  Returns query_id, rank from 1, vec_id and
    score, in double precision; ties go to the smaller vec_id and a row isn't its own neighbour.  Rows take no part if
    vec_id is null or the vector is null, empty, all zero, of another length, or holds a null or non-finite component.
    Fewer rows than ``k``: all that are found.  A repeated vec_id is one row.  ``opened`` sets how many leaves a search
    opens; without it, as many as the vectors need.
    """
    usable = F.col("vec_id").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable).withColumn("asks", F.coalesce(queries, F.lit(False)))
    rows = of_usual_length(rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "asks"))
    if rows is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return ranked_answers(rows, k, lambda entries, asked: _candidates(entries, asked, k, opened))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
