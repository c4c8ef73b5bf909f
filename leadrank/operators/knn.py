"""Exact k-nearest-neighbour scoring without comparing every query with every reference.

Euclidean distance over a few numeric columns, equal votes, and at equal
distance the smaller reference id is nearer.

1. Halving a bounded sample of the references again and again, each time across
   its widest column, cuts space into cells of about ``CELL_ROWS`` references.
2. Reference rows at one exact location can contribute at most k neighbours
   (ties go to the smaller id), so each location keeps only its k smallest ids.
   Rows of one location share their cell, so this happens where a cell's rows meet.
3. Every query is compared with the references of its own cell.  The k-th
   distance found there is a radius that the true k-th neighbour cannot exceed.
4. Queries whose radius reaches into other cells visit those too, and the k
   nearest of all visits count.  Every reference within the radius lies in a
   visited cell, so the result is exact.

References and visiting queries of a cell meet in one task.  There the
references are halved further, into leaves, and a query reads only the leaves
whose bounding box its radius touches.  Cells with very many queries are
copied to several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadrank.session import shuffle_partitions
from leadrank.sources.state import stored

#: References of a cell, about; at most ``2**MAX_LEVELS`` cells are cut.
CELL_ROWS = 32_768
MAX_LEVELS = 13
#: References per cell in the sample that places the cuts.
SAMPLE_PER_CELL = 40
#: Queries that one task compares with a cell, about.
QUERY_ROWS = 100_000
LEAF_ROWS = 48
#: Leaves nearest to a query that give its first radius.
FIRST_LEAVES = 3
#: The approximate search enters other cells only within this share of the radius.
APPROX_SHARE = 0.5
#: Keeps rounding from hiding a reference that lies exactly at the radius.
SLACK = 1 + 1e-9


@dataclass
class _Cells:
    """A complete binary tree of cuts: node i sends values of ``column[i]`` above ``cut[i]`` to 2i + 2, others to 2i + 1."""

    column: np.ndarray
    cut: np.ndarray
    levels: int

    def touched(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of ``x`` and the cells that lie within their radius, ordered by row."""
        row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
        for _ in range(self.levels):
            beyond = x[row, self.column[node]] - self.cut[node]
            low, high = beyond <= radius[row], beyond > -radius[row]
            row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low] + 1, 2 * node[high] + 2])
        order = np.argsort(row, kind="stable")
        return row[order], node[order] - (2**self.levels - 1)


def _cut_cells(sample: np.ndarray, levels: int) -> _Cells:
    column, cut, nodes = [], [], [sample]
    for _ in range(levels):
        halves = []
        for rows in nodes:
            c, at = 0, math.inf  # a node that cannot be cut sends everything to its first half
            if len(rows):
                low, high = np.quantile(rows, [0.1, 0.9], axis=0)
                spread = high - low if (high > low).any() else np.ptp(rows, axis=0)
                if spread.max() > 0:
                    c = int(spread.argmax())
                    at = np.quantile(rows[:, c], 0.5, method="lower")
                    if at == rows[:, c].max():
                        at = rows[rows[:, c] < at, c].max()
            column.append(c)
            cut.append(at)
            halves += [rows[rows[:, c] <= at], rows[rows[:, c] > at]]
        nodes = halves
    return _Cells(np.array(column, np.int64), np.array(cut, float), levels)


def _leaves(x: np.ndarray) -> np.ndarray:
    """Numbers of the rows of ``x`` in leaves of equal size that lie close together; the number ``len(x)`` fills up."""
    levels = max(0, math.ceil(math.log2(len(x) / LEAF_ROWS)))
    size = math.ceil(len(x) / 2**levels)
    rows = np.full(size * 2**levels, len(x))
    rows[: len(x)] = np.arange(len(x))
    x = np.vstack([x, x[-1:]])
    for level in range(levels):
        rows = rows.reshape(2**level, -1)
        widest = x[rows].std(axis=1).argmax(1)
        rows = np.take_along_axis(rows, x[rows, widest[:, None]].argsort(axis=1), axis=1)
    return rows.reshape(2**levels, size)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances between columns of coordinates, added up in the order of the columns."""
    total = 0.0
    for a, b in zip(x, y):
        gap = a - b
        total = total + gap * gap
    return np.sqrt(total)


def _nearest(ref: np.ndarray, ids: np.ndarray, queries: np.ndarray, radius: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, reference number and distance of the k nearest references within ``radius``, nearest first."""
    leaves = _leaves(ref)
    points = np.vstack([ref, np.full(ref.shape[1], np.inf)])[leaves].transpose(2, 0, 1)  # columns x leaves x rows
    low, high = points.min(2), np.where(np.isfinite(points), points, -np.inf).max(2)
    first = min(FIRST_LEAVES, len(leaves))
    found = []
    for start in range(0, len(queries), 1024):
        x, r = queries[start : start + 1024].T, radius[start : start + 1024]
        box = 0.0
        for c in range(len(x)):
            gap = np.maximum(low[c] - x[c][:, None], x[c][:, None] - high[c])
            np.maximum(gap, 0.0, out=gap)
            gap *= gap
            box = box + gap
        if first * leaves.shape[1] >= k:
            near = np.argpartition(box, first - 1, axis=1)[:, :first]
            r = np.minimum(r, np.partition(_distances(x[:, :, None, None], points[:, near]).reshape(len(r), -1), k - 1, axis=1)[:, k - 1])
        query, leaf = np.nonzero(box <= (r * r * SLACK)[:, None])
        for part in range(0, len(query), 16384):
            q, l = query[part : part + 16384], leaf[part : part + 16384]
            distance = _distances(x[:, q, None], points[:, l])
            pair, place = np.nonzero((distance <= r[q][:, None]) & (leaves[l] < len(ref)))
            found.append((q[pair] + start, leaves[l[pair], place], distance[pair, place]))
    query, row, distance = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    order = np.lexsort((ids[row], distance, query))
    query, row, distance = query[order], row[order], distance[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], row[keep], distance[keep]


def _visit(ref: DataFrame, visits: DataFrame, feats: Sequence[str], k: int, cells: _Cells, share: float | None) -> DataFrame:
    """Compare queries with the references of a cell: the k nearest of each, their largest distance and the other cells to visit.

    ``visits`` has qid, the features, radius and cell; a query finds nothing beyond its radius.  A query that needs no other
    cell gets its ``score`` instead of its neighbours.  Without a ``share`` of the radius, none looks for other cells or is scored.
    """
    counts = visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("int").alias("copies"))
    counts = F.broadcast(stored(counts, "visited-cells"))
    n = max(shuffle_partitions(ref.sparkSession), 2**cells.levels)
    left = ref.join(counts, "cell").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
    # at most k references per exact location
    location = Window.partitionBy("cell", "copy", *feats).orderBy("rid")
    left = left.repartition(n, "cell", "copy").withColumn("__n", F.row_number().over(location)).where(F.col("__n") <= k).drop("__n")
    right = visits.join(counts, "cell").withColumn("copy", F.pmod(F.xxhash64("qid"), "copies").cast("int")).drop("copies").repartition(n, "cell", "copy")

    def compare(references: pa.Table, queries: pa.Table) -> pa.Table:
        x, y = (np.stack([t[c].to_numpy() for c in feats], axis=1) for t in (queries, references))
        ids, radius, home = references["rid"].to_numpy(), queries["radius"].to_numpy(), queries["cell"].to_numpy()
        query, row, distance = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if len(x) and len(y):
            query, row, distance = _nearest(y, ids, x, radius, k)
        ends = np.searchsorted(query, np.arange(len(x) + 1))
        full = np.diff(ends) == k
        radius = radius.copy()
        radius[full] = distance[ends[1:][full] - 1]
        at, other, y_near, score = np.zeros(0, np.int64), np.zeros(0, np.int64), references["y"].to_numpy()[row], np.full(len(x), np.nan)
        if share is not None:
            at, other = cells.touched(x, radius * share * SLACK)
            at, other = at[other != home[at]], other[other != home[at]]
            done = np.bincount(at, minlength=len(x)) == 0
            total, count = np.bincount(query, y_near, len(x)), np.diff(ends)
            np.divide(total, count, out=score, where=done & (count > 0))
            query, row, distance, y_near = (a[~done[query]] for a in (query, row, distance, y_near))
            ends = np.searchsorted(query, np.arange(len(x) + 1))
        near = pa.StructArray.from_arrays([pa.array(distance), pa.array(ids[row]), pa.array(y_near)], ["distance", "rid", "y"])
        lists = [
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), near),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(at, np.arange(len(x) + 1)).astype(np.int32)), pa.array(other)),
        ]
        found = [queries["qid"], *[queries[c] for c in feats], pa.array(radius), *lists, pa.array(score, from_pandas=True)]
        return pa.table(found, ["qid", *feats, "radius", "near", "others", "score"])

    schema = f"qid {dict(visits.dtypes)['qid']}, {', '.join(f'`{c}` double' for c in feats)}, radius double, "
    schema += f"near array<struct<distance: double, rid: {dict(ref.dtypes)['rid']}, y: double>>, others array<long>, score double"
    return left.groupBy("cell", "copy").cogroup(right.groupBy("cell", "copy")).applyInArrow(compare, schema)


def knn_score(
    reference: DataFrame,
    queries: DataFrame,
    features: Sequence[str],
    k: int = 7,
    label: str = "response",
    key: str = "id",
    levels: int | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Score each query row by the mean ``label`` of its ``k`` nearest reference rows.

    Rows with a null feature must be removed (or imputed) by the caller.  The
    references are read several times, so they should come from a written table.  Space
    is halved ``levels`` times; by default, until cells are small enough.  With
    ``approximate`` a query visits only the other cells within ``APPROX_SHARE``
    of its radius, so any neighbour that it misses is at least that far away.
    """
    feats = list(features)
    ref = reference.select(F.col(key).alias("rid"), *[F.col(f).cast("double").alias(f) for f in feats], F.col(label).cast("double").alias("y"))
    n_ref = ref.count()
    if levels is None:
        levels = min(MAX_LEVELS, max(0, math.ceil(math.log2(max(n_ref, 1) / CELL_ROWS))))
    step = max(1, n_ref // (SAMPLE_PER_CELL * 2**levels))
    sample = ref.where(F.pmod(F.xxhash64("rid"), F.lit(step)) == 0).select(*feats).toPandas() if levels else None
    cells = _cut_cells(np.zeros((0, len(feats))) if sample is None else sample.to_numpy(float), levels)

    @F.pandas_udf("long")
    def cell(*values: pd.Series) -> pd.Series:
        x = np.stack([v.to_numpy(float) for v in values], axis=1)
        return pd.Series(cells.touched(x, np.zeros(len(x)))[1])

    ref = ref.withColumn("cell", cell(*feats))
    own = queries.select(F.col(key).alias("qid"), *[F.col(f).cast("double").alias(f) for f in feats], F.lit(math.inf).alias("radius"))
    own = stored(own.withColumn("cell", cell(*feats)), "queries")
    share = APPROX_SHARE if approximate else 1.0
    first = stored(_visit(ref, own, feats, k, cells, share), "own-cells")
    further = first.where(F.size("others") > 0)
    visits = stored(further.select("qid", *feats, "radius", F.explode("others").alias("cell")), "visits")
    more = _visit(ref, visits, feats, k, cells, None)
    several = further.select("qid", "near").unionByName(more.select("qid", "near")).groupBy("qid").agg(F.flatten(F.collect_list("near")).alias("near"))
    best = several.select("qid", F.slice(F.array_sort("near"), 1, k).alias("near")).where(F.size("near") > 0)
    total = F.aggregate("near", F.lit(0.0), lambda s, r: s + r["y"])
    scored = first.where(F.col("score").isNotNull()).select("qid", "score").unionByName(best.select("qid", (total / F.size("near")).alias("score")))
    return scored.withColumnRenamed("qid", key)
