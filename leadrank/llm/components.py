"""Connected components of an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.llm.store import written

#: Edges that a task links up at once.
EDGES = 1_000_000


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the given edges that aren't the smallest of their component, and that smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[one], label[two])
        new = label.copy()
        for at in (label[one], label[two], one, two):
            np.minimum.at(new, at, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link all neighbours of each node to one root; rows (node, other) come sorted.

    Of a node with more edges than a task holds, the smallest neighbour is kept in view while the others pass.
    """
    held: list[np.ndarray] = []
    size = 0

    def link() -> pa.RecordBatch:
        rows = np.concatenate(held)
        nodes, roots = local_roots(rows[:, 0], rows[:, 1])
        held[:] = [rows[np.searchsorted(rows[:, 0], rows[-1, 0])][None]]
        return pa.record_batch([pa.array(nodes), pa.array(roots)], ["a", "b"])

    for batch in batches:
        if batch.num_rows:
            held.append(np.stack([c.to_numpy() for c in batch.columns], 1))
            size += batch.num_rows
        if size >= EDGES:
            yield link()
            size = 0
    if size:
        yield link()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` has two integer columns, ``a`` and ``b``; direction, repeats and loops do not matter and rows with a null
    are left out.  Returns ``node`` and ``root``, the smallest node of its component.  An empty table gives an empty
    result.  Every round brings each node's edges together and links its neighbours to the smallest of them, which about
    halves the longest path; it ends when all components are stars.  A row count and a checksum reach the driver.
    """
    tasks = 2 * edges.sparkSession.sparkContext.defaultParallelism
    edges, seen = edges.where("a <> b").select("a", "b"), None
    while True:
        ends = F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))
        around = edges.select(F.explode(ends).alias("e")).select("e.x", "e.y").repartition("x").coalesce(tasks)
        edges = written(around.sortWithinPartitions("x", "y").mapInArrow(_contract, "a long, b long"), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), "b"))).alias("e")).select(
        F.col("e.a").alias("node"), F.col("e.b").alias("root")
    ).distinct()
