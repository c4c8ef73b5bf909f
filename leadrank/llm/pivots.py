"""Exact top-k search by integer inner product through a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it, and the index is sorted by that key: around each
pivot lie rings, or annuli, of vectors.  A vector's distance from a query differs from the pivot's by no more than the
width between them, so a whole annulus can be passed over when even its nearest edge is farther than the answers that are
already known.  A search looks at the most promising part of the index first and then only at the annuli that this bound
leaves.  Nothing is approximate: where vectors have no clusters, the bound leaves most annuli and the search reads them.

Vectors get one more coordinate that makes all lengths equal, and queries are stretched to that length.  The largest inner
product is then the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.llm.store import table, written
from leadrank.llm.vectors import finite, matrix, of_usual_length, ranked_answers

#: Components are multiplied by this and rounded down.
SCALE = 256
PIVOTS = 64
#: Vectors that the pivots are fitted on, at most; every vector is indexed.
SAMPLE = 20_000
#: Vectors of the index, and queries, that one task compares at most, and vectors of an annulus.
BLOCK = 65_536
ANNULUS = 512


@dataclass
class Space:
    """The lengthened vectors: ``radius`` is their common length, ``pivots`` lie among them."""

    radius: float
    pivots: np.ndarray

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.radius**2 - (vectors**2).sum(1, keepdims=True), 0.0)
        return np.hstack([vectors, np.sqrt(rest)])

    def stretch(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Queries of length ``radius`` (a zero vector stays), and the factor from inner products to those of stretched ones."""
        length = np.sqrt((queries**2).sum(1))
        factor = np.divide(self.radius, length, out=np.zeros(len(queries)), where=length > 0)
        return np.hstack([queries * factor[:, None], np.zeros((len(queries), 1))]), factor

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        """Distance of every vector from every pivot."""
        return np.stack([np.sqrt(((lifted - p) ** 2).sum(1)) for p in self.pivots], 1)

    def reach(self, queries: np.ndarray, bar: np.ndarray) -> np.ndarray:
        """How far from each query a vector whose inner product is at least ``bar`` can lie, rounding included."""
        stretched, factor = self.stretch(queries)
        inner = np.where(np.isfinite(bar), bar, 0.0) * factor
        square = (stretched**2).sum(1) + self.radius**2 - 2 * inner
        return np.where(np.isfinite(bar), np.sqrt(np.maximum(square, 0.0)) + 1e-6 * self.radius, np.inf)


def fit_pivots(lifted: np.ndarray, count: int, seed: int = 5) -> np.ndarray:
    """Centres of the sample: random rows, moved five times to the mean of the rows nearest to them."""
    random = np.random.default_rng(seed)
    centres = lifted[random.choice(len(lifted), min(count, len(lifted)), replace=False)]
    for _ in range(5):
        near = np.argmin((centres**2).sum(1) - 2 * lifted @ centres.T, 1)
        for c in np.unique(near):
            centres[c] = lifted[near == c].mean(0)
    return centres


def edge_distance(from_pivot: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Least distance of a query from an annulus, by the triangle inequality; queries x annuli."""
    return np.maximum(np.maximum(low - from_pivot, from_pivot - high), 0.0)


def expand_annuli(space: Space, members: pd.DataFrame, asking: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` + 1 best members for each query: annuli are opened nearest first until the bound rules out the rest.

    ``members`` has pivot, distance, entry and embedding; ``asking`` has entry, embedding and bar, a score that answers
    must reach (NaN if none is known).
    """
    names = ["asking", "entry", "score"]
    if not len(members) or not len(asking):
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in names})
    members = members.sort_values(["pivot", "distance", "entry"])
    vectors, queries = np.stack(members["embedding"]).astype(np.int64), np.stack(asking["embedding"]).astype(np.int64)
    pivot, distance = members["pivot"].to_numpy(), members["distance"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], pivot[1:] != pivot[:-1]]))
    starts = np.concatenate([np.arange(a, b, ANNULUS) for a, b in zip(starts, np.append(starts[1:], len(pivot)))])
    ends = np.append(starts[1:], len(pivot))
    wide, asked = vectors.astype(np.float64), queries.astype(np.float64)
    from_pivot = space.distances(space.stretch(asked)[0])
    edge = edge_distance(from_pivot[:, pivot[starts]], distance[starts], distance[ends - 1])
    bar = np.where(np.isnan(asking["bar"].to_numpy(np.float64)), -np.inf, asking["bar"].to_numpy(np.float64))
    # sums of integers up to 2^53 are exact in doubles; larger ones leave a margin here and are summed as integers below
    exact = space.radius**2 < 2**53
    slack = 0.0 if exact else 1e-12 * space.radius**2
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for annulus in np.argsort(edge.mean(0), kind="stable"):
        near = np.flatnonzero(edge[:, annulus] <= space.reach(asked, bar))
        if not len(near):
            continue
        low, high = starts[annulus], ends[annulus]
        scores = asked[near] @ wide[low:high].T
        if high - low > k:
            bar[near] = np.maximum(bar[near], np.partition(scores, -(k + 1), axis=1)[:, -(k + 1)] - slack)
        rows, columns = np.nonzero(scores >= bar[near, None])
        found.append((near[rows], columns + low))
    who, what = map(np.concatenate, zip(*found))
    if exact:
        score = (vectors[what] * queries[who]).sum(1)
    else:
        score = np.array([min(max(sum(map(int.__mul__, a, b)), -(2**63)), 2**63 - 1) for a, b in zip(vectors[what].tolist(), queries[who].tolist())], np.int64)
    entry = members["entry"].to_numpy()[what]
    order = np.lexsort((entry, -score.astype(object) if not exact else -score, who))
    who, entry, score = who[order], entry[order], score[order]
    nth = np.arange(len(who)) - np.searchsorted(who, who)
    keep = nth <= k
    return pd.DataFrame(dict(zip(names, (asking["entry"].to_numpy()[who[keep]], entry[keep], score[keep]))))


def _candidates(entries: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """asking, entry and score of the best entries for every vector of ``asked``, from each part of the index opened."""
    spark = entries.sparkSession
    square = F.aggregate(F.transform("embedding", lambda x: x.cast("double")), F.lit(0.0), lambda s, x: s + x * x)
    n, longest = entries.agg(F.count("*"), F.max(square)).first()
    space = Space(np.sqrt(longest) * (1 + 1e-9) + 1e-9, np.zeros((0, 1)))
    sample = matrix(entries.orderBy(F.xxhash64("entry"), "entry").limit(SAMPLE).select("embedding").toArrow().column(0))
    space.pivots = fit_pivots(space.lift(sample), PIVOTS)
    blocks = max(-(-n // BLOCK), min(-(-n // ANNULUS), 4 * spark.sparkContext.defaultParallelism))
    parts = max(1, -(-asked.count() // BLOCK))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = space.distances(space.lift(matrix(batch.column("embedding"))))
            nearest = np.argmin(distances, 1)
            columns = [pa.array(nearest), pa.array(distances[np.arange(len(nearest)), nearest]), batch.column("entry"), batch.column("embedding")]
            yield pa.record_batch(columns, ["pivot", "distance", "entry", "embedding"])

    keyed = entries.select("entry", "embedding").mapInArrow(key, "pivot long, distance double, entry long, embedding array<long>")
    index = written(keyed.repartitionByRange(blocks, "pivot", "distance", "entry").withColumn("block", F.spark_partition_id()), "pivot-index")
    # one row for each block, and one more for each pivot at most
    rings = index.groupBy("block", "pivot").agg(F.min("distance").alias("low"), F.max("distance").alias("high")).toArrow().sort_by("block")
    block, pivot, low, high = (rings.column(c).to_numpy() for c in rings.column_names)
    first_of = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))

    def visit(home: bool):
        """Where queries go: first to the block whose nearest annulus is closest, then to all others within reach."""

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                queries = matrix(batch.column("embedding"))
                from_pivot = space.distances(space.stretch(queries)[0])[:, pivot]
                edge = edge_distance(from_pivot, low, high)
                first = block[np.argmin(edge + 1e-3 * from_pivot, 1)]
                if home:
                    who, where = np.arange(len(queries)), first
                else:
                    bar = batch.column("bar").to_numpy(zero_copy_only=False).astype(np.float64)
                    within = np.minimum.reduceat(edge, first_of, axis=1) <= space.reach(queries, np.where(np.isnan(bar), -np.inf, bar))[:, None]
                    who, where = np.nonzero(within & (block[first_of] != first[:, None]))
                    where = block[first_of][where]
                taken = batch.take(pa.array(who))
                yield pa.record_batch([pa.array(where, pa.int32()), *taken.columns], ["block", *taken.schema.names])

        return rows

    def compare(asking: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("entry"), F.lit(parts)).cast("int").alias("part")
        members = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        return (
            members.groupBy("block", "part")
            .cogroup(asking.select("*", part).groupBy("block", "part"))
            .applyInPandas(lambda m, a: expand_annuli(space, m, a, k), "asking long, entry long, score long")
        )

    kind = "block int, entry long, embedding array<long>, bar double"
    no_bar = asked.select("entry", "embedding", F.lit(None).cast("double").alias("bar"))
    near = written(compare(no_bar.mapInArrow(visit(True), kind)), "near-annuli")
    bars = near.groupBy(F.col("asking").alias("entry")).agg(F.when(F.count("*") > k, F.min("score")).cast("double").alias("bar"))
    far = compare(asked.join(bars, "entry", "left").select("entry", "embedding", "bar").mapInArrow(visit(False), kind))
    return near.unionByName(far)


def largest_products(vectors: DataFrame, queries, k: int = 5, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each query row; no answer is missed.

    ``vectors`` has ``vec_id`` (integer) and ``embedding`` (an array of numbers; the most frequent length counts), and each
    component x becomes floor(``scale`` * x), with x as double.  ``queries`` is a condition on the columns that picks the
    query rows.  Returns query_id, rank from 1, vec_id and score (long); ties go to the smaller vec_id and a row isn't its
    own answer.  Rows take no part if vec_id is null or the vector is null, empty, of another length, or holds a null or
    non-finite component; a vector of zeros does.  Fewer rows than ``k``: all.  A repeated row is one row.  A product beyond
    64 bits is given as the largest or smallest long.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & finite("embedding")).withColumn("asks", F.coalesce(queries, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * float(scale)).cast("long"))
    rows = of_usual_length(rows.select(F.col("vec_id").cast("long"), whole.alias("embedding"), "asks"))
    if rows is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return ranked_answers(rows, k, lambda entries, asked: _candidates(entries, asked, k))


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth embedding."""
    return largest_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
