"""Shards of nearly equal size, cut by histogram sort.

Sorting a corpus by a key needs boundaries that divide it evenly.  Histogram sort finds them without moving a row: it
counts the exact bytes below a set of candidate keys, keeps for each boundary the interval that must hold it, and tries
new candidates inside until every boundary is close enough.  Only then are the rows exchanged, once.

The key starts with a hash of the text and ends with a hash of the doc_id, so equal texts stay together unless a group
of copies is too large for the balance; then the boundary falls inside the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadrank.llm.store import table, written
from leadrank.session import shuffle_partitions

SHARDS = 8
#: A boundary may miss its place by this share of a shard.
TOLERANCE = 0.002
#: Candidate keys per boundary and pass.
PROBES = 64
_COPIES = (1 << 24) - 1  # the part of the key that tells equal texts apart


def sort_key():
    """64-bit key of a document: text first, doc_id second."""
    return F.xxhash64("text").bitwiseAND(F.lit(~_COPIES)).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(_COPIES)))


def text_size():
    """UTF-8 bytes of the text plus one, so that empty documents count too."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def bytes_below(keys: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact sum of ``size`` over the rows whose ``key`` is below each probe (ascending)."""

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            np.add.at(total, np.searchsorted(probes, batch.column("key").to_numpy(), "right"), batch.column("size").to_numpy())
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bin", "size"])

    bins = np.zeros(len(probes) + 1, np.int64)
    for row in keys.select("key", "size").mapInArrow(histogram, "bin long, size long").groupBy("bin").agg(F.sum("size")).collect():
        bins[row[0]] = row[1]  # one row for each probe at most
    return np.cumsum(bins)[:-1]


def splitters(keys: DataFrame, total: int, ranges: int, tolerance: float) -> np.ndarray:
    """Keys that cut the rows into ``ranges`` ranges of nearly equal ``size``, each within ``tolerance`` of its place."""
    goal = [total * (i + 1) / ranges for i in range(ranges - 1)]
    low, high = [-(1 << 63)] * len(goal), [(1 << 63) - 1] * len(goal)
    best = [(total, h) for h in high]
    open_ = list(range(len(goal)))
    while open_:
        tried = {}
        for i in open_:
            width = high[i] - low[i]
            points = {low[i] + width * k // (PROBES + 1) for k in range(1, PROBES + 1)} | {high[i]}
            if width > 2 * _COPIES:
                points = {p & ~_COPIES for p in points}
            tried[i] = sorted(p for p in points if low[i] < p <= high[i])
        probes = np.array(sorted({p for ps in tried.values() for p in ps}), np.int64)
        below = dict(zip(probes.tolist(), bytes_below(keys, probes).tolist()))
        for i in open_:
            for p in tried[i]:
                best[i] = min(best[i], (abs(below[p] - goal[i]), p))
                if below[p] <= goal[i]:
                    low[i] = max(low[i], p)
                else:
                    high[i] = min(high[i], p)
        open_ = [i for i in open_ if best[i][0] > tolerance and high[i] - low[i] > 1]
    return np.array([p for _, p in best], np.int64)


def into_shards(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Every row and column of ``docs`` with ``shard``, from 0, and ``slot``, its gapless position in the shard from 0.

    ``docs`` needs doc_id and text.  A document's size is its text's UTF-8 bytes plus one; a null text has no bytes.
    Shards differ in size by twice the tolerance and one document at most.  Columns named shard or slot are replaced.
    Rows equal in doc_id and text lie next to each other in an arbitrary order.  An empty table stays empty.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    keys = written(docs.select(sort_key().alias("key"), text_size().alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    # each shard is several ranges, so that numbering its rows takes several tasks
    per_shard = max(1, shuffle_partitions(spark) // shards)
    cuts = splitters(keys, total, shards * per_shard, tolerance * total / shards) if total else np.zeros(0, np.int64)
    cuts = np.maximum.accumulate(cuts) if len(cuts) else cuts

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(), "right").astype(np.int32))

    rows = np.zeros(shards * per_shard, np.int64)
    for row in keys.groupBy(range_of("key").alias("range")).count().collect():
        rows[row[0]] = row[1]  # one row for each range
    rows = rows.reshape(shards, per_shard)
    first = (np.cumsum(rows, 1) - rows).ravel()
    offsets = spark.createDataFrame([(i, i // per_shard, int(n)) for i, n in enumerate(first)], "`#range` int, shard int, `#first` long")
    by_key = Window.partitionBy("#range").orderBy("#key", "doc_id")
    return (
        docs.withColumn("#key", sort_key())
        .withColumn("#range", range_of("#key"))
        .withColumn("#row", F.row_number().over(by_key))
        .join(F.broadcast(offsets), "#range")
        .select(*docs.columns, "shard", (F.col("#first") + F.col("#row") - 1).alias("slot"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document under the law of nearly equal bytes."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", text_size().alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32")
    )
    return into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
