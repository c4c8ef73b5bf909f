"""Mix sources to target weights in fixed-length blocks.

The words of each source are laid end to end and cut into blocks of one length.  Every output shard draws how many of
its slots each source fills, from a multinomial distribution over what is left of the sources' targets.  A source's
slots are numbered through all shards and mapped to its blocks by a pseudorandom permutation of the block numbers, a new
one each time its blocks are used up.  Joining slots and blocks by number gives the mix: spans of documents.

Only sums per source reach the driver.  The same input and seed give the same mix, however it is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadrank.llm.store import table, written
from leadrank.llm.text import NOT_SPACE, U64, mix, small_batches, words

BLOCK = 128
OUTPUT_SHARDS = 64
#: A source is repeated at most so many times.
MOST_REPEATS = 3
SEED = 7
#: Documents whose positions one task numbers, about.
CHUNK_ROWS = 20_000


@dataclass
class Source:
    name: str | None
    size: int
    target: float
    blocks: int
    slots: int


def plan_sources(sizes: dict[str | None, int], block: int = BLOCK) -> list[Source]:
    """Targets by source, in code point order and null last, with weights 1, 2, 3 repeating.

    All targets together are as large as all sources; what a source can't take within its repeats is shared out anew.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    size = np.array([sizes[n] for n in names], float)
    weight = np.arange(len(names)) % 3 + 1.0
    target, full = np.zeros(len(names)), np.zeros(len(names), bool)
    while not full.all():
        target[~full] = (size.sum() - target[full].sum()) * weight[~full] / weight[~full].sum()
        over = ~full & (target > MOST_REPEATS * size)
        if not over.any():
            break
        target[over], full = MOST_REPEATS * size[over], full | over
    out = []
    for name, s, t in zip(names, size, target):
        blocks = int(-(-s // block))
        out.append(Source(name, int(s), float(t), blocks, min(MOST_REPEATS * blocks, round(t * blocks / s)) if s else 0))
    return out


def draw_counts(slots: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """Slots of each source (columns) in each output shard (rows), drawn until every source has all of its slots."""
    random, left = np.random.default_rng(seed), slots.astype(np.int64).copy()
    out = np.zeros((shards, len(slots)), np.int64)
    for k in range(shards):
        room = int(left.sum()) // (shards - k)
        while room:
            drawn = np.minimum(random.multinomial(room, left / left.sum()), left)
            out[k], left, room = out[k] + drawn, left - drawn, room - int(drawn.sum())
    return out


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. size - 1, chosen by ``key``, takes each index.

    Four Feistel rounds permute the next power of four; an index that lands beyond ``size`` is moved on until it doesn't.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(U64)
    low = (U64(1) << half) - U64(1)
    out, open_ = index.astype(U64), np.arange(len(index))
    while len(open_):
        x, h, m, k = out[open_], half[open_], low[open_], key[open_]
        left, right = x >> h, x & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + k + U64(turn << 40)) & m)
        out[open_] = (left << h) | right
        open_ = open_[out[open_] >= size[open_].astype(U64)]
    return out.astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words; none for a null text) of every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            size = np.diff(words(batch.column("text"), NOT_SPACE).bounds)
            yield pa.record_batch([batch.column("doc_id"), batch.column("source"), pa.array(size)], ["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(
        count, "doc_id long, source string, size long"
    )


def _laid_out(sizes: DataFrame, plan: list[Source]) -> DataFrame:
    """Add each source's number, size and target, and each document's first word position in its source."""
    spark = sizes.sparkSession
    names = spark.createDataFrame(
        [(s.name, k, s.size, s.target) for k, s in enumerate(plan)], "name string, number int, source_size long, target double"
    )
    chunks = max(1, -(-sizes.count() // CHUNK_ROWS))
    sizes = sizes.join(F.broadcast(names), F.col("source").eqNullSafe(F.col("name"))).drop("name")  # a row for each source
    sizes = sizes.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(chunks)))
    inside = Window.partitionBy("number", "chunk").orderBy(F.xxhash64("doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    totals = sizes.groupBy("number", "chunk").agg(F.sum("size").alias("words"))
    totals = totals.select("number", "chunk", (F.sum("words").over(before) - F.col("words")).alias("offset"))
    return (
        sizes.withColumn("within", F.sum("size").over(inside) - F.col("size"))
        .join(totals, ["number", "chunk"])
        .withColumn("first", F.col("offset") + F.col("within"))
        .drop("chunk", "within", "offset")
    )


def _slots(spark: SparkSession, plan: list[Source], shards: int, seed: int) -> DataFrame:
    """shard, slot, number and block of every slot of the mix."""
    counts = draw_counts(np.array([s.slots for s in plan], np.int64), shards, seed)
    cells = np.cumsum(counts.ravel())
    begun = (np.cumsum(counts, 0) - counts).ravel()  # slots that a source has filled in earlier shards
    blocks = np.array([s.blocks for s in plan], np.int64)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy()
            cell = np.searchsorted(cells, at, "right")
            number, nth = cell % len(plan), begun[cell] + at - (cells - counts.ravel())[cell]
            turn = nth // blocks[number]
            key = mix((number + turn * len(plan) + seed).astype(U64))
            block = permuted(nth % blocks[number], blocks[number], key)
            columns = [cell // len(plan), at, number, block]
            yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], ["shard", "slot", "number", "block"])

    total = int(cells[-1]) if len(cells) else 0
    return spark.range(total).mapInArrow(fill, "shard long, slot long, number long, block long")


def mixed_spans(laid_out: DataFrame, plan: list[Source], block: int = BLOCK, shards: int = OUTPUT_SHARDS, seed: int = SEED) -> DataFrame:
    """The mix: for every slot of every output shard, the documents' word ranges that fill it.

    Columns: shard, slot, number (of the source), first (the document's first position in its source), doc_id, and
    from_word and to_word, the range taken, in words of the document (end exclusive).
    """
    start, end = F.col("first"), F.col("first") + F.col("size")
    pieces = laid_out.where("size > 0").select(
        "number", "first", "size", "doc_id", F.explode(F.sequence(F.floor(start / block), F.floor((end - 1) / block))).alias("block")
    )
    slots = _slots(laid_out.sparkSession, plan, shards, seed)
    return pieces.join(slots, ["number", "block"]).select(
        "shard",
        "slot",
        "number",
        "first",
        "doc_id",
        (F.greatest(start, F.col("block") * block) - start).alias("from_word"),
        (F.least(end, (F.col("block") + 1) * block) - start).alias("to_word"),
    )


def mixture(docs: DataFrame) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` needs doc_id, source and text; other columns are ignored.  Returns one row per row: doc_id, source, size,
    source_size, target (words wanted of its source) and taken (words the mix takes, repeats counted), which is at most
    three times the size.  Documents without words have size and taken 0; a null source is a source of its own.
    Repeated rows count each.  An empty table gives an empty result.
    """
    sizes = written(count_words(docs), "word-counts")
    totals = {r[0]: r[1] for r in sizes.groupBy("source").agg(F.sum("size")).collect()}  # one row for each source
    plan = plan_sources(totals)
    laid_out = written(_laid_out(sizes, plan), "word-positions")
    taken = mixed_spans(laid_out, plan).groupBy("number", "first").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return (
        laid_out.join(taken, ["number", "first"], "left")
        .withColumn("taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as many times as the mix takes it, so that its sources meet their targets.

    A document of which the mix takes 1.3 times its words is there once, and with a probability of 0.3 once more.  The
    draw depends on the document alone, so the same documents give the same copies.
    """
    taken = mixture(docs).groupBy("doc_id", "source").agg((F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).alias("#times"))
    same = F.col("#id").eqNullSafe(F.col("#doc")) & F.col("#from").eqNullSafe(F.col("#source"))
    joined = docs.withColumns({"#id": F.col("doc_id").cast("long"), "#from": F.col("source").cast("string")}).join(
        taken.withColumnsRenamed({"doc_id": "#doc", "source": "#source"}), same
    )
    # rows that share an id, or have none, are told apart by their text
    drawn = F.pmod(F.xxhash64(F.lit(SEED), F.lit("copies"), "#id", "text"), F.lit(1 << 31)) / (1 << 31)
    times = F.floor(F.col("#times") + drawn).cast("int")
    return joined.where(times > 0).withColumn("#copy", F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mixture(table(spark, data_dir, "documents")).drop("source")
