"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words.

The patterns are all windows of ten consecutive words of the benchmark items.  A shift table says, for the last two
words under the search window, how far the window may move without missing a pattern, so most positions of a document
are never looked at.  Where the shift is zero, the patterns that end in these two words are compared word by word.

Many positions move at once: every document is cut into short runs of window positions, and one array step advances
all runs of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.llm.store import table, written
from leadrank.llm.text import ALPHANUMERIC, U64, mix, small_batches, words

WINDOW = 10
#: Bytes of benchmark text searched for at once; a larger benchmark is searched for in blocks.
BLOCK_BYTES = 16_000_000
#: Window positions that one run covers.
RUN = 64


@dataclass
class Patterns:
    """All patterns of one length, with the tables that find them."""

    length: int
    rows: np.ndarray  # (patterns, length) word hashes, by ascending suffix
    suffix: np.ndarray  # hash of each pattern's last block
    item_bounds: np.ndarray  # items of pattern i are items[item_bounds[i]:item_bounds[i + 1]]
    items: np.ndarray
    shift: np.ndarray
    bits: int

    def block(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix(before * U64(3) + last) if self.length > 1 else last


def compile_patterns(texts: pa.Array, item_ids: np.ndarray, window: int = WINDOW) -> list[Patterns]:
    """Search tables for the windows of the given items; an item of fewer words is one pattern of its own length."""
    w = words(texts, ALPHANUMERIC)
    count = np.diff(w.bounds)
    out = []
    for length in np.unique(np.minimum(count[count > 0], window)):
        own = count >= window if length == window else count == length
        starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(w.bounds[:-1][own], w.bounds[1:][own])])
        item = np.repeat(item_ids[own], count[own] - length + 1)
        rows, which = np.unique(w.hashes[starts[:, None] + np.arange(length)], axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), item], 1), axis=0)
        p = Patterns(int(length), rows, rows[:, -1], np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1)), pairs[:, 1], np.zeros(0), 0)
        p.bits = max(12, int(np.ceil(np.log2(len(rows) * length * 8))))
        block = min(2, p.length)
        p.shift = np.full(1 << p.bits, p.length - block + 1, np.uint8)
        for end in range(block, p.length + 1):
            at = p.block(rows[:, end - 2], rows[:, end - 1]) >> U64(64 - p.bits)
            np.minimum.at(p.shift, at.astype(np.int64), p.length - end)
        p.suffix = p.block(rows[:, -2] if length > 1 else rows[:, -1], rows[:, -1])
        order = np.argsort(p.suffix, kind="stable")
        sizes = np.diff(p.item_bounds)[order]
        p.items = np.concatenate([p.items[p.item_bounds[i] : p.item_bounds[i + 1]] for i in order])
        p.item_bounds = np.concatenate([[0], np.cumsum(sizes)])
        p.rows, p.suffix = rows[order], p.suffix[order]
        out.append(p)
    return out


def occurrences(p: Patterns, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where a pattern starts, and the pattern, for documents ``bounds`` over ``hashes``."""
    last = bounds[1:] - p.length + 1  # beyond a document's last window
    runs = np.maximum(0, -(-(last - bounds[:-1]) // RUN))
    doc = np.repeat(np.arange(len(runs)), runs)
    at = bounds[:-1][doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs)) * RUN
    end = np.minimum(at + RUN, last[doc])
    starts, found = [], []
    while len(at):
        tail = at + p.length - 1
        block = p.block(hashes[tail - 1] if p.length > 1 else hashes[tail], hashes[tail])
        shift = p.shift[(block >> U64(64 - p.bits)).astype(np.int64)]
        zero = np.flatnonzero(shift == 0)
        if len(zero):
            low, high = np.searchsorted(p.suffix, block[zero]), np.searchsorted(p.suffix, block[zero], "right")
            n = high - low
            here = np.repeat(at[zero], n)
            pattern = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
            same = np.ones(len(here), bool)
            for k in range(p.length):
                same &= p.rows[pattern, k] == hashes[here + k]
            starts.append(here[same])
            found.append(pattern[same])
        at = at + np.maximum(shift, 1)
        open_ = at < end
        at, end = at[open_], end[open_]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *starts]), np.concatenate([none, *found])


def _scan(patterns: list[Patterns]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            w = words(batch.column("text"), ALPHANUMERIC)
            cover = np.zeros(len(w.hashes) + 1, np.int64)
            for spans, first in zip(batch.column("spans").to_pylist(), w.bounds):
                for s in spans:  # what earlier blocks of the benchmark have found
                    cover[first + s["start"]] += 1
                    cover[first + s["end"]] -= 1
            named = [[] for _ in range(batch.num_rows)]
            for p in patterns:
                start, which = occurrences(p, w.hashes, w.bounds)
                np.add.at(cover, start, 1)
                np.add.at(cover, start + p.length, -1)
                doc = np.searchsorted(w.bounds, start, "right") - 1
                for d, i in np.unique(np.stack([doc, which], 1), axis=0):
                    named[d].append(p.items[p.item_bounds[i] : p.item_bounds[i + 1]])
            hit = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
            # a span also ends where its document does
            edge = np.zeros(len(hit), bool)
            edge[w.bounds + 1] = True
            edge = edge[: len(hit)]
            starts = np.flatnonzero(hit[1:] & (~hit[:-1] | edge[1:]))
            ends = np.flatnonzero(hit[:-1] & (~hit[1:] | edge[1:]))
            own = np.searchsorted(w.bounds, starts, "right") - 1
            at = np.searchsorted(own, np.arange(batch.num_rows + 1))
            items = [
                np.unique(np.concatenate([np.array(old, np.int64), *new])) if new else old
                for old, new in zip(batch.column("items").to_pylist(), named)
            ]
            base = w.bounds[own]
            spans = pa.ListArray.from_arrays(
                pa.array(at, pa.int32()), pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"])
            )
            new = {"n_words": pa.array(np.diff(w.bounds)), "spans": spans, "items": pa.array(items, pa.list_(pa.int64()))}
            yield pa.record_batch([new.get(c, batch.column(i)) for i, c in enumerate(batch.schema.names)], batch.schema.names)

    return scan


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    ``docs`` needs ``text``, ``items`` an integer ``item_id`` and ``text``.  Words are runs of ASCII letters and digits
    and of all characters beyond ASCII; A-Z are lower-cased.  An item of fewer words counts as one window; items
    without words or without an item_id take no part.  Returns every row and column of ``docs`` with ``n_words``,
    ``spans`` (word ranges covered by occurrences; start inclusive, end exclusive) and ``items`` (ids with an
    occurrence, ascending); columns of ``docs`` with these names are replaced.  Null and empty texts have no words.
    Repeated items and rows are treated alike.  No items: nothing is found.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    out = docs.drop("n_words", "spans", "items").select(
        "*",
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"),
        F.expr("cast(array() as array<bigint>)").alias("items"),
    )
    for k in range(blocks):
        if k:  # the tables of one block are gone before those of the next are built
            out = written(out, "passages")
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        patterns = compile_patterns(block.column("text"), block.column("item_id").to_numpy(), window)
        out = out.mapInArrow(_scan(patterns), out.schema)
    return out


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage occurs, with their own columns."""
    kept = [c for c in docs.columns if c not in ("n_words", "spans", "items")]
    return find_passages(docs, items).where(F.size("spans") == 0).select(*kept)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words covered, items found and a digest of their ids."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    ids = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
