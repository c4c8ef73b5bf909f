"""Ranked lexical search: the documents that share the rarest words with each query item, most often and in the least text.

Documents and the items' terms span a grid whose cells hold impacts, what a term adds to the score of a document.  Tasks
keep it as a K2-treap: a quadtree without empty cells, in which every cell knows the largest impact inside it.  A search
starts with all documents of the grid and goes down one row path for each of its terms at the same time.  The sum of the
largest impacts bounds the score of every document in a range, so the most promising ranges are halved first and those
that can't reach the answers found so far are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadrank.llm.store import table, written
from leadrank.llm.text import ALPHANUMERIC, U64, small_batches, words

BEST = 20
#: Bytes of item texts that are searched for at once; their terms go to every task.
ITEM_BYTES = 16_000_000
#: Documents of one grid, and document ranges that a search halves at once.
GRID = 8192
RANGES = 1024

_BITS = np.array([bin(i).count("1") for i in range(16)])


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero between the lowest 32 bits."""
    x = x.astype(U64)
    for shift, keep in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << U64(shift))) & U64(keep)
    return x


class Treap:
    """A grid of impacts, at least one, as a quadtree; each cell knows its largest impact and which quarters aren't empty.

    The quarters of a cell lie next to each other in ``peak``, so the place of the first is all that a cell stores.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, height: int):
        """Rows and columns, no pair twice, are below 2 ** ``height``."""
        self.height = height
        key = (_spread(rows) << U64(1)) | _spread(columns)
        order = np.argsort(key)
        key, peak = key[order], impacts[order]
        peaks, masks, firsts, below = [peak], [np.zeros(len(peak), np.uint8)], [np.zeros(len(peak), np.int64)], 0
        for _ in range(self.height):
            starts = np.flatnonzero(np.concatenate([[True], (key[1:] >> U64(2)) != (key[:-1] >> U64(2))]))
            masks.append(np.bitwise_or.reduceat(np.left_shift(1, (key & U64(3)).astype(np.uint8)).astype(np.uint8), starts))
            firsts.append(starts + below)
            below += len(peak)
            peak, key = np.maximum.reduceat(peak, starts), key[starts] >> U64(2)
            peaks.append(peak)
        # the last cell is the empty one
        self.peak = np.concatenate([*peaks, [0]])
        self.mask = np.concatenate([*masks, [0]]).astype(np.uint8)
        self.first = np.concatenate([*firsts, [0]])

    def search(self, rows: np.ndarray, times: np.ndarray, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns, and their sums of impacts over ``rows`` counted ``times``, that are among the ``k`` largest and at least ``bar``."""
        empty = len(self.peak) - 1
        column, level, cells = np.zeros(1, np.int64), np.full(1, self.height), np.full((1, len(rows)), empty - 1)
        bound = self.peak[cells] @ times
        found, sums = [np.zeros(0, np.int64)], np.zeros(0, np.int64)
        while len(bound):
            taken = np.argpartition(-bound, RANGES)[:RANGES] if len(bound) > RANGES else np.arange(len(bound))
            later = np.ones(len(bound), bool)
            later[taken] = False
            parts = [(column[later], level[later], cells[later], bound[later])]
            single, taken = taken[level[taken] == 0], taken[level[taken] > 0]
            if len(single):
                found.append(column[single])
                sums = np.concatenate([sums, bound[single]])
                bar = max(bar, int(np.partition(sums, -k)[-k])) if len(sums) >= k else bar
            down = level[taken] - 1
            row_bit = (rows >> down[:, None]) & 1
            mask, first = self.mask[cells[taken]].astype(np.int64), self.first[cells[taken]]
            for half in (0, 1):
                quarter = 2 * row_bit + half
                child = np.where((mask >> quarter) & 1, first + _BITS[mask & ((1 << quarter) - 1)], empty)
                parts.append((2 * column[taken] + half, down, child, self.peak[child] @ times))
            column, level, cells, bound = (np.concatenate(x)[np.concatenate([p[3] for p in parts]) >= bar] for x in zip(*parts))
        column = np.concatenate(found)
        return column[sums >= bar], sums[sums >= bar]


def _postings(terms: np.ndarray):
    """For every document its number of terms, and which of ``terms``, sorted hashes, it holds how often."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = words(batch.column("text"), ALPHANUMERIC)
            place = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
            known = terms[place] == found.hashes
            document = np.repeat(np.arange(batch.num_rows), np.diff(found.bounds))[known]
            pair, times = np.unique(document * len(terms) + place[known], return_counts=True)
            offsets = pa.array(np.searchsorted(pair, np.arange(batch.num_rows + 1) * len(terms)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pair % len(terms), times)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(found.bounds)), *lists], ["doc_id", "n", "terms", "times"])

    return rows


def _holders(count: int):
    """How many documents of a task hold each term."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(count, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=count)
        term = np.flatnonzero(held)
        yield pa.record_batch([pa.array(term), pa.array(held[term])], ["term", "df"])

    return rows


def _best(scores: np.ndarray, documents: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((documents, -scores))[:k]
    return scores[order], documents[order]


def _search(items: list[tuple[np.ndarray, np.ndarray]], df: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The ``k`` best documents of a task for every item, given by its terms and how often it has them."""
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    # terms that are about as rare get neighbouring rows, which keeps the bounds of their common cells close
    row = np.argsort(np.argsort(df, kind="stable"))

    def grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= GRID:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
        if size:
            yield pa.Table.from_batches(held).combine_chunks()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for grid in grids(batches):
            terms, times = (grid.column(c).combine_chunks() for c in ("terms", "times"))
            if not len(terms.flatten()):
                continue
            column = np.repeat(np.arange(grid.num_rows), terms.value_lengths().to_numpy())
            term, tf = terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64)
            length = 75 + 25 * grid.column("n").to_numpy() * n_docs // n_terms
            impacts = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[column]))
            treap = Treap(row[term], column, impacts, (max(len(weights), grid.num_rows) - 1).bit_length())
            documents = grid.column("doc_id").to_numpy()
            for i, (asked, often) in enumerate(items):
                known, ids = best[i]
                at, score = treap.search(row[asked], often, k, int(known[-1]) if len(known) == k else 1)
                best[i] = _best(np.concatenate([known, score]), np.concatenate([ids, documents[at]]), k)
        item = np.repeat(np.arange(len(items)), [len(scores) for scores, _ in best])
        score, document = map(np.concatenate, zip(*best))
        yield pa.record_batch([pa.array(item), pa.array(document), pa.array(score)], ["item", "doc_id", "score"])

    return rows


def _search_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame | None:
    """The best documents of one block of items; None if no item has a term."""
    spark = docs.sparkSession
    found = words(items.column("text"), ALPHANUMERIC)
    terms = np.unique(found.hashes)
    if not len(terms):
        return None
    postings = written(docs.mapInArrow(_postings(terms), "doc_id long, n long, terms array<int>, times array<int>"), "postings")
    n_docs, n_terms = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = postings.select("terms").mapInArrow(_holders(len(terms)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(terms), np.int64)
    df[held.column("term").to_numpy()] = held.column("df").to_numpy()
    asked = [np.unique(np.searchsorted(terms, found.hashes[a:b]), return_counts=True) for a, b in zip(found.bounds, found.bounds[1:])]
    ranked = postings.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    best = ranked.mapInArrow(_search(asked, df, n_docs, n_terms, k), "item long, doc_id long, score long")
    ids = spark.createDataFrame(pa.table({"item_id": items.column("item_id"), "item": pa.array(np.arange(items.num_rows))}))
    return written(best.join(ids, "item").select("item_id", "doc_id", "score"), "found-documents", narrow=True)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item.

    ``docs`` has doc_id (integer) and text, ``items`` has item_id and text.  Terms are runs of letters, digits and characters
    beyond ASCII, with A-Z lower-cased.  A term that df of N documents hold weighs floor(1000 ln((2N + 2) / (2df + 1))), and
    adds that times (10^9 tf) div (1000 tf + 12 m) where it occurs tf times; m is 75 + (25 n N) div L for a document of n
    terms, L being those of all.  A term that an item repeats adds as often.  Returns item_id, rank from 1, doc_id and score;
    equal scores by doc_id.  Null and empty texts have no terms and don't count in N; a document without doc_id counts but is
    no answer.  A repeated document is an answer of its own, a repeated item is one item, and the texts of an item_id make one
    item.  An item_id of null is left out.
    """
    items = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text").distinct()
    items = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // ITEM_BYTES)
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    found = [_search_block(docs, items.where(block == b).toArrow(), k) for b in range(blocks)]
    best = docs.sparkSession.createDataFrame([], items.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).schema)
    for part in found:
        best = best if part is None else best.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that come closest to each benchmark item."""
    return ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
