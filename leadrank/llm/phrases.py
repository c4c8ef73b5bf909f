"""Phrase collocations of a corpus, mined from a weighted de Bruijn graph of its words.

The nodes of the graph are sequences of three words, and an edge joins two of them that overlap: it is a sequence of four
words, weighted by how often it occurs.  Only edges are counted in the texts.  Each shorter phrase then follows from the
flow through its node: it occurs as often as the edges that leave it, plus the times that a piece of text ends with it.

Most word sequences of a corpus occur once and can't be part of a frequent phrase.  So pairs of neighbouring words are
counted first, by hash, and the texts are cut at every pair that is too rare.  That changes no frequent phrase: a filter of
fixed size remembers the frequent pairs, may take a few rare ones for frequent, and never the other way round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadrank.llm.store import table, written
from leadrank.llm.text import U64, mix, small_batches, text_bytes, words

#: Words of an edge of the graph, the longest phrases.
LONGEST = 4
#: Occurrences of a phrase, at least.
LEAST = 30
#: A phrase goes if a longer one around it occurs in so many hundredths of its places.
INSIDE = 80
BEST = 2000
NO_LANG = "und"
#: Words that a task counts before it passes the counts on; with their texts they take about 100 bytes each.
CHUNK = 1_000_000
#: Bits of the filter of frequent pairs that every task gets: 4 MB, whatever the number of pairs.
FILTER_BITS = 1 << 25

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False


class _Chunk:
    """Words of some texts, one after another: hash, text, and whether the next word belongs to the same piece."""

    def __init__(self, texts: pa.Array, langs: np.ndarray):
        found = words(texts, _WORD)
        count = len(found.start)
        breaks = np.cumsum(_BREAK[found.data], dtype=np.int64)
        self.hashes = found.hashes
        self.lang = np.repeat(langs, np.diff(found.bounds))
        self.same = np.zeros(count, bool)
        self.same[:-1] = breaks[found.start[1:]] == breaks[found.end[:-1] - 1]
        last = found.bounds[1:][np.diff(found.bounds) > 0] - 1
        self.same[last] = False
        # the words again, each followed by one space
        length = found.end - found.start
        self.end = np.cumsum(length + 1) - 1
        self.start = self.end - length
        self.text = np.full(int(self.end[-1]) + 1 if count else 0, 0x20, np.uint8)
        letters = np.ones(len(self.text), bool)
        letters[self.end] = False
        self.text[letters] = found.data[_WORD[found.data]]

    def sequence_hashes(self, length: np.ndarray | int) -> np.ndarray:
        """A hash for each word with those after it, ``length`` words in all, and its language."""
        padded = np.concatenate([self.hashes, np.zeros(LONGEST, U64)])
        out = self.lang.astype(U64) + U64(1)
        for k in range(LONGEST if isinstance(length, np.ndarray) else length):
            step = mix(out * U64(3) + padded[k : k + len(self.hashes)])
            out = np.where(length > k, step, out) if isinstance(length, np.ndarray) else step
        return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    for batch in small_batches(batches):
        yield _Chunk(batch.column("text"), batch.column("lang_hash").to_numpy())


def _spots(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs & U64(FILTER_BITS - 1), (pairs >> U64(32)) & U64(FILTER_BITS - 1)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        pair, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.record_batch([pa.array(pair.view(np.int64)), pa.array(n)], ["pair", "n"])

    for chunk in _chunks(batches):
        held.append(chunk.sequence_hashes(2)[chunk.same])
        size += len(held[-1])
        if size >= 2 * CHUNK:  # hashes only
            yield counted()
            size = 0
    if size:
        yield counted()


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A filter that knows every pair of neighbouring words with ``least`` occurrences, by language."""
    pairs = texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    spots = F.array(F.col("pair").bitwiseAND(FILTER_BITS - 1), F.shiftrightunsigned("pair", 32).bitwiseAND(FILTER_BITS - 1))
    bits = pairs.select(F.explode(spots).alias("bit"))
    held = bits.groupBy(F.shiftright("bit", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("bits")).toArrow()
    table_ = np.zeros(FILTER_BITS // 8, np.uint8)
    table_[held.column("byte").to_numpy()] = held.column("bits").to_numpy()
    return table_


def _slices(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """text[start:end] for each pair of places, as an array of strings."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    data = text[np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def edges(texts: DataFrame, pairs: np.ndarray) -> DataFrame:
    """Each word with the three after it, or with fewer where its piece ends or a pair is rare: lang, phrase, size, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        words_held = 0

        def counted() -> pa.RecordBatch:
            hashes, lang, size, start, end, text = zip(*held)
            base = np.cumsum([0, *map(len, text)])[:-1]
            _, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
            start, end = (np.concatenate([x + b for x, b in zip(part, base)])[first] for part in (start, end))
            columns = [np.concatenate(lang)[first], _slices(np.concatenate(text), start, end), np.concatenate(size)[first], n]
            held.clear()
            return pa.record_batch([pa.array(c) for c in columns], ["lang_hash", "phrase", "size", "n"])

        for chunk in _chunks(batches):
            if not len(chunk.hashes):
                continue
            one, two = (((pairs[(s >> U64(3)).astype(np.int64)] >> (s & U64(7)).astype(np.uint8)) & 1) > 0 for s in _spots(chunk.sequence_hashes(2)))
            link = chunk.same & one & two
            size, goes_on = np.ones(len(link), np.int64), np.ones(len(link), bool)
            for k in range(LONGEST - 1):
                goes_on[: len(link) - k] &= link[k:]
                goes_on[len(link) - k :] = False
                size += goes_on
            last = np.arange(len(link)) + size - 1
            held.append((chunk.sequence_hashes(size), chunk.lang, size, chunk.start, chunk.end[last], chunk.text))
            words_held += len(link)
            if words_held >= CHUNK:
                yield counted()
                words_held = 0
        if held:
            yield counted()

    found = texts.mapInArrow(count, "lang_hash long, phrase string, size long, n long")
    return found.groupBy("lang_hash", "phrase", "size").agg(F.sum("n").alias("n"))


def flows(edges_: DataFrame) -> list[DataFrame]:
    """Occurrences of every sequence of 4, 3, 2 and 1 words: the flow of the longer ones that start with it, and the ends."""
    out = [edges_.where(F.col("size") == LONGEST).select("lang_hash", "phrase", "n")]
    for size in range(LONGEST - 1, 0, -1):
        leaving = out[-1].select("lang_hash", F.substring_index("phrase", " ", size).alias("phrase"), "n")
        ending = edges_.where(F.col("size") == size).select("lang_hash", "phrase", "n")
        out.append(written(leaving.unionByName(ending).groupBy("lang_hash", "phrase").agg(F.sum("n").alias("n")), f"flow-{size}"))
    return out


def _without_first(phrase: str) -> Column:
    return F.expr(f"substring({phrase}, instr({phrase}, ' ') + 1)")


def _without_last(phrase: str) -> Column:
    return F.expr(f"substring({phrase}, 1, length({phrase}) - instr(reverse({phrase}), ' '))")


def compacted(counts: DataFrame, inside: int) -> DataFrame:
    """Merge the links of unbranched paths into the longer phrases around them.

    ``counts`` has lang_hash, phrase, size and n.  A phrase is such a link if one edge into or out of it carries ``inside``
    hundredths of its flow.  Phrases longer by one word are enough to look at: those longer by two are no more frequent.
    """
    around = counts.where("size > 2").select("lang_hash", F.explode(F.array(_without_first("phrase"), _without_last("phrase"))).alias("phrase"), "n")
    heaviest = around.groupBy("lang_hash", "phrase").agg(F.max("n").alias("edge"))
    open_ = F.col("edge").isNull() | (F.col("edge") * 100 < F.col("n") * inside)
    return counts.where("size > 1").join(heaviest, ["lang_hash", "phrase"], "left").where(open_).drop("edge")


def collocations(docs: DataFrame, least: int = LEAST, inside: int = INSIDE, best: int = BEST) -> DataFrame:
    """Phrases of two to four words that occur together far more often than their parts do apart, by language.

    ``docs`` has ``text`` and ``lang`` (null: ``und``).  Letters A-Z are lower-cased, texts are cut at ``.,;:!?`` and line
    breaks, and words are parted by spaces and tabs.  A phrase with at least ``least`` occurrences gets, for every way to cut
    it in two, the score floor(2000000 a / (l + r)), where a, l and r count the phrase, its first part and the rest; the
    lowest counts.  A phrase is left out if a longer one around it occurs at ``inside`` hundredths of its places.  Returns
    lang, rank, phrase, a, l, r, n (words of the language) and score: the ``best`` phrases of every language by score, a and
    phrase.  Null and empty texts have no words; a language without a frequent phrase has no rows.
    """
    lang = F.coalesce("lang", F.lit(NO_LANG))
    texts = docs.select("text", F.xxhash64(lang).alias("lang_hash"))
    graph = written(edges(texts, frequent_pairs(texts, least)), "phrase-graph")
    longest, *shorter = flows(graph)
    frequent = [flow.where(F.col("n") >= least).withColumn("size", F.lit(LONGEST - i)) for i, flow in enumerate([longest, *shorter])]
    counts = frequent[0]
    for flow in frequent[1:]:
        counts = counts.unionByName(flow)
    counts = written(counts, "frequent-phrases", narrow=True)

    cuts = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    parts = compacted(counts, inside).select("lang_hash", "phrase", F.col("n").alias("a"), cuts)
    first = F.expr("substring_index(phrase, ' ', k)")
    parts = parts.withColumn("first", first).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    part = lambda name, n: counts.select("lang_hash", F.col("phrase").alias(name), F.col("n").alias(n))
    parts = parts.join(part("first", "l"), ["lang_hash", "first"]).join(part("rest", "r"), ["lang_hash", "rest"])
    # in decimals, since the product may pass 64 bits
    score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) div cast(l + r as decimal(20,0))")
    lowest = parts.withColumn("score", score).groupBy("lang_hash", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = lowest.select("lang_hash", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang_hash").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = docs.select(lang.alias("lang")).distinct().withColumn("lang_hash", F.xxhash64("lang"))
    totals = graph.groupBy("lang_hash").agg(F.sum("n").alias("n")).join(names, "lang_hash")
    return ranked.join(totals, "lang_hash").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(table(spark, data_dir, "documents"))
