"""Quality classifier: Naive Bayes support vectors over n-gram indicators.

Every text becomes a set of n-gram indicators.  Each indicator is scaled by the log ratio of its smoothed share in the
two classes, and a linear hinge-loss model is fitted to the scaled vectors by dual coordinate descent.

Two streams of symbols give the n-grams: the lower-cased words, and the words' shapes (letter case, closing punctuation
and whether a word repeats the one before), which tell shouting, symbol noise and stutter in any vocabulary.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.llm.store import table
from leadrank.llm.text import NOT_SPACE, U64, mix, shingles, small_batches, text_bytes, words

#: Labelled rows that a fit uses at most, picked by a hash of doc_id.  Only the fit is bounded; every text is scored.
FIT_ROWS = 12_000
BITS = 18
ROUNDS = 12
COST = 1.0

_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_LOWER = np.zeros(256, bool)
_LOWER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_MARK = ~(_UPPER | _LOWER)
_MARK[0x30:0x3A] = False


def _shapes(raw: np.ndarray, w) -> np.ndarray:
    """A code for each word: its letter case, up to three closing marks, and whether it repeats the word before."""
    count = lambda kind: np.concatenate([[0], np.cumsum(kind[raw])])
    upper, lower = (c[w.end] - c[w.start] for c in (count(_UPPER), count(_LOWER)))
    case = np.select([upper + lower == 0, upper == 0, lower == 0, upper == 1], [0, 1, 2, 3], 4)
    case[(case == 2) & (upper == 1)] = 3  # one capital letter isn't shouting
    marks, closing = np.zeros(len(w.start), np.int64), np.ones(len(w.start), bool)
    for k in range(1, 4):
        byte = raw[np.maximum(w.end - k, 0)]
        closing &= (w.end - k >= w.start) & _MARK[byte]
        marks = marks * 256 + np.where(closing, byte, 0)
    again = np.zeros(len(w.start), bool)
    again[1:] = w.hashes[1:] == w.hashes[:-1]
    again[w.bounds[:-1][w.bounds[:-1] < len(again)]] = False
    return mix((marks * 16 + case * 2 + again).astype(U64) + U64(1))


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram numbers of each text, and the bounds of each text's part."""
    w = words(texts, NOT_SPACE)
    shape = dataclasses.replace(w, hashes=_shapes(text_bytes(texts)[0], w))
    keys = []
    for k, (stream, size) in enumerate(((w, 1), (w, 2), (shape, 1), (shape, 2), (shape, 3))):
        hashes, doc = shingles(stream, size)
        keys.append((doc.astype(U64) << U64(BITS)) | (mix(hashes + U64(k)) >> U64(64 - BITS)))
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=U64) << U64(BITS))
    return (keys & U64((1 << BITS) - 1)).astype(np.int32), bounds


def fit(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight per indicator, squared scale per indicator, and the bias with the score of texts without words.

    A text's margin is the sum of its weights over the root of the sum of its squared scales, plus the bias.  With one
    class only, or no rows, the weights are zero and the bias decides.  A text without words has nothing to weigh: it gets
    the share of label 1 among such texts, which counts one more text with the share of all labelled ones.
    """
    size, y = 1 << BITS, np.where(labels > 0, 1.0, -1.0)
    empty = np.array([len(r) == 0 for r in rows], bool)
    usual = (y > 0).mean() if len(y) else 0.5
    blank = ((y[empty] > 0).sum() + usual) / (empty.sum() + 1)
    if not len(y) or abs(y.sum()) == len(y):
        return np.zeros(size, np.float32), np.zeros(size, np.float32), np.array([np.sign(y.sum()), blank])
    share = []
    for side in (1.0, -1.0):
        count = 1.0 + np.bincount(np.concatenate([r for r, s in zip(rows, y) if s == side]), minlength=size)
        share.append(count / count.sum())
    ratio = np.log(share[0] / share[1])
    values = [ratio[r] / max(np.sqrt(np.sum(ratio[r] ** 2)), 1e-9) for r in rows]
    weight, bias, dual = np.zeros(size), 0.0, np.zeros(len(y))
    norm = np.array([v @ v for v in values]) + 1.0
    random = np.random.default_rng(1)
    for _ in range(ROUNDS):
        for i in random.permutation(len(y)):
            r, v = rows[i], values[i]
            gradient = y[i] * (weight[r] @ v + bias) - 1.0
            new = min(max(dual[i] - gradient / norm[i], 0.0), COST)
            if new != dual[i]:
                step = (new - dual[i]) * y[i]
                weight[r] += step * v  # indicators of a text are distinct
                bias += step
                dual[i] = new
    return (weight * ratio).astype(np.float32), (ratio**2).astype(np.float32), np.array([bias, blank])


def train(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the classifier on at most ``rows`` labelled documents (``labels``: doc_id, quality 0 or 1; others are left out)."""
    sample = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
        .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("labelled"), "labelled", "quality")
        .limit(rows)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, bounds = indicators(batch.column("text"))
            parts = pa.array([found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.record_batch([batch.column("labelled"), batch.column("quality"), parts], ["labelled", "quality", "found"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[1:]))]
        model = fit([np.frombuffer(f, np.int32) for _, f in held], np.array([q for q, _ in held]))
        yield pa.record_batch([pa.array([x.tobytes()]) for x in model], ["weight", "scale", "rest"])

    # the sample has at most ``rows`` rows of two numbers, so it may be sent to every task; the fit is one task over it
    found = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
    found = found.select("labelled", "quality", "text").mapInArrow(extract, "labelled long, quality int, found binary")
    ordered = found.repartition(1).sortWithinPartitions("labelled", "quality", F.xxhash64("found"))
    model = ordered.mapInArrow(learn, "weight binary, scale binary, rest binary").first()
    if model is None:
        return fit([], np.zeros(0))
    return np.frombuffer(model["weight"], np.float32), np.frombuffer(model["scale"], np.float32), np.frombuffer(model["rest"])


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """Every row and column of ``docs`` with ``score``, from 0 to 1; 0.5 is the border between the classes.

    A null or empty text has no words; it gets the share of label 1 among labelled texts like it, or among all if there are
    none.  A column named score is replaced.
    """
    weight, scale, (bias, blank) = model

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, bounds = indicators(batch.column("text"))
            total = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x[found], dtype=np.float64)])[bounds])
            margin = total(weight) / np.sqrt(np.maximum(total(scale), 1e-9)) + bias
            likely = np.where(np.diff(bounds) > 0, 1 / (1 + np.exp(-2 * np.clip(margin, -50, 50))), blank)
            columns = [batch.column(c) for c in batch.schema.names[:-1]]
            yield pa.record_batch([*columns, pa.array(likely)], batch.schema.names)

    out = docs.drop("score").withColumn("score", F.lit(0.0))
    return out.mapInArrow(scored, out.schema)


def held_out(doc_id: str = "doc_id"):
    """True for the third of the documents that no fit may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier, fitted on ``labels``, doesn't reject.

    Texts without words stay if most labelled ones like them are good, or if most of all are and none is like them.
    """
    return score(docs, train(docs, labels)).where("score >= 0.5").select(*docs.columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that has not seen the held-out third."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out())
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
