"""What searches over vectors share: usable rows, equal vectors as one entry, and answers by vec_id."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadrank.llm.store import written


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long arrays of numbers as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def finite(vector: str) -> Column:
    """Whether a vector has components, none of them null, NaN or infinite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad)


def of_usual_length(rows: DataFrame) -> DataFrame | None:
    """The rows whose ``embedding`` has the most frequent length; None if there are no rows."""
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return None if usual is None else rows.where(F.size("embedding") == usual["n"])


def ranked_answers(rows: DataFrame, k: int, candidates: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best rows for every row that ``asks``.

    ``rows`` has vec_id, embedding and asks.  Equal vectors are one entry, named by their smallest vec_id, so a vector
    that repeats a million times is compared once.  ``candidates`` gets the table of entries and that of the vectors asked
    for, each with entry and embedding.  It returns asking, entry and score: for every vector asked for, its ``k`` + 1 best
    entries from each place searched, ties to the smaller entry.
    """
    # no result needs more than the k + 1 smallest ids of equal vectors
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    ids = rows.select("embedding", "vec_id").distinct().withColumn("nth", F.row_number().over(by_vector)).where(F.col("nth") <= k + 1)
    entries = written(ids.groupBy("embedding").agg(F.min("vec_id").alias("entry"), F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    asking = rows.where("asks").select("embedding", F.col("vec_id").alias("query_id")).distinct()
    asked = written(entries.join(asking.select("embedding").distinct(), "embedding", "left_semi").select("entry", "embedding"), "asked-vectors")
    found = (
        candidates(entries, asked)
        .withColumn("nth", F.row_number().over(Window.partitionBy("asking").orderBy(F.desc("score"), "entry")))
        .where(F.col("nth") <= k + 1)
    )
    found = found.join(entries.select("entry", "ids"), "entry").select("asking", "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("asking").orderBy(F.desc("score"), "vec_id")
    found = written(found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1).drop("nth"), "neighbours")
    own = asking.join(entries.select("embedding", F.col("entry").alias("asking")), "embedding").select("query_id", "asking")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        own.join(found, "asking")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
