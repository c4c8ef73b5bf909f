"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, reachable from every executor."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, narrow: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that later steps neither repeat its work nor depend on an executor.

    ``narrow`` is for results of an exchange with few bytes a row: no more than two files for each core are written.
    """
    path = new_folder(df.sparkSession, name)
    df = df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism) if narrow else df
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: Bits of the filter that ``likely_in`` sends to every task: 2 MB, whatever the number of ids.
FILTER_BITS = 1 << 24


def likely_in(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be in the first column of ``ids``; none that is gets lost.

    A Bloom filter of fixed size.  Before a join it keeps most rows without a partner out of the exchange.
    """
    spots = lambda c: [F.pmod(F.xxhash64(c.cast("long"), F.lit(seed)), F.lit(FILTER_BITS)) for seed in (1, 2)]
    bits = ids.select(F.explode(F.array(*spots(F.col(ids.columns[0])))).alias("bit"))
    held = bits.groupBy(F.floor(F.col("bit") / 8).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))")).alias("bits")).toArrow()
    table_ = np.zeros(FILTER_BITS // 8, np.uint8)
    table_[held.column("byte").to_numpy()] = held.column("bits").to_numpy()

    @F.pandas_udf("boolean")
    def likely(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series(np.logical_and.reduce([(table_[s.to_numpy() >> 3] >> (s.to_numpy() & 7)) & 1 for s in (one, two)]).astype(bool))

    return df.where(likely(*spots(F.col(column))))
