"""Where jobs write their tables and fitted artifacts.

Outputs go under the folder named by the session setting ``leadrank.output.dir``,
or, when that is unset, a ``leadrank`` folder inside the cluster's shared
checkpoint folder, so every executor can read what a job wrote.  Every write
goes to a new run folder, so a job never replaces or removes an earlier
run's output; saved models are found through an append-only registry table.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.session import checkpoint_dir

OUTPUT_SETTING = "leadrank.output.dir"
REGISTRY_SCHEMA = "name string, path string, created_at timestamp"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_SETTING, None)
    if root:
        return root
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return os.path.join(base, "leadrank")


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run's output named ``name``."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(out_dir or output_root(spark), name, f"run-{stamp}-{uuid.uuid4().hex[:12]}")


def register(spark: SparkSession, registry: str, name: str, path: str) -> None:
    """Append one (name, path, time) row to a registry table."""
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(name, path, now)], REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(registry)


def latest(spark: SparkSession, registry: str, name: str) -> str | None:
    """The most recently registered path under ``name``; None if there is no registry yet or no such name."""
    try:
        rows = spark.read.schema(REGISTRY_SCHEMA).parquet(registry).where(F.col("name") == name)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    row = rows.orderBy(F.col("created_at").desc(), F.col("path").desc()).first()
    return None if row is None else row["path"]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once beside the checkpoints and return it read back, so that later passes do not repeat its work.

    Unlike a checkpoint the table is compressed, and a pass reads only the columns that it needs.
    """
    return write_table(df, f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}")


def save_state_table(spark: SparkSession, model, out_dir: str | None = None, name: str = "feature_state") -> str:
    """Write a fitted feature state as a Parquet table in a new run folder and return its path."""
    path = output_path(spark, name, out_dir)
    model.state(spark).write.parquet(path)
    return path
