"""Declared schemas of the source tables and readers for them.

Tables are always read with an explicit schema so that a file with a drifted
type fails loudly instead of changing the plan, and so that Spark can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("region_code", T.DoubleType()),
        T.StructField("policy_sales_channel", T.DoubleType()),
    ]
)

INSURANCE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("previously_insured", T.LongType()),
        T.StructField("annual_premium", T.DoubleType()),
        T.StructField("vintage", T.LongType()),
        T.StructField("response", T.LongType()),
    ]
)

VEHICLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("driving_license", T.LongType()),
        T.StructField("vehicle_age", T.StringType()),
        T.StructField("vehicle_damage", T.StringType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "insurance": INSURANCE,
    "vehicle": VEHICLE,
    "model_scores": MODEL_SCORES,
    "score_requests": SCORE_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table from ``data_dir/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_sources(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
