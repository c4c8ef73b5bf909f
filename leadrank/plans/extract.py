"""Extraction jobs: build the customer table from the source tables and snapshot it."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from leadrank.operators.customers import CUSTOMER_COLUMNS, customer_table
from leadrank.plans.sql import CUSTOMERS_CTE
from leadrank.sources.snapshot import read_csv_snapshot, snapshot_frame, write_csv_snapshot
from leadrank.sources.state import output_path, write_table
from leadrank.sources.tables import read_table


def dataset_key(data_dir: str) -> str:
    """A short stable name for a source folder, so outputs of different data sets never mix."""
    return hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def extract_customer_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join the three source tables into one row per users id and write it as Parquet."""
    users, insurance, vehicle = (read_table(spark, data_dir, n) for n in ("users", "insurance", "vehicle"))
    path = output_path(spark, f"customer_table/{dataset_key(data_dir)}", out_dir)
    return write_table(customer_table(users, insurance, vehicle), path).select(*CUSTOMER_COLUMNS)


EXTRACT_CUSTOMER_TABLE_SQL = f"WITH {CUSTOMERS_CTE} SELECT * FROM customers"


def csv_snapshot_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the customer table as a CSV snapshot with id.1 and id.2, read it back typed, drop them."""
    users, insurance, vehicle = (read_table(spark, data_dir, n) for n in ("users", "insurance", "vehicle"))
    path = output_path(spark, f"customer_snapshot/{dataset_key(data_dir)}", out_dir)
    write_csv_snapshot(snapshot_frame(users, insurance, vehicle), path)
    return read_csv_snapshot(spark, path)


CSV_SNAPSHOT_ROUNDTRIP_SQL = EXTRACT_CUSTOMER_TABLE_SQL
