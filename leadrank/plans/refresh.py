"""Keep the customer table up to date between two extractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.operators.customers import CUSTOMER_COLUMNS, refreshed_customers
from leadrank.plans.extract import dataset_key
from leadrank.plans.profiling import customers
from leadrank.plans.requests import ELEMENTS_CTE, FIELD_NAMES, field_sql
from leadrank.plans.sql import CLEAN_CUSTOMERS_CTE
from leadrank.sources.requests import RECORD_FIELDS, parse_records
from leadrank.sources.state import output_path, write_table
from leadrank.sources.tables import read_table


def refresh_customer_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the customer table with the newest value of every attribute that scoring requests have told.

    A record is as old as its request: the time it was sent or, where the client gave none, received.
    """
    requests = read_table(spark, data_dir, "score_requests")
    dated = requests.withColumn("received_at", F.coalesce("sent_at", "received_at"))
    records = parse_records(dated).withColumnRenamed("received_at", "told_at")
    fresh = refreshed_customers(customers(spark, data_dir), records)
    return write_table(fresh, output_path(spark, f"refreshed_customers/{dataset_key(data_dir)}", out_dir))


_TOLD = [c for c in CUSTOMER_COLUMNS if c not in ("id", "response")]
_LABELS = {
    "gender": "CASE lower(trim({0}, ' \t\n\r')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END",
    "vehicle_damage": "CASE lower(trim({0}, ' \t\n\r')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END",
    "vehicle_age": "CASE lower(regexp_replace({0}, '\\s+', '', 'g')) WHEN '<1year' THEN '< 1 Year'"
    " WHEN '1-2year' THEN '1-2 Year' WHEN '>2years' THEN '> 2 Years' END",
}


def _known(column: str) -> str:
    """A value as the refreshed table writes it; NaN and unknown labels are null."""
    if column in _LABELS:
        return _LABELS[column].format(column)
    return f"CASE WHEN isnan({column}::DOUBLE) THEN NULL ELSE {column} END"


# Every (id, attribute) takes the first value in descending order of time, request and place in the request.
REFRESH_CUSTOMER_TABLE_SQL = f"""WITH {CLEAN_CUSTOMERS_CTE},
{ELEMENTS_CTE},
fields AS (
  SELECT coalesce(r.sent_at, r.received_at) AS t, o.request_id AS q, o.i, {", ".join(field_sql(n, t) for n, t in RECORD_FIELDS)}
  FROM o JOIN r ON o.request_id = r.request_id
),
told AS (SELECT id, t, q, i, {", ".join(f"{_known(n)} AS {n}" for n in FIELD_NAMES if n != "id")} FROM fields WHERE id IS NOT NULL),
newest AS (
  SELECT id, max(t) AS updated_at,
         {", ".join(f"first({c} ORDER BY t DESC, q DESC, i DESC) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _TOLD)}
  FROM told GROUP BY id
),
base AS (SELECT * REPLACE ({", ".join(f"{_known(c)} AS {c}" for c in ("region_code", "policy_sales_channel"))}) FROM clean)
SELECT coalesce(b.id, n.id) AS id, {", ".join("b.response" if c == "response" else f"coalesce(n.{c}, b.{c}) AS {c}" for c in CUSTOMER_COLUMNS[1:])},
       n.updated_at,
       CASE WHEN b.id IS NULL THEN 'new'
            WHEN {" OR ".join(f"coalesce(n.{c}, b.{c}) IS DISTINCT FROM b.{c}" for c in _TOLD)} THEN 'changed'
            ELSE 'unchanged' END AS status
FROM base b FULL JOIN newest n ON b.id = n.id"""
