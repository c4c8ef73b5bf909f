"""Jobs over raw scoring requests: parse, audit and score JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadrank.operators.customers import normalize_labels
from leadrank.plans.extract import dataset_key
from leadrank.plans.training import load_model
from leadrank.sources.requests import RECORD_FIELDS, incomplete, parse_records, record_elements, scored_json, with_parsed_body
from leadrank.sources.state import output_path, write_table
from leadrank.sources.tables import read_table

FIELD_NAMES = [n for n, _ in RECORD_FIELDS]


def parse_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw request payloads as typed customer records, one row per object."""
    recs = parse_records(read_table(spark, data_dir, "score_requests"))
    return recs.drop("record")


def clean_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all requests with canonical labels, as the model takes them."""
    return normalize_labels(parse_records(read_table(spark, data_dir, "score_requests")))


_DISTINCT = "r AS (SELECT DISTINCT request_id, received_at, sent_at, body FROM score_requests)"
ELEMENTS_CTE = f"""{_DISTINCT},
p AS (
  SELECT request_id, received_at, body,
         CASE WHEN body IS NULL OR trim(body) = '' THEN 'empty'
              WHEN NOT json_valid(body) THEN 'malformed'
              WHEN json_type(body::JSON) = 'OBJECT' AND len(json_keys(body::JSON)) = 0 THEN 'empty'
              WHEN json_type(body::JSON) = 'OBJECT' THEN 'object'
              WHEN json_type(body::JSON) = 'ARRAY' AND json_array_length(body::JSON) = 0 THEN 'empty'
              WHEN json_type(body::JSON) = 'ARRAY' THEN 'array'
              ELSE 'malformed' END AS kind
  FROM r
),
ai AS (SELECT request_id, received_at, body, unnest(range(CAST(json_array_length(body::JSON) AS BIGINT))) AS i FROM p WHERE kind = 'array'),
e AS (
  SELECT request_id, received_at, 0 AS i, body::JSON AS rec FROM p WHERE kind = 'object'
  UNION ALL
  SELECT request_id, received_at, i, json_extract(body::JSON, '$[' || i || ']') AS rec FROM ai
),
o AS (SELECT * FROM e WHERE json_type(rec) = 'OBJECT')"""


def field_sql(name: str, typ: str) -> str:
    text = f"json_extract_string(rec, '$.\"{name}\"')"
    if typ == "string":
        return f"{text} AS {name}"
    return f"TRY_CAST({text} AS {'BIGINT' if typ == 'bigint' else 'DOUBLE'}) AS {name}"


PARSE_REQUEST_RECORDS_SQL = f"""WITH {ELEMENTS_CTE}
SELECT request_id, CAST(i AS INTEGER) AS record_index, received_at,
       {', '.join(field_sql(n, t) for n, t in RECORD_FIELDS)}
FROM o"""


def request_payload_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per distinct request: deliveries, payload kind, records, incomplete records and delay.

    Malformed bodies are set aside with their request_id in a table of their own.
    """
    raw = read_table(spark, data_dir, "score_requests")
    delivered = raw.groupBy("request_id").agg(F.count(F.lit(1)).alias("delivered"))
    rows = with_parsed_body(raw.dropDuplicates(["request_id"]))
    recs = record_elements(rows).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(incomplete(F.col("record"))).alias("incomplete")
    )
    malformed = rows.where(F.col("kind") == "malformed").select("request_id", "received_at", "body")
    bad_path = output_path(spark, f"malformed_requests/{dataset_key(data_dir)}", out_dir)
    malformed.write.parquet(bad_path)
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    out = rows.join(delivered, "request_id").join(recs, "request_id", "left")
    return out.select(
        "request_id",
        "received_at",
        "delivered",
        "kind",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("incomplete", F.lit(0)).cast("long").alias("incomplete"),
        delay.alias("delay_seconds"),
    )


REQUEST_PAYLOAD_AUDIT_SQL = f"""WITH {ELEMENTS_CTE},
d AS (SELECT request_id, count(*) AS delivered FROM score_requests GROUP BY request_id),
c AS (
  SELECT request_id, count(*) AS records,
         count(*) FILTER (WHERE {' OR '.join(f"json_extract(rec, '$.\"{n}\"') IS NULL OR json_type(json_extract(rec, '$.\"{n}\"')) = 'NULL'" for n in FIELD_NAMES)}) AS incomplete
  FROM o GROUP BY request_id
)
SELECT r.request_id, r.received_at, d.delivered, p.kind,
       coalesce(c.records, 0) AS records, coalesce(c.incomplete, 0) AS incomplete,
       (epoch_us(r.received_at) - epoch_us(r.sent_at)) / 1e6 AS delay_seconds
FROM r JOIN p ON r.request_id = p.request_id JOIN d ON r.request_id = d.request_id
LEFT JOIN c ON r.request_id = c.request_id"""


def score_records(spark: SparkSession, data_dir: str, records: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Prepare and score parsed records with the saved model; add the scored JSON object."""
    model = load_model(spark, data_dir, out_dir)
    scored = model.transform(records)
    return scored.select(
        "request_id", "record_index", "id", "score", scored_json(F.col("record"), F.col("score")).alias("out")
    )


def score_json_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every customer record of the request payloads, scored, as JSON records.

    Unparsable bodies are set aside in one table and counted, with all requests, in another; empty payloads yield no
    records.
    """
    rows = with_parsed_body(read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"]))
    seen = Observation()
    counted = rows.observe(
        seen, F.count(F.lit(1)).alias("requests"), F.count_if(F.col("kind") == "malformed").alias("unparsable")
    )
    bad_path = output_path(spark, f"unparsable_requests/{dataset_key(data_dir)}", out_dir)
    counted.where(F.col("kind") == "malformed").select("request_id", "received_at", "body").write.parquet(f"{bad_path}/bodies")
    counts = [(seen.get["requests"], seen.get["unparsable"])]
    spark.createDataFrame(counts, "requests long, unparsable long").coalesce(1).write.parquet(f"{bad_path}/counts")
    scored = score_records(spark, data_dir, clean_request_records(spark, data_dir), out_dir)
    path = output_path(spark, f"scored_requests/{dataset_key(data_dir)}", out_dir)
    return write_table(scored, path)
