"""Scoring-request payloads: JSON bodies holding one customer object or an array of them.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), so
malformed text becomes null instead of failing the job, and fields are read
with ``try_variant_get``: numbers given as numeric text are cast, any other
text in a numeric field becomes null, and labels pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys of a customer object in a request and the type each is read as.
RECORD_FIELDS = [
    ("id", "bigint"),
    ("gender", "string"),
    ("age", "bigint"),
    ("driving_license", "bigint"),
    ("region_code", "double"),
    ("previously_insured", "bigint"),
    ("vehicle_age", "string"),
    ("vehicle_damage", "string"),
    ("annual_premium", "double"),
    ("policy_sales_channel", "double"),
    ("vintage", "bigint"),
]
# Keys a client may add that are not part of the record.
IGNORED_KEYS = ["id.1", "id.2", "response"]


def body_kind(body: Column, parsed: Column) -> Column:
    """'object', 'array', 'empty' (null, blank, {} or []) or 'malformed'."""
    t = F.schema_of_variant(parsed)
    blank = body.isNull() | (F.trim(body) == "")
    return (
        F.when(blank, "empty")
        .when(parsed.isNull(), "malformed")
        .when(t == "OBJECT<>", "empty")
        .when(t.startswith("OBJECT"), "object")
        .when(F.array_size(F.try_variant_get(parsed, "$", "array<variant>")) == 0, "empty")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("malformed")
    )


def with_parsed_body(requests: DataFrame) -> DataFrame:
    """Requests with ``payload`` (VARIANT) and ``kind``; of a key that an object repeats, the last value counts."""
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = requests.withColumn("payload", F.try_parse_json("body"))
    return parsed.withColumn("kind", body_kind(F.col("body"), F.col("payload")))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def record_elements(parsed: DataFrame) -> DataFrame:
    """One row per customer object: the body itself (index 0) or each object element of an array."""
    elements = F.when(F.col("kind") == "object", F.array(F.col("payload"))).when(
        F.col("kind") == "array", F.try_variant_get("payload", "$", "array<variant>")
    )
    exploded = parsed.select("*", F.posexplode(elements).alias("record_index", "record"))
    return exploded.where(_is_object(F.col("record"))).withColumn("record_index", F.col("record_index").cast("int"))


def record_fields(record: Column) -> list[Column]:
    """The record's typed fields; whole-number fields also take numeric text such as "34.0"."""

    def field(name: str, typ: str) -> Column:
        value = F.try_variant_get(record, f"$.{name}", typ)
        return F.coalesce(value, F.try_variant_get(record, f"$.{name}", "double").try_cast(typ)) if typ == "bigint" else value

    return [field(name, typ).alias(name) for name, typ in RECORD_FIELDS]


def incomplete(record: Column) -> Column:
    """True when any record key is missing or holds JSON null."""
    missing = None
    for name, _ in RECORD_FIELDS:
        v = F.try_variant_get(record, f"$.{name}", "variant")
        cond = v.isNull() | F.is_variant_null(v)
        missing = cond if missing is None else missing | cond
    return missing


def parse_records(requests: DataFrame) -> DataFrame:
    """Typed customer records of distinct requests: request_id, record_index, received_at, fields."""
    rows = with_parsed_body(requests.dropDuplicates(["request_id"]))
    recs = record_elements(rows)
    return recs.select("request_id", "record_index", "received_at", *record_fields(F.col("record")), "record")


def scored_json(record: Column, score: Column) -> Column:
    """The input object without the ignored keys, plus a ``score`` key, as JSON text."""
    m = F.try_variant_get(record, "$", "map<string,variant>")
    kept = F.map_filter(m, lambda k, v: ~k.isin(*IGNORED_KEYS))
    with_score = F.map_concat(kept, F.create_map(F.lit("score"), F.parse_json(score.cast("string"))))
    return F.to_json(with_score)
