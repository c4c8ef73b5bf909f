"""CSV snapshots of the customer table.

The snapshot keeps each source table's own copy of the key, as a database
``SELECT *`` over the three-way join would: ``id`` from users, ``id.1`` from
insurance and ``id.2`` from vehicle (empty where that side is missing).  It is
written with a header and no index column, without trimming white space, and
read back with an explicit schema, so every value, null and empty string
survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadrank.functions.numeric import nan_to_null
from leadrank.operators.customers import CUSTOMER_COLUMNS, distinct_by_key
from leadrank.sources.tables import INSURANCE, USERS, VEHICLE

SNAPSHOT_SCHEMA = T.StructType(
    list(USERS.fields)
    + [T.StructField("id.1", T.LongType())]
    + [f for f in INSURANCE.fields if f.name != "id"]
    + [T.StructField("id.2", T.LongType())]
    + [f for f in VEHICLE.fields if f.name != "id"]
)

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escape": '"',
}


def snapshot_frame(users: DataFrame, insurance: DataFrame, vehicle: DataFrame) -> DataFrame:
    """The customer join with the insurance and vehicle keys kept as ``id.1`` and ``id.2``."""
    ins = distinct_by_key(insurance).withColumn("id.1", F.col("id"))
    veh = distinct_by_key(vehicle).withColumn("id.2", F.col("id"))
    joined = distinct_by_key(users).join(ins, "id", "left").join(veh, "id", "left")
    joined = joined.withColumn("annual_premium", nan_to_null("annual_premium"))
    return joined.select(*[F.col(f"`{f.name}`") for f in SNAPSHOT_SCHEMA.fields])


# Marker for a quoted empty field on read: an unquoted empty field is a null,
# a quoted one ("") an empty string.
_EMPTY_MARK = "\u0001"
# Characters that are written as a backslash and a letter.  No other backslash is
# left in a field, so the codes can be read back one by one, the backslash last.
_CODES = {"\\": "\\b", "\n": "\\n", "\r": "\\r", _EMPTY_MARK: "\\e"}


def _one_line(c: Column) -> Column:
    """Write line breaks as codes, so that a record is one line and files stay splittable."""
    for char, code in _CODES.items():
        c = F.replace(c, F.lit(char), F.lit(code))
    return c


def _as_it_was(c: Column) -> Column:
    for char, code in reversed(_CODES.items()):
        c = F.replace(c, F.lit(code), F.lit(char))
    return c


def _strings(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    df = df.withColumns({c: _one_line(F.col(f"`{c}`")) for c in _strings(df.schema)})
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot with its declared types and drop the repeated key columns."""
    raw = (
        spark.read.schema(SNAPSHOT_SCHEMA)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    strings = _strings(SNAPSHOT_SCHEMA)
    raw = raw.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(_as_it_was(F.col(c))) for c in strings})
    return raw.drop("id.1", "id.2").select(*CUSTOMER_COLUMNS)
