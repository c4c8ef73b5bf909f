"""The joined customer table: one row per customer from the three source tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.functions.labels import (
    DAMAGE_CODES,
    GENDER_CODES,
    VEHICLE_AGE_CODES,
    decode,
    encode,
    normalize_damage,
    normalize_gender,
    normalize_vehicle_age,
)
from leadrank.functions.numeric import nan_to_null

CUSTOMER_COLUMNS = [
    "id",
    "gender",
    "age",
    "region_code",
    "policy_sales_channel",
    "previously_insured",
    "annual_premium",
    "vintage",
    "response",
    "driving_license",
    "vehicle_age",
    "vehicle_damage",
]

NUMERIC_COLUMNS = [
    "id",
    "age",
    "region_code",
    "policy_sales_channel",
    "previously_insured",
    "annual_premium",
    "vintage",
    "response",
    "driving_license",
]

CATEGORICAL_COLUMNS = ["gender", "vehicle_age", "vehicle_damage"]
LABEL_CODES = {"gender": GENDER_CODES, "vehicle_age": VEHICLE_AGE_CODES, "vehicle_damage": DAMAGE_CODES}


def distinct_by_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Count exact repeated rows once.

    The source tables promise that rows sharing a key are exact copies, so one
    row per key is the same as one row per distinct row, and the aggregate
    leaves the result hash-partitioned by the key, which the following join on
    that key reuses without a second shuffle.
    """
    return df.dropDuplicates([key])


def customer_table(users: DataFrame, insurance: DataFrame, vehicle: DataFrame | None = None) -> DataFrame:
    """Users left-joined to insurance and vehicle on ``id``, one row per users id.

    Values pass through unchanged apart from NaN premiums, which become null.
    Ids found only in insurance or vehicle are left out.  With ``vehicle=None``
    only the users and insurance columns are produced.
    """
    joined = distinct_by_key(users).join(distinct_by_key(insurance), "id", "left")
    cols = CUSTOMER_COLUMNS
    if vehicle is not None:
        joined = joined.join(distinct_by_key(vehicle), "id", "left")
    else:
        cols = [c for c in CUSTOMER_COLUMNS if c not in ("driving_license", "vehicle_age", "vehicle_damage")]
    out = joined.withColumn("annual_premium", nan_to_null("annual_premium"))
    return out.select(*cols)


def normalize_labels(customers: DataFrame) -> DataFrame:
    """Replace label variants by canonical labels; unknown labels become null."""
    replace = {}
    if "gender" in customers.columns:
        replace["gender"] = normalize_gender("gender")
    if "vehicle_age" in customers.columns:
        replace["vehicle_age"] = normalize_vehicle_age("vehicle_age")
    if "vehicle_damage" in customers.columns:
        replace["vehicle_damage"] = normalize_damage("vehicle_damage")
    return customers.withColumns(replace)


def clean_customer_table(users: DataFrame, insurance: DataFrame, vehicle: DataFrame | None = None) -> DataFrame:
    """The customer table with canonical labels, as every model and report uses it.

    Labels travel as numbers: repeated rows are then counted once by hashing, while text would have to be sorted.
    """
    coded = [None if t is None else _recoded(normalize_labels(t), encode) for t in (users, insurance, vehicle)]
    return _recoded(customer_table(*coded), decode)


def _recoded(df: DataFrame, change: Callable) -> DataFrame:
    """Turn all labels of ``df`` into codes or back."""
    return df.withColumns({c: change(c, codes) for c, codes in LABEL_CODES.items() if c in df.columns})


def labelled(customers: DataFrame) -> DataFrame:
    """Customers whose response is known."""
    return customers.where(F.col("response").isNotNull())


def refreshed_customers(customers: DataFrame, records: DataFrame) -> DataFrame:
    """Bring ``customers`` up to date with ``records`` that clients sent, one row per id of either side.

    ``records`` has the attributes of a customer but the response, and told_at, request_id and record_index.  Every
    attribute takes the value that was told last, or keeps its own if no record has one; a value told late but dated
    earlier replaces nothing.  Adds ``updated_at``, the latest told_at of the id, and ``status``: new, changed or
    unchanged.  Labels are canonical on both sides, NaN counts as no value, and records without an id are left out.
    """
    told = [c for c in CUSTOMER_COLUMNS if c not in ("id", "response")]
    numbers = ["region_code", "policy_sales_channel", "annual_premium"]
    base, new = (normalize_labels(side).withColumns({c: nan_to_null(c) for c in numbers}) for side in (customers, records))
    order = F.struct("told_at", "request_id", "record_index")
    latest = new.where(F.col("id").isNotNull()).groupBy("id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(f"new_{c}") for c in told], F.max("told_at").alias("updated_at")
    )
    differs = F.lit(False)
    for c in told:
        differs = differs | (F.col(f"new_{c}").isNotNull() & ~F.col(f"new_{c}").eqNullSafe(F.col(c)))
    status = F.when(F.col("known").isNull(), "new").when(differs, "changed").otherwise("unchanged")
    joined = base.withColumn("known", F.lit(True)).join(latest, "id", "full").withColumn("status", status)
    values = [F.coalesce(f"new_{c}", c).alias(c) if c in told else F.col(c) for c in CUSTOMER_COLUMNS]
    return joined.select(*values, "updated_at", "status")
