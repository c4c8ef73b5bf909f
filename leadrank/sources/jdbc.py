"""Reading a source table from a relational database over JDBC.

The read is split into ``num_partitions`` range queries on a numeric key, so
every executor pulls its own slice instead of one connection streaming the
whole table.  The bounds only spread the slices; rows outside them still land
in the first or last slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str = "id",
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Load ``table`` (a name or a parenthesised query with an alias) in parallel slices.

    Without ``bounds`` one small query reads the key's min and max first.
    Credentials come from ``properties`` and are never stored by the library.
    """
    if bounds is None:
        probe = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b", properties=properties
        ).first()
        if probe is None or probe["lo"] is None:
            return spark.read.jdbc(url, table, properties=properties)
        bounds = (int(probe["lo"]), int(probe["hi"]) + 1)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=bounds[0],
        upperBound=bounds[1],
        numPartitions=num_partitions,
        properties=properties,
    )


def customer_query(users: str = "users", insurance: str = "insurance", vehicle: str = "vehicle") -> str:
    """The database-side join of the three source tables, as a JDBC table expression."""
    return (
        f"(SELECT u.*, i.previously_insured, i.annual_premium, i.vintage, i.response, "
        f"v.driving_license, v.vehicle_age, v.vehicle_damage FROM {users} u "
        f"LEFT JOIN {insurance} i ON u.id = i.id LEFT JOIN {vehicle} v ON u.id = v.id) customers"
    )
