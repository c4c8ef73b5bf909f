"""Rows that once broke a job, made up for the tests."""

import pytest
from pyspark.sql import functions as F

from leadrank.operators.profile import kernel_density
from leadrank.plans import training
from leadrank.sources import requests, snapshot, state


def test_density_of_groups_without_spread(spark):
    rows = [("a", 1.0), ("b", 2.0), ("b", 2.0), ("c", 1.0), ("c", 3.0)]
    out = kernel_density(spark.createDataFrame(rows, "g string, v double"), "v", "g", points=5).collect()
    assert len(out) == 15
    assert all((r.density is None) == (r.g != "c") for r in out)


def test_csv_snapshot_keeps_line_breaks_and_backslashes(spark, tmp_path):
    labels = ["a\nb", "a\\nb", "\\", 'x"y\\"', "\r\n", "", None, "a,b", "\u0001", "\u0002", "\\b\\e", "x\u0001\\"]
    fields = snapshot.SNAPSHOT_SCHEMA.fields
    rows = [[i if f.name.startswith("id") else label if f.name == "gender" else None for f in fields] for i, label in enumerate(labels)]
    path = str(tmp_path / "snapshot")
    snapshot.write_csv_snapshot(spark.createDataFrame(rows, snapshot.SNAPSHOT_SCHEMA), path)
    assert [r.gender for r in snapshot.read_csv_snapshot(spark, path).orderBy("id").collect()] == labels


def test_numeric_text_is_read_as_a_number(spark):
    bodies = ['{"age": "34.0"}', '{"age": 34.0}', '{"age": "34"}', '{"age": "old"}']
    frame = spark.createDataFrame([(b,) for b in bodies], "body string").select(F.try_parse_json("body").alias("r"))
    assert [r.age for r in frame.select(*requests.record_fields(F.col("r"))).collect()] == [34, 34, 34, None]


def test_the_last_of_repeated_keys_counts(spark):
    bodies = ['{"id": 1, "age": 20, "age": 30}', '[{"id": 2, "id": 3, "age": 40}]']
    frame = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string").withColumn("received_at", F.current_timestamp())
    assert sorted((r.request_id, r.id, r.age) for r in requests.parse_records(frame).collect()) == [(0, 1, 30), (1, 3, 40)]


def test_a_damaged_model_is_an_error_and_a_missing_registry_is_not(spark, tmp_path):
    assert state.latest(spark, str(tmp_path / "nothing"), "propensity_model") is None
    registry = training._registry(spark, "data", str(tmp_path))
    state.register(spark, registry, "propensity_model", str(tmp_path / "damaged"))
    with pytest.raises(Exception, match="damaged"):
        training.load_model(spark, "data", str(tmp_path))
