"""Label normalisation, encodings, fitted feature state, splits and folds."""

import pytest
from pyspark.sql import functions as F

from leadrank.functions.labels import normalize_damage, normalize_gender, normalize_vehicle_age
from leadrank.functions.numeric import safe_ratio, seeded_hash
from leadrank.operators import ranking
from leadrank.operators import splits as S
from leadrank.operators.customers import clean_customer_table
from leadrank.operators.features import MODEL_FEATURES, FeatureState, FeatureStateModel, feature_stage
from leadrank.sources.state import stored
from leadrank.sources.tables import INSURANCE, USERS, VEHICLE


def test_label_variants(spark):
    # label spellings made up for the test
    rows = [(" Female", "<1 Year", "yes"), ("MALE", " 1-2 year", "NO"), ("M", "> 2 years", " Yes"),
            ("Maybe", "2 Years", "No "), ("", None, None), (None, "1 - 2 Year", "maybe")]
    df = spark.createDataFrame(rows, "g string, a string, d string")
    got = df.select(normalize_gender("g").alias("g"), normalize_vehicle_age("a").alias("a"), normalize_damage("d").alias("d")).collect()
    assert [tuple(r) for r in got] == [
        ("Female", "< 1 Year", "Yes"), ("Male", "1-2 Year", "No"), (None, "> 2 Years", "Yes"),
        (None, None, "No"), (None, None, None), (None, "1-2 Year", None),
    ]


def test_feature_stage_codes_and_ratios(spark):
    rows = [(1, "Female", 40, 100, 4000.0, "< 1 Year", "Yes"), (2, "Male", 0, 0, 3000.0, "> 2 Years", "No"),
            (3, None, 30, 10, None, None, None)]
    df = spark.createDataFrame(rows, "id long, gender string, age long, vintage long, annual_premium double, vehicle_age string, vehicle_damage string")
    got = {r["id"]: r for r in feature_stage(df).collect()}
    assert (got[1]["gender"], got[1]["vehicle_age"], got[1]["vehicle_damage"]) == (1, 1, 1)
    assert got[1]["anual_premium_per_age"] == 100.0 and got[1]["premium_per_day"] == 40.0
    assert (got[2]["gender"], got[2]["vehicle_age"], got[2]["vehicle_damage"]) == (0, 3, 0)
    assert got[2]["anual_premium_per_age"] is None and got[2]["premium_per_day"] is None
    assert got[3]["gender"] is None and got[3]["anual_premium_per_age"] is None
    assert spark.range(1).select(safe_ratio(F.lit(1), F.lit(0))).first()[0] is None


def _customers(spark, unlabelled_response):
    rows = []
    for i in range(1, 201):
        labelled = i <= 150
        resp = (1 if i % 4 == 0 else 0) if labelled else unlabelled_response
        rows.append((i, "Female" if i % 2 else "Male", 20 + i % 50, float(i % 5), float(1 + i % 7),
                     1000.0 + 37 * i, 10 + i % 200, resp, "Yes" if i % 3 else "No"))
    return spark.createDataFrame(rows, "id long, gender string, age long, region_code double, policy_sales_channel double, "
                                       "annual_premium double, vintage long, response long, vehicle_damage string")


def test_state_ignores_unlabelled_rows(spark):
    a = sorted(FeatureState().fit(_customers(spark, None)).state(spark).collect(), key=str)
    b = sorted(FeatureState().fit(_customers(spark, None).withColumn(
        "annual_premium", F.when(F.col("response").isNull(), F.lit(1e9)).otherwise(F.col("annual_premium")))).state(spark).collect(), key=str)
    assert a == b


def test_unseen_channel_gets_prior_and_state_round_trips(spark, tmp_path):
    df = _customers(spark, None)
    model = FeatureState().fit(df)
    new = spark.createDataFrame([(999, 50.0, "Yes", 30, 2000.0, 20), (998, None, "No", 30, 2000.0, 20)],
                                "id long, policy_sales_channel double, vehicle_damage string, age long, annual_premium double, vintage long")
    out = {r["id"]: r for r in model.transform(new).collect()}
    assert out[999]["policy_sales_channel"] == pytest.approx(model.prior())
    assert out[998]["policy_sales_channel"] == pytest.approx(model.prior())
    path = str(tmp_path / "state")
    model.write().save(path)
    again = FeatureStateModel.load(path)
    left = model.transform(df).select("id", *MODEL_FEATURES).orderBy("id").collect()
    right = again.transform(df).select("id", *MODEL_FEATURES).orderBy("id").collect()
    assert left == right


def test_any_number_of_channels_is_encoded(spark):
    df = spark.range(120_000).selectExpr(
        "id", "'Male' AS gender", "30L AS age", "1D AS region_code", "cast(id AS double) AS policy_sales_channel", "cast(id % 97 AS double) AS annual_premium",
        "10L AS vintage", "id % 2 AS response", "'Yes' AS vehicle_damage")
    wrong = FeatureState().fit(df).transform(df).where("policy_sales_channel IS NULL OR policy_sales_channel <> response")
    assert wrong.count() == 0


def test_split_sizes_and_stability(spark):
    df = spark.range(1, 1001).select(F.col("id"), (F.col("id") % 9 == 0).cast("long").alias("response"))
    a = {r["id"]: r["part"] for r in S.train_validation_split(df, 7, 0.2).collect()}
    assert sum(p == "validation" for p in a.values()) == 200
    b = {r["id"]: r["part"] for r in S.train_validation_split(df.repartition(11, F.rand(2)), 7, 0.2).collect()}
    assert a == b
    odd = spark.range(1, 16).select("id", F.lit(0).cast("long").alias("response"))
    assert sum(r["part"] == "validation" for r in S.train_validation_split(odd, 7, 0.2).collect()) == 3


def test_stratified_folds_are_balanced(spark):
    df = spark.range(1, 1004).select(F.col("id"), (F.col("id") % 8 == 0).cast("long").alias("response"))
    folds = S.stratified_folds(df, 5, 7).groupBy("response", "fold").count().collect()
    for resp in (0, 1):
        sizes = [r["count"] for r in folds if r["response"] == resp]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    small = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "id long, response long")
    assert S.stratified_folds(small, 5, 7).count() == 3
    rep = S.repeated_stratified_folds(df, 10, 3, 1)
    assert rep.count() == 3 * 1003
    per = rep.groupBy("repeat", "response", "fold").count().groupBy("repeat", "response").agg(
        (F.max("count") - F.min("count")).alias("gap")).collect()
    assert all(r["gap"] <= 1 for r in per)
    a = {r["id"]: r["fold"] for r in rep.where("repeat = 0").collect()}
    b = {r["id"]: r["fold"] for r in rep.where("repeat = 1").collect()}
    assert a != b


def test_split_is_exact_for_repeated_and_missing_ids_and_writes_rows_once(spark, monkeypatch):
    written = []

    def counted(df, name):
        table = stored(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(S, "stored", counted)
    monkeypatch.setattr(ranking, "stored", counted)
    df = spark.range(1003).selectExpr("id")
    parts = {r["id"]: r["part"] for r in S.train_validation_split(df, 7, 0.2).collect()}
    assert written == [1003]
    first = df.withColumn("h", seeded_hash(7, "id")).orderBy("h", "id").limit(201).collect()
    assert {i for i, part in parts.items() if part == "validation"} == {r["id"] for r in first}
    for ids in ([5] * 10, [None] * 10, [None] * 2 + list(range(8)), []):
        rows = S.train_validation_split(spark.createDataFrame([(i,) for i in ids], "id long"), 7, 0.2).collect()
        assert [r["part"] for r in rows].count("validation") == len(ids) // 5
        assert len(rows) == len(ids)


def test_customer_table_counts_repeated_rows_without_sorting_text(spark):
    # customers made up for the test
    users = spark.createDataFrame([(1, " male", 30, 1.0, 2.0)] * 2 + [(2, "?", 40, 1.0, 2.0)], USERS)
    insurance = spark.createDataFrame([(1, 0, 100.0, 10, 1)], INSURANCE)
    vehicle = spark.createDataFrame([(1, 1, "1-2 year", "YES ")] * 2, VEHICLE)
    table = clean_customer_table(users, insurance, vehicle)
    rows = {r["id"]: (r["gender"], r["vehicle_age"], r["vehicle_damage"]) for r in table.collect()}
    assert rows == {1: ("Male", "1-2 Year", "Yes"), 2: (None, None, None)}
    assert "SortAggregate" not in table._jdf.queryExecution().executedPlan().toString()
