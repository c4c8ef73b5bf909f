"""Feature preparation: label encodings, premium ratios and the fitted feature state.

``FeatureState`` is a ``pyspark.ml`` Estimator.  Fitting it on labelled
customers computes, on those rows only:

* min and max of age and vintage (min-max scaling),
* exact quartiles of the premium and the two premium ratios (robust scaling),
* the mean response per gender, region and sales channel (target encoding),
* the mean response of all fit rows (the fallback for an unseen channel).

The state is a table with one row per statistic or category, saved beside the
model as Parquet.  The few statistics are applied as column expressions.  The
encodings stay a table that rows are joined to, whatever the number of
categories; Spark broadcasts it while it is small.  The same model prepares
tables and streams.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.functions.labels import DAMAGE_CODES, GENDER_CODES, VEHICLE_AGE_CODES, encode
from leadrank.functions.numeric import safe_ratio
from leadrank.operators.quantiles import exact_quantiles
from leadrank.sources.state import stored

MODEL_FEATURES = [
    "policy_sales_channel",
    "vehicle_damage",
    "age",
    "annual_premium",
    "anual_premium_per_age",
    "premium_per_day",
]
MINMAX_COLUMNS = ["age", "vintage"]
ROBUST_COLUMNS = ["annual_premium", "anual_premium_per_age", "premium_per_day"]
TARGET_LABEL_COLUMNS = ["gender"]
TARGET_CODE_COLUMNS = ["region_code", "policy_sales_channel"]

STATE_SCHEMA = (
    "feature string, kind string, label string, code double, lo double, mid double, hi double, mean double, rows bigint"
)


def with_ratios(df: DataFrame) -> DataFrame:
    """Add premium per year of age and premium per day as a customer."""
    return df.withColumns(
        {
            "anual_premium_per_age": safe_ratio("annual_premium", "age"),
            "premium_per_day": safe_ratio("annual_premium", "vintage"),
        }
    )


def feature_stage(df: DataFrame) -> DataFrame:
    """Encode gender, damage and vehicle age as numbers and add the two premium ratios."""
    coded = df.withColumns(
        {
            "gender": encode("gender", GENDER_CODES),
            "vehicle_damage": encode("vehicle_damage", DAMAGE_CODES),
            "vehicle_age": encode("vehicle_age", VEHICLE_AGE_CODES),
        }
    )
    return with_ratios(coded)


def fit_encodings(df: DataFrame, label: str = "response") -> DataFrame:
    """Mean response and rows of every gender, region and channel among labelled rows, as a written state table."""
    nothing = F.lit(None)
    category = [
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("label"), nothing.cast("double").alias("code"))
        for c in TARGET_LABEL_COLUMNS
    ] + [
        F.struct(F.lit(c).alias("feature"), nothing.cast("string").alias("label"), F.col(c).cast("double").alias("code"))
        for c in TARGET_CODE_COLUMNS
    ]
    answers = df.where(F.col(label).isNotNull()).select(F.col(label).alias("answer"), F.explode(F.array(*category)).alias("category"))
    means = (
        answers.select("answer", "category.*")
        .where("label IS NOT NULL OR code IS NOT NULL")
        .groupBy("feature", "label", "code")
        .agg(F.avg("answer").alias("mean"), F.count(F.lit(1)).alias("rows"))
    )
    unused = [nothing.cast("double").alias(c) for c in ("lo", "mid", "hi")]
    table = means.select("feature", F.lit("target").alias("kind"), "label", "code", *unused, "mean", "rows")
    return stored(table, "encodings")


def with_encoding(df: DataFrame, encodings: DataFrame, column: str, default: float | None = None) -> DataFrame:
    """Replace a category column by its encoding; a null or unseen category gives ``default``."""
    key, kind = ("label", "string") if column in TARGET_LABEL_COLUMNS else ("code", "double")
    known = encodings.where(F.col("feature") == column).select(F.col(key).alias("#category"), F.col("mean").alias("#mean"))
    joined = df.join(known, F.col(column).cast(kind) == F.col("#category"), "left")
    return joined.withColumn(column, F.coalesce("#mean", F.lit(default).cast("double"))).drop("#category", "#mean")


def fit_state(df: DataFrame, label: str = "response") -> tuple[list[tuple], DataFrame]:
    """Fit the feature state on rows with a known label: rows of statistics, and the table of encodings."""
    numeric = MINMAX_COLUMNS + ROBUST_COLUMNS
    needed = [c for c in dict.fromkeys([label, *MINMAX_COLUMNS, "annual_premium", *TARGET_LABEL_COLUMNS, *TARGET_CODE_COLUMNS])
              if c in df.columns]
    # the fit makes several passes over the labelled rows; they are written once
    rows = with_ratios(stored(df.where(F.col(label).isNotNull()).select(*needed), "labelled"))
    stats = rows.agg(
        *[F.count(c).alias(f"n_{c}") for c in numeric],
        *[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in MINMAX_COLUMNS],
        *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in MINMAX_COLUMNS],
        F.avg(label).alias("prior"),
        F.count(F.lit(1)).alias("fit_rows"),
    ).first()
    quart = exact_quantiles(rows, ROBUST_COLUMNS, [0.25, 0.5, 0.75], stored=True)
    out: list[tuple] = []
    for c in MINMAX_COLUMNS:
        out.append((c, "minmax", None, None, stats[f"lo_{c}"], None, stats[f"hi_{c}"], None, stats[f"n_{c}"]))
    for c in ROBUST_COLUMNS:
        q = quart[c]
        out.append((c, "robust", None, None, q[0.25], q[0.5], q[0.75], None, stats[f"n_{c}"]))
    out.append(("response", "prior", None, None, None, None, None, stats["prior"], stats["fit_rows"]))
    return out, fit_encodings(rows, label)


def _scale(x: Column, center: float | None, lo: float | None, hi: float | None) -> Column:
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    span = hi - lo
    span = 1.0 if span == 0 else span
    base = lo if center is None else center
    return (x.cast("double") - F.lit(float(base))) / F.lit(float(span))


class _HasState(Params):
    unseen = Param(
        Params._dummy(),
        "unseen",
        "encoding of a null or unseen category: 'prior' (mean of all fit rows) or 'null'",
        typeConverter=TypeConverters.toString,
    )
    label = Param(Params._dummy(), "label", "label column", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(unseen="prior", label="response")


class FeatureState(Estimator, _HasState, MLWritable, MLReadable):
    """Fits min-max, robust and target-encoding state on labelled rows."""

    @keyword_only
    def __init__(self, *, unseen: str = "prior", label: str = "response"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FeatureStateModel":
        model = FeatureStateModel(*fit_state(dataset, self.getOrDefault(self.label)))
        model._set(unseen=self.getOrDefault(self.unseen), label=self.getOrDefault(self.label))
        return model

    def write(self):
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls):
        return DefaultParamsReader(cls)


class FeatureStateModel(Model, _HasState, MLWritable, MLReadable):
    """Applies the fitted state: replaces the raw columns by the six model features."""

    def __init__(self, statistics: list[tuple], encodings: DataFrame):
        super().__init__()
        self.statistics = statistics
        self.encodings = encodings

    def state(self, spark: SparkSession | None = None) -> DataFrame:
        spark = spark or SparkSession.active()
        return spark.createDataFrame(self.statistics, STATE_SCHEMA).coalesce(1).unionByName(self.encodings)

    def _row(self, feature: str, kind: str):
        for r in self.statistics:
            if r[0] == feature and r[1] == kind:
                return r
        return None

    def prior(self) -> float | None:
        r = self._row("response", "prior")
        return None if r is None else r[7]

    def scaled(self, column: str) -> Column:
        """The min-max or robust scaled expression of a numeric column."""
        x = F.col(column)
        r = self._row(column, "minmax")
        if r is not None:
            return _scale(x, None, r[4], r[6])
        r = self._row(column, "robust")
        return _scale(x, r[5], r[4], r[6])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        default = self.prior() if self.getOrDefault(self.unseen) == "prior" else None
        df = with_encoding(with_ratios(dataset), self.encodings, "policy_sales_channel", default)
        return df.withColumns(
            {
                "vehicle_damage": encode("vehicle_damage", DAMAGE_CODES).cast("double"),
                "age": self.scaled("age"),
                "annual_premium": self.scaled("annual_premium"),
                "anual_premium_per_age": self.scaled("anual_premium_per_age"),
                "premium_per_day": self.scaled("premium_per_day"),
            }
        )

    def write(self):
        return _StateWriter(self)

    @classmethod
    def read(cls):
        return _StateReader(cls)


class _StateWriter(MLWriter):
    def __init__(self, instance: FeatureStateModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.state(self.sparkSession).write.parquet(f"{path}/state")


class _StateReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> FeatureStateModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        state = self.sparkSession.read.schema(STATE_SCHEMA).parquet(f"{path}/state")
        statistics = [tuple(r) for r in state.where("kind <> 'target'").collect()]
        instance = self.cls(statistics, state.where("kind = 'target'"))
        DefaultParamsReader.getAndSetParams(instance, metadata)
        instance._resetUid(metadata["uid"])
        return instance
