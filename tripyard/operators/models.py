"""Models learned from yellow-cab trips with Spark MLlib.

Training and scoring are distributed MLlib pipelines; the fitted pipeline is
saved to a folder and loaded back for scoring, so a model trained once can
score later months without retraining. Missing numeric inputs become 0 plus a
"missing" indicator, so no row is dropped for a NULL feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.trips import seconds_between

# Inputs of the tip model: categorical texts and numbers.
TIP_CATEGORICAL = ("payment_type", "vendor_id", "rate_code_id", "pickup_hour")
TIP_NUMERIC = ("fare_amount", "trip_distance", "passenger_count")

# Inputs of the fare model.
FARE_NUMERIC = ("trip_distance", "duration")


def _numeric_features(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    out = df
    names = []
    for c in columns:
        out = out.withColumn(f"_{c}_v", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        out = out.withColumn(f"_{c}_missing", F.col(c).isNull().cast("double"))
        names += [f"_{c}_v", f"_{c}_missing"]
    return out, names


def tip_features(rows: DataFrame) -> DataFrame:
    """Canonical rows → tip-model inputs: ``tipped`` label and the raw feature columns."""
    return rows.filter(F.col("tip_amount").isNotNull()).select(
        "*",
        (F.col("tip_amount") > 0).cast("int").alias("tipped"),
        F.hour("pickup_datetime").cast("string").alias("pickup_hour"),
        F.col("rate_code_id").cast("string").alias("rate_code_key"),
    )


def fit_tip_model(train: DataFrame) -> PipelineModel:
    """Logistic regression of ``tipped`` on payment type, vendor, rate code, hour, fare, distance, passengers."""
    prepared, numeric = _numeric_features(train, TIP_NUMERIC)
    cats = [c if c != "rate_code_id" else "rate_code_key" for c in TIP_CATEGORICAL]
    # One indexer over all categorical columns: a single pass to learn every vocabulary.
    indexer = StringIndexer(inputCols=cats, outputCols=[f"_{c}_idx" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_idx" for c in cats], outputCols=[f"_{c}_oh" for c in cats], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"_{c}_oh" for c in cats] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="tipped", maxIter=50, regParam=1e-4)
    # The solver passes over the data many times: keep the prepared rows in memory (spilling to disk).
    prepared = prepared.select("tipped", *cats, *numeric).persist()
    try:
        return Pipeline(stages=[indexer, encoder, assembler, lr]).fit(prepared)
    finally:
        prepared.unpersist()


def score_tips(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows plus ``p_tip``: the model's probability that the trip records a tip."""
    prepared, _ = _numeric_features(rows, TIP_NUMERIC)
    scored = model.transform(prepared)
    return scored.withColumn("p_tip", vector_to_array(F.col("probability"))[1])


def fare_features(rows: DataFrame) -> DataFrame:
    """Rows with fare, distance and a non-negative duration (seconds from pickup to drop-off)."""
    with_duration = rows.withColumn("duration", seconds_between("pickup_datetime", "dropoff_datetime"))
    return with_duration.filter(
        F.col("fare_amount").isNotNull()
        & F.col("trip_distance").isNotNull()
        & F.col("duration").isNotNull()
        & (F.col("fare_amount") > 0)
        & (F.col("duration") >= 0)
    )


def fit_fare_model(train: DataFrame) -> PipelineModel:
    """Linear regression of fare on distance and duration only: a metered tariff is linear in both."""
    assembler = VectorAssembler(inputCols=list(FARE_NUMERIC), outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="fare_amount", solver="normal")
    return Pipeline(stages=[assembler, lr]).fit(train)


def score_fares(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumnRenamed("prediction", "predicted_fare")


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Persist a fitted pipeline and load it back, as a later scoring job would."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
