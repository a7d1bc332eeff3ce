"""Forecast of late arrivals from what is known before departure."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("airline", "month", "dep_hour")


def late_counts(flights: DataFrame) -> DataFrame:
    """Flights and late arrivals per carrier code, month and scheduled hour, of cleaned flights that arrived as planned."""
    arrived = flights.where((F.col("cancelled") == 0) & (F.col("diverted") == 0))
    return arrived.groupBy(*FEATURES).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("arrival_delay") > 15).alias("late")
    )


def learn_late_arrivals(counts: DataFrame, path: str) -> None:
    """Fit the probability of a late arrival on :func:`late_counts` and store the model at ``path``.

    A logistic regression with one effect per carrier, month and hour.  It reads weighted
    counts, so its cost does not grow with the flights.  Values that it has not
    seen have an effect of zero.  Needs at least one flight.
    """
    outcomes = F.inline(
        F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("late").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("flights") - F.col("late")).cast("double").alias("weight")),
        )
    )
    rows = counts.select(*FEATURES, outcomes).where(F.col("weight") > 0)
    numbers, effects = [f"{c}_number" for c in FEATURES], [f"{c}_effect" for c in FEATURES]
    steps = [
        StringIndexer(inputCols=list(FEATURES), outputCols=numbers, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbers, outputCols=effects, dropLast=False),
        VectorAssembler(inputCols=effects, outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50),
    ]
    Pipeline(stages=steps).fit(rows).write().save(path)


def forecast_late_arrivals(counts: DataFrame, path: str) -> DataFrame:
    """Add ``expected_late``, by the model stored at ``path``, to :func:`late_counts`."""
    chance = vector_to_array("probability")[1]
    scored = PipelineModel.load(path).transform(counts)
    return scored.select(*FEATURES, "flights", "late", (F.col("flights") * chance).alias("expected_late"))
