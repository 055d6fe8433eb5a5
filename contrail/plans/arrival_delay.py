"""Predicts at departure how late a flight will arrive, by a linear regression on earlier years."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import new_run_folder
from contrail.sources.tables import read_source

log = logging.getLogger(__name__)

KEYS = ("AirlineKey", "OriginAirportKey", "DestAirportKey", "Month", "Hour")
MEASURES = ("Delay", "Early", "Thousand")
REGULARIZATION = 0.1


class Errors(NamedTuple):
    """Mean absolute errors in minutes: of the predictions, and of always predicting the median."""

    predicted: float | None
    median: float | None


def known_at_departure(fact: DataFrame) -> DataFrame:
    """``fact`` with what the model reads: keys as text, and measures without nulls.

    Early and late departures have slopes of their own.  Nothing here depends on the arrival.
    """
    delay = F.coalesce(F.col("DepartureDelay"), F.lit(0)).cast("double")
    return fact.withColumns({
        **{name: F.coalesce(F.col(name).cast("string"), F.lit("none")) for name in KEYS if name in fact.columns},
        "Month": F.coalesce((F.col("DateKey") / 100 % 100).cast("int").cast("string"), F.lit("none")),
        "Hour": F.coalesce(F.substring("DepartureTime", 1, 2), F.lit("none")),
        "Delay": F.greatest(delay, F.lit(0.0)), "Early": F.least(delay, F.lit(0.0)),
        "Thousand": F.coalesce(F.col("Distance"), F.lit(0)) / 1000.0,
    })


def learn_arrival_delay(fact: DataFrame) -> PipelineModel:
    """A regression of ``ArrivalDelay``; keys that it never saw get no effect of their own."""
    indexed, encoded = [f"{name}Index" for name in KEYS], [f"{name}Vector" for name in KEYS]
    stages = [
        StringIndexer(inputCols=list(KEYS), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*MEASURES, *encoded], outputCol="features"),
        LinearRegression(labelCol="ArrivalDelay", regParam=REGULARIZATION, predictionCol="PredictedDelay"),
    ]
    return Pipeline(stages=stages).fit(known_at_departure(fact.where("not CancelledFlag and ArrivalDelay is not null")))


def predict_arrival_delay(fact: DataFrame, path: str) -> tuple[DataFrame, Errors]:
    """Learns from all years but the last and predicts every flight of the last year that has left.

    The model is saved under ``<path>/model`` and the predictions under
    ``<path>/predictions``.  Returns (FlightID, PredictedDelay) and the errors
    against the arrivals that are known.  With a single year there is nothing to
    learn from, and predictions are the departure delay.
    """
    last = fact.agg(F.max("SourceYear")).first()[0]
    earlier = fact.where(F.col("SourceYear") < F.lit(last)).where("not CancelledFlag and ArrivalDelay is not null")
    flights = fact.where((F.col("SourceYear") == F.lit(last)) & ~F.col("CancelledFlag") & F.col("DepartureDelay").isNotNull())
    median = earlier.agg(F.median("ArrivalDelay")).first()[0]
    if median is None:
        predicted = flights.withColumn("PredictedDelay", F.col("DepartureDelay").cast("double"))
    else:
        learn_arrival_delay(earlier).write().save(f"{path}/model")
        predicted = PipelineModel.load(f"{path}/model").transform(known_at_departure(flights))
    predicted.select("FlightID", "PredictedDelay", "ArrivalDelay").write.parquet(f"{path}/predictions")
    saved = fact.sparkSession.read.parquet(f"{path}/predictions")
    errors = Errors(*saved.agg(F.avg(F.abs(F.col("PredictedDelay") - F.col("ArrivalDelay"))),
                               F.avg(F.abs(F.col("ArrivalDelay") - F.lit(median)))).first())
    log.info("mean absolute error: %s minutes; of the median: %s", *errors)
    return saved.select("FlightID", "PredictedDelay"), errors


def run_predict_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted arrival delays of the last year in the fact table of ``folder``."""
    return predict_arrival_delay(read_source(spark, folder, "fact_flight"), new_run_folder(spark, "arrival-delay"))[0]
