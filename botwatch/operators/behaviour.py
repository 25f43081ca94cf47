"""A learnt score of how bot-like an address behaves.

The score looks at how an address browses, not at how much: a bot that
stays under the rate limit still clicks, hops between categories and keeps
its pace like other bots.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.timecols import floor_to
from botwatch.settings import CLICK

FEATURES = ["busiest", "pace", "click_share", "spread", "per_hour"]


def features(archive: DataFrame) -> DataFrame:
    """Traits of each address's traffic, with its number of events and whether any is flagged.

    Events are totalled per address, ten seconds and category, so that a
    busy address is spread over many groups.  Traits: the most events in
    ten seconds, the mean over the active ones, the share of clicks, the
    categories seen, and events per active hour.
    """
    cells = (archive.groupBy("ip", floor_to("time", 10).alias("slot"), "category_id")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("type") == CLICK).alias("clicks"),
                  F.coalesce(F.bool_or("is_bot"), F.lit(False)).alias("flagged")))
    slots = (cells.groupBy("ip", "slot")
             .agg(F.sum("n").alias("n"), F.sum("clicks").alias("clicks"), F.bool_or("flagged").alias("flagged")))
    hours = (slots.groupBy("ip", floor_to("slot", 3600).alias("hour"))
             .agg(F.sum("n").alias("n"), F.sum("clicks").alias("clicks"), F.max("n").alias("busiest"),
                  F.count(F.lit(1)).alias("slots"), F.bool_or("flagged").alias("flagged")))
    seen = (cells.where(F.col("category_id").isNotNull()).groupBy("ip", "category_id").agg(F.lit(1))
            .groupBy("ip").agg(F.count(F.lit(1)).alias("categories")))
    total = hours.groupBy("ip").agg(
        F.sum("n").alias("events"), F.sum("clicks").alias("clicks"), F.max("busiest").alias("busiest"),
        F.sum("slots").alias("slots"), F.count(F.lit(1)).alias("hours"), F.bool_or("flagged").alias("flagged"))
    return total.join(seen, "ip", "left").select(
        "ip", "events", "flagged", F.log1p("busiest").alias("busiest"),
        F.log(F.col("events") / F.col("slots")).alias("pace"), (F.col("clicks") / F.col("events")).alias("click_share"),
        F.log1p(F.coalesce("categories", F.lit(0))).alias("spread"),
        F.log(F.col("events") / F.col("hours")).alias("per_hour"))


def learn(archive: DataFrame, path: str) -> None:
    """Fit the model on labelled archive rows and save it at ``path``.

    An address counts as a bot if any of its rows is flagged.  Without any
    rows, the model is that of one quiet address that is no bot.
    """
    labelled = features(archive).select(*FEATURES, F.col("flagged").cast("double").alias("label"))
    if labelled.isEmpty():
        labelled = archive.sparkSession.range(1).select(
            *(F.lit(0.0).alias(c) for c in FEATURES), F.lit(0.0).alias("label"))
    Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="traits"),
                     StandardScaler(inputCol="traits", outputCol="scaled", withMean=True),
                     LogisticRegression(featuresCol="scaled", regParam=0.01)]).fit(labelled).save(path)


def score(archive: DataFrame, path: str) -> DataFrame:
    """Score the addresses of archive rows with the model at ``path``: ``ip, events, flagged, score``."""
    scored = PipelineModel.load(path).transform(features(archive))
    return scored.select("ip", "events", "flagged", F.element_at(vector_to_array("probability"), 2).alias("score"))
