"""Which accidents turn out severe: a classifier on accident rows and its test.

A logistic regression on categories: places, hours, weekdays, and ranges of the
measures, so that any hour or range can have an effect of its own. It reads all
training rows; what the driver holds is one weight per category."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.operators.lineage import materialize

SEVERE_FROM = 3
PLACE, TIMES = "state", ("hour", "day_of_week")
MEASURES = ("start_lat", "start_lng", "temperature_f", "visibility_mi", "precipitation_in")
#: Ranges of each measure, with about equally many training rows.
RANGES = 20
#: Keeps rare categories from following chance.
PENALTY = 0.01
LEAST_CHANCE = 1e-15


def _inputs(clean: DataFrame) -> DataFrame:
    severe = (F.col("severity") >= SEVERE_FROM).cast("double")
    return clean.select(PLACE, *TIMES, *MEASURES, severe.alias("severe"))


def fit_severity(train: DataFrame) -> PipelineModel:
    """Fits the classifier on clean accident rows; without any it raises ValueError."""
    if train.isEmpty():
        raise ValueError("no accident starts in the training period")
    ranges = [f"{c}_range" for c in MEASURES]
    numbers = [f"{PLACE}_number", *TIMES, *ranges]
    stages = [
        StringIndexer(inputCol=PLACE, outputCol=f"{PLACE}_number", handleInvalid="keep"),
        QuantileDiscretizer(inputCols=list(MEASURES), outputCols=ranges, numBuckets=RANGES, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbers, outputCols=[f"{c}_vector" for c in numbers], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_vector" for c in numbers], outputCol="features"),
        LogisticRegression(labelCol="severe", regParam=PENALTY, standardization=False),
    ]
    return Pipeline(stages=stages).fit(_inputs(train))


def severe_chances(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """``severe`` (0 or 1) and ``chance``, the model's probability of it, per row."""
    return model.transform(_inputs(clean)).select("severe", vector_to_array("probability")[1].alias("chance"))


def _with_rows_below(by_chance: DataFrame) -> DataFrame:
    """Adds how many other rows have a smaller chance. The table is sorted across
    partitions, and each partition starts from the sum of those before it."""
    ranged = materialize(by_chance.orderBy("chance").withColumn("part", F.spark_partition_id()))
    before = lambda w: F.coalesce(F.sum("other").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per partition, so this window stays small.
    starts = ranged.groupBy("part").agg(F.sum("other").alias("other")).select("part", before(Window.orderBy("part")).alias("start"))
    below = F.col("start") + before(Window.partitionBy("part").orderBy("chance"))
    return ranged.join(F.broadcast(starts), "part").withColumn("below", below)


def severity_metrics(scored: DataFrame, train: DataFrame) -> DataFrame:
    """One row on scored test rows: ``n_train``, ``n_test``, ``severe_share``,
    ``auc`` (exact, ties count half), ``log_loss`` and ``base_log_loss``, that of
    giving each test row the severe share of the training rows."""
    by_chance = scored.groupBy("chance").agg(F.count_if(F.col("severe") == 1).alias("severe"), F.count_if(F.col("severe") == 0).alias("other"))
    loss = lambda severe, other, p: -severe * F.ln(F.greatest(p, F.lit(LEAST_CHANCE))) - other * F.ln(F.greatest(1 - p, F.lit(LEAST_CHANCE)))
    sums = _with_rows_below(by_chance).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("severe", "other")),
        F.sum(F.col("severe") * (F.col("below") + F.col("other") / 2)).alias("won"), F.sum(loss(F.col("severe"), F.col("other"), F.col("chance"))).alias("loss"),
    )
    trained = train.agg(F.count("*").alias("n_train"), F.avg((F.col("severity") >= SEVERE_FROM).cast("double")).alias("share"))
    n = F.col("severe") + F.col("other")
    return trained.join(sums).select(
        "n_train", n.alias("n_test"), F.try_divide("severe", n).alias("severe_share"), F.try_divide("won", F.col("severe") * F.col("other")).alias("auc"),
        F.try_divide("loss", n).alias("log_loss"), F.try_divide(loss(F.col("severe"), F.col("other"), F.col("share")), n).alias("base_log_loss"),
    )


def split_by_start(clean: DataFrame, until: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Accidents that start before a time, and the later ones."""
    early = F.col("start_time") < F.lit(until).cast("timestamp_ntz")
    return clean.where(early), clean.where(~early)
