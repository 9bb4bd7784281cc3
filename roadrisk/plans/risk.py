"""Risk-model queries: features, hold-out split, forest fit, evaluation,
risk scores and the ranked reports.

Each query builds the county rate table once. The last forest is kept and
reused only for training rows with the same checksum (training is deterministic,
so a reused model equals a refitted one).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators import model as m
from roadrisk.operators import severity
from roadrisk.operators.forest import Forest
from roadrisk.operators.ranking import rank_all, safest_by_rate, top_by_rate
from roadrisk.plans import inputs
from roadrisk.operators.lineage import materialize
from roadrisk.plans.rates import county_rates_by_year
from roadrisk.plans.sql_parts import RATES_CTE, with_ctes
from roadrisk.plans.storage import new_work_dir

#: By application and forest settings: the checksum of the training rows, and the model.
_models: dict[tuple, tuple[tuple, Forest]] = {}


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight county features and the rate label, all years."""
    return m.feature_vectors(inputs.rate_table(spark, data_dir))


FEATURE_VECTORS_SQL = with_ctes(
    RATES_CTE,
    "SELECT state, county, [avg_severity, avg_distance_mi, avg_temperature_f, avg_visibility_mi, "
    "avg_precipitation_in, night_share, weekend_share, adult_population]::DOUBLE[] AS features, "
    "accidents_per_1000 AS label FROM rates WHERE avg_severity IS NOT NULL AND avg_distance_mi IS NOT NULL "
    "AND avg_temperature_f IS NOT NULL AND avg_visibility_mi IS NOT NULL "
    "AND avg_precipitation_in IS NOT NULL AND night_share IS NOT NULL AND weekend_share IS NOT NULL "
    "AND adult_population IS NOT NULL",
)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rows with is_test: a fifth held out, seeded and order-free."""
    return _split_with_features(spark, data_dir).select("state", "county", "label", "is_test")


def _split_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    # The split counts its input first; the county table is materialized, so
    # that count does not recompute the accident aggregation.
    return m.holdout_split(feature_vectors(spark, data_dir))


def _checksum(training: DataFrame) -> tuple:
    features = F.transform("features", lambda x: F.round(x, m.MODEL_DECIMALS))
    row_hash = F.xxhash64("state", "county", "label", features)
    return tuple(training.agg(F.count("*"), F.sum(row_hash.cast("decimal(20,0)")), F.bit_xor(row_hash)).first())


def fitted_model(split: DataFrame, **forest) -> Forest:
    """The forest trained on the training rows of a materialized hold-out split."""
    training = split.where(~F.col("is_test"))
    key = (split.sparkSession.sparkContext.applicationId, tuple(sorted(forest.items())))
    checksum = _checksum(training)
    if _models.get(key, (None,))[0] != checksum:
        _models[key] = (checksum, m.fit_forest(training, **forest))
    return _models[key][1]


def _model_of(vectors: DataFrame) -> Forest:
    # The forest makes several passes over its input before growing trees;
    # a materialized split keeps them from re-deriving the hash choice.
    return fitted_model(materialize(m.holdout_split(vectors)))


def risk_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-based importance of each feature in the fitted forest."""
    return m.feature_importance(spark, _model_of(feature_vectors(spark, data_dir)))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 and MAE of the forest on the held-out counties."""
    split = materialize(_split_with_features(spark, data_dir))
    return m.holdout_metrics(fitted_model(split), split)


def _scores(rates: DataFrame) -> DataFrame:
    vectors = m.feature_vectors(rates)
    return m.risk_scores(_model_of(vectors), vectors)


def county_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rate and 0-100 risk score for every county row.

    Predictions feed both the score range and the rows; both read the
    checkpointed county table."""
    return _scores(inputs.rate_table(spark, data_dir))


def county_risk_scores_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """2020 county features scored by the all-years forest, rescaled on 2020."""
    model = _model_of(feature_vectors(spark, data_dir))
    fv_2020 = m.feature_vectors(inputs.rate_table(spark, data_dir, inputs.FOCUS_YEAR))
    return m.risk_scores(model, fv_2020)


def county_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored county ranked by risk score, highest first."""
    scores = county_risk_scores(spark, data_dir)
    order = [F.desc("risk_score"), F.asc("state"), F.asc("county"), F.asc("adult_population")]
    return rank_all(scores, order, ("state", "county", "accidents_per_1000", "risk_score"))


def _with_scores(ranked: DataFrame, scores: DataFrame) -> DataFrame:
    one_score = scores.groupBy("state", "county", "adult_population").agg(
        F.max("risk_score").alias("risk_score")
    )
    return (
        ranked.join(one_score, ["state", "county", "adult_population"], "left")
        .select(
            "rank", "state", "county", "total_accidents", "adult_population",
            "accidents_per_1000", "risk_score",
        )
        .orderBy("rank")
    )


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-rate counties with their model risk scores."""
    rates = inputs.rate_table(spark, data_dir)
    return _with_scores(top_by_rate(rates), _scores(rates))


def risk_safest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 lowest-rate counties with their model risk scores."""
    rates = inputs.rate_table(spark, data_dir)
    return _with_scores(safest_by_rate(rates), _scores(rates))


def risk_model_folds(spark: SparkSession, data_dir: str, **forest) -> DataFrame:
    """R2 and MAE of forests that are each tested on one of five parts of the
    counties, to see how much the single hold-out figure depends on its split."""
    split = materialize(m.cross_validation_folds(feature_vectors(spark, data_dir)))
    tested = []
    for fold in range(1, split.agg(F.max("fold")).first()[0] + 1):
        own = split.withColumn("is_test", F.col("fold") == fold)
        metrics = m.holdout_metrics(m.fit_forest(own.where("not is_test"), **forest), own)
        tested.append(metrics.select(F.lit(fold).alias("fold"), "*"))
    return reduce(DataFrame.unionByName, tested)


def risk_forecast_backtest(spark: SparkSession, data_dir: str, **forest) -> DataFrame:
    """How well a forest fitted on all earlier years predicts the next year's
    rates, beside repeating this year's. The last year may be incomplete and is
    left out."""
    rates = materialize(county_rates_by_year(spark, data_dir))
    last = rates.agg(F.max("year")).first()[0]
    pairs = materialize(m.year_pairs(rates.where(F.col("year") < F.lit(last))))
    years = [row["year"] for row in pairs.select("year").distinct().orderBy("year").collect()]
    schema = "year int, n_train bigint, n_test bigint, r2 double, mae double, naive_mae double"
    tested = [spark.createDataFrame([], schema)]
    for year in years[1:]:
        known = pairs.where(F.col("year") <= year).withColumn("is_test", F.col("year") == year)
        metrics = m.holdout_metrics(m.fit_forest(known.where("not is_test"), **forest), known)
        naive = known.where("is_test").agg(F.avg(F.abs(F.col("label") - F.col("last_rate"))).alias("naive_mae"))
        tested.append(metrics.select(F.lit(year).cast("int").alias("year"), "*").join(naive))
    return reduce(DataFrame.unionByName, tested)


def severity_model(spark: SparkSession, data_dir: str, until: dt.datetime = dt.datetime(2022, 1, 1)) -> DataFrame:
    """How well a classifier of severe accidents does on accidents after its
    training period. The fitted model is saved in the application's work folder."""
    train, test = severity.split_by_start(inputs.clean(spark, data_dir), until)
    model = severity.fit_severity(train)
    model.write().save(new_work_dir(spark, "severity-model"))
    return severity.severity_metrics(severity.severe_chances(model, test), train)
