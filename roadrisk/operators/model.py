"""Accident-risk model: features, reproducible hold-out split, random forest,
evaluation and 0-100 risk scores.

The model works on county-grain rows (one per matched county), a table bounded
by the number of counties however large the accident data grows. Trees are grown,
and predict, in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.operators import forest
from roadrisk.operators.ranking import minmax_score, rank_all

# Model inputs, in order: seven county means and the adult population.
FEATURE_NAMES = (
    "avg_severity",
    "avg_distance_mi",
    "avg_temperature_f",
    "avg_visibility_mi",
    "avg_precipitation_in",
    "night_share",
    "weekend_share",
    "adult_population",
)
LABEL = "accidents_per_1000"

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5
NUM_TREES = 200
# Levels of splits that a tree may have; leaves are pure long before.
MAX_DEPTH = 30
# Parts that the thresholds of a feature cut its values into: 64 quantiles keep splits
# fine-grained at any number of rows.
MAX_BINS = 64
# Training rows per partition, and the most partitions, while they are few.
TRAIN_ROWS_PER_PARTITION = 400
MOST_TRAIN_PARTITIONS = 8


def training_partitions(rows: int) -> int:
    """Partitions that ``rows`` training rows are laid out in."""
    return min(math.ceil(rows / TRAIN_ROWS_PER_PARTITION), MOST_TRAIN_PARTITIONS)


def feature_vectors(rates: DataFrame, names: Sequence[str] = FEATURE_NAMES, carry: Sequence[str] = ()) -> DataFrame:
    """(state, county, features array<double>, label) for every rate row whose
    features are all present. ``carry`` names further columns to keep."""
    present = F.lit(True)
    for n in names:
        present = present & F.col(n).isNotNull() & ~F.isnan(n)
    return rates.where(present).select(
        "state",
        "county",
        F.array(*[F.col(n).cast("double") for n in names]).alias("features"),
        F.col(LABEL).alias("label"),
        *carry,
    )


def _with_seeded_key(fv: DataFrame, seed: int) -> DataFrame:
    """Rows with a unique key (``_h``, ``_dup``) whose order is random but fixed by
    the seed and the row's content."""
    # Hash only exact content: means carry summation-order noise in their
    # last bits, which would make the choice depend on partitioning. State,
    # county and the population (a sum of whole counts) identify a row up to
    # exact copies.
    content = F.concat_ws(
        "\u0001",
        F.lit(str(seed)),
        F.col("state"),
        F.col("county"),
        F.col("features")[len(FEATURE_NAMES) - 1].cast("string"),
    )
    keyed = fv.withColumn("_h", F.sha2(content, 256))
    return keyed.withColumn("_dup", F.row_number().over(Window.partitionBy("_h").orderBy("_h")))


def holdout_split(fv: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Input rows with ``is_test``: exactly ceil(test_fraction * n) rows held out.

    The held-out rows are those with the smallest seeded hash of their key
    (state, county, adult population), so the choice depends on the data and
    the seed only, never on row order or partitioning, and favours no state,
    county or value. Rows with the same key are told apart by their number
    within that group.
    """
    k = math.ceil(test_fraction * fv.count())
    keyed = _with_seeded_key(fv, seed)
    chosen = (
        keyed.orderBy("_h", "_dup").limit(k).select("_h", "_dup", F.lit(True).alias("is_test"))
    )
    return keyed.join(chosen, ["_h", "_dup"], "left").select(
        *fv.columns,
        F.coalesce("is_test", F.lit(False)).alias("is_test"),
    )


def cross_validation_folds(fv: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Input rows with ``fold`` (from 1), dealt out in the order of their seeded
    keys, so that fold sizes differ by one row at most. Fewer rows than folds give
    one fold per row."""
    n = fv.count()
    if n < 2:
        raise ValueError("cross-validation needs two rows at least: too few counties matched a population row")
    ranked = rank_all(_with_seeded_key(fv, seed), [F.asc("_h"), F.asc("_dup")], fv.columns)
    return ranked.select(*fv.columns, (F.col("rank") % min(folds, n) + 1).cast("int").alias("fold"))


# Features enter the forest rounded to this many decimals. County means carry
# summation-order noise in their last bits; rounding removes it, so the same
# data gives the same forest whatever its partitioning upstream.
MODEL_DECIMALS = 9


def _rounded(df: DataFrame) -> DataFrame:
    return df.withColumn("features", F.transform("features", lambda x: F.round(x, MODEL_DECIMALS)))


def fit_forest(
    train: DataFrame,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
) -> forest.Forest:
    """Fit a bootstrap regression forest considering every feature at each
    split. Rows without a label teach nothing. Raises ValueError when there are no
    training rows."""
    train = train.where(F.col("label").isNotNull())
    n = train.count()
    if n == 0:
        raise ValueError("no training rows: no county matched a population row")
    return forest.fit(_rounded(train), n, num_trees, max_depth, max_bins, seed, training_partitions(n))


def feature_importance(
    spark: SparkSession, model: forest.Forest, names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Impurity-based importance per feature (sums to 1 unless no split was
    made), highest first."""
    values = model.featureImportances.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(names, values)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(
        F.desc("importance"), "feature"
    )


def predict(model: forest.Forest, fv: DataFrame) -> DataFrame:
    """Rows of ``fv`` with ``prediction``."""
    exact = fv.withColumn("_exact", F.col("features"))
    return model.predict(_rounded(exact)).withColumn("features", F.col("_exact")).drop("_exact")


def holdout_metrics(model: forest.Forest, split: DataFrame) -> DataFrame:
    """n_train, n_test, r2 and mae of the held-out rows.

    r2 is 1 - SSres / SStot; with equal test labels it is 1 for perfect
    predictions and 0 otherwise; null below two test rows.
    """
    scored = predict(model, split)
    err = F.col("label") - F.col("prediction")
    test = F.col("is_test")
    agg = scored.agg(
        F.count_if(~test).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.sum(F.when(test, err * err)).alias("_ssres"),
        F.var_pop(F.when(test, F.col("label"))).alias("_var"),
        F.avg(F.when(test, F.abs(err))).alias("mae"),
    )
    sstot = F.col("_var") * F.col("n_test")
    r2 = (
        F.when(F.col("n_test") < 2, F.lit(None).cast("double"))
        .when(sstot == 0, F.when(F.col("_ssres") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_ssres") / sstot)
    )
    return agg.select("n_train", "n_test", r2.alias("r2"), "mae")


def risk_scores(model: forest.Forest, fv: DataFrame) -> DataFrame:
    """Predicted rate for every row and a 0-100 min-max risk score over the
    rows given."""
    scored = predict(model, fv).select(
        "state",
        "county",
        F.col("features")[len(FEATURE_NAMES) - 1].alias("adult_population"),
        F.col("label").alias("accidents_per_1000"),
        F.col("prediction").alias("predicted_rate"),
    )
    return minmax_score(scored, "predicted_rate", "risk_score")


def year_pairs(by_year: DataFrame) -> DataFrame:
    """Feature vectors of one year with the rate of the next as label: counties
    with exactly one rate row in both. ``year`` is that of the label and
    ``last_rate`` the rate of the year before."""
    place = ["state", "county"]
    once = by_year.withColumn("_rows", F.count("*").over(Window.partitionBy("year", *place))).where("_rows = 1").drop("_rows")
    ahead = once.select((F.col("year") - 1).alias("year"), *place, F.col(LABEL).alias("_next"))
    pairs = once.join(ahead, ["year", *place]).withColumns({"year": F.col("year") + 1, "last_rate": F.col(LABEL), LABEL: F.col("_next")})
    return feature_vectors(pairs, carry=("year", "last_rate"))
