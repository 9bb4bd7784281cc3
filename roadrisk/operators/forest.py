"""A regression forest whose trees grow in parallel.

Every tree has its own bootstrap sample. Features enter as the number of the
candidate threshold below them, so equal rows of a sample become one with a weight.
A node with more rows than one task should hold is split by all tasks together, from
sums per feature and threshold; what lies below a smaller node is grown by one task.
Both choose the same splits, so the size of a task does not change the forest."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.operators.lineage import materialize
from roadrisk.operators.ranking import rank_all

# Python workers get these functions by value, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Different rows of a node below which one task grows everything. They take about
#: 200 bytes each.
ROWS_PER_NODE = 1_000_000
#: Rows that a task predicts at once.
ROWS_PER_TASK = 50_000
#: Tasks that all trees are dealt to while each of their nodes fits a task.
FEWEST_TASKS = 64
#: Values up to which groups are summed as one table, padded to the longest group.
_SMALL_TABLE = 1 << 17
#: A split has to lower the squared error by more than rounding does.
_ROUNDING = 1e-12
_NODES = "feature array<smallint>, cut array<smallint>, child array<int>, value array<double>"


def _tasks(trees: int, rows: int) -> int:
    return min(trees, FEWEST_TASKS * math.ceil(rows / ROWS_PER_TASK))


def _numbered(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different ``values``, all below ``size``, in order, and the place of each value among them."""
    held, places = np.zeros(size, dtype=bool), np.empty(size, dtype=np.int32)
    held[values] = True
    different = np.flatnonzero(held)
    places[different] = np.arange(len(different))
    return different, places[values]


def _running_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the values from the start of their group up to each. Groups are summed
    apart, so that a small one next to a large one loses no digits."""
    ends = np.append(starts[1:], len(values))
    if len(starts) * (longest := int((ends - starts).max())) <= _SMALL_TABLE:
        held = np.arange(longest) < (ends - starts)[:, None]
        table = np.zeros(held.shape)
        table[held] = values
        return table.cumsum(axis=1)[held]
    values, at = values.copy(), starts + 1
    while (inside := at < ends).any():
        at, ends = at[inside], ends[inside]
        values[at] += values[at - 1]
        at = at + 1
    return values


def grow(codes: np.ndarray, n: np.ndarray, total: np.ndarray, bins: int, levels: int) -> tuple[np.ndarray, ...]:
    """The nodes below one node, level by level: feature (-1 for a leaf), the last code
    that goes left, the left child (the right one follows it), mean label and gain.
    Rows have ``codes``, a weight ``n`` and the ``total`` of their labels."""
    rows, place, width, first, grown = np.arange(len(n)), np.zeros(len(n), dtype=np.int64), 1, 0, []
    while width:
        weight, sums = np.bincount(place, n[rows], width), np.bincount(place, total[rows], width)
        best, feature, cut = np.zeros(width), np.zeros(width, dtype=np.int64), np.zeros(width, dtype=np.int64)
        for number in range(codes.shape[1] if levels else 0):
            cells, cell = _numbered(place * bins + codes[rows, number], width * bins)
            node = cells // bins
            starts = np.searchsorted(node, np.arange(width))
            left_n, left = (_running_sums(np.bincount(cell, v[rows], len(cells)), starts) for v in (n, total))
            right_n, right = weight[node] - left_n, sums[node] - left
            explained = np.where(right_n > 0, left * left / left_n + right * right / np.maximum(right_n, 1), 0)
            most = np.maximum.reduceat(explained, starts)
            at = np.minimum.reduceat(np.where(explained == most[node], cells % bins, bins), starts)
            better = most > best
            best[better], feature[better], cut[better] = most[better], number, at[better]
        whole = sums * sums / weight
        split = best > whole * (1 + _ROUNDING)
        child = 2 * (np.cumsum(split) - 1)
        grown.append((np.where(split, feature, -1), cut, np.where(split, first + width + child, 0), sums / weight, np.where(split, best - whole, 0.0)))
        stay = split[place]
        rows, place = rows[stay], place[stay]
        place = child[place] + (codes[rows, feature[place]] > cut[place])
        first, width, levels = first + width, 2 * int(split.sum()), levels - 1
    return tuple(np.concatenate(column) for column in zip(*grown, strict=True))


def leaf_values(codes: np.ndarray, feature: np.ndarray, cut: np.ndarray, child: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row of ``codes`` comes to."""
    at, rows = np.zeros(len(codes), dtype=np.int64), np.arange(len(codes))
    while (inner := feature[at] >= 0).any():
        at = np.where(inner, child[at] + (codes[rows, feature[at]] > cut[at]), at)
    return value[at]


def _thresholds(rows: DataFrame, bins: int) -> list[list[float]]:
    """Per feature, the middles between its values if they are few, else its quantiles."""
    values = materialize(rows.select(F.posexplode("features").alias("feature", "value")).groupBy("feature", "value").agg(F.count("*").alias("n")))
    spread = values.groupBy("feature").agg(F.count("*").alias("different"), F.percentile("value", [i / bins for i in range(1, bins)], F.col("n")).alias("cuts"))
    found = {r["feature"]: r for r in spread.collect()}
    few = [f for f, r in found.items() if r["different"] <= bins]
    listed = {f: [] for f in few}
    for row in values.where(F.col("feature").isin(few)).orderBy("feature", "value").collect() if few else []:
        listed[row["feature"]].append(row["value"])
    middles = lambda v: [(a + b) / 2 for a, b in zip(v, v[1:])]
    return [middles(listed[f]) if f in listed else sorted(set(found[f]["cuts"])) for f in sorted(found)]


def _codes(thresholds: list[list[float]]) -> Column:
    """How many thresholds lie below each feature."""
    below = "cast(size(filter(cast(array({}) AS array<double>), c -> c < features[{}])) AS smallint)"
    return F.expr(f"array({', '.join(below.format(', '.join(f'{c!r}D' for c in cuts), i) for i, cuts in enumerate(thresholds))})").alias("codes")


def _bootstrap(rows: DataFrame, n: int, trees: int, seed: int) -> DataFrame:
    """``n`` draws with replacement for each tree; equal ones are one row. Labels are
    summed as decimals, whose sum does not depend on the order."""
    draws = rows.sparkSession.range(trees * n).select(F.floor(F.col("id") / n).alias("tree"), (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)) + 1).cast("int").alias("rank"))
    drawn = draws.join(F.broadcast(rows) if n <= ROWS_PER_TASK else rows, "rank").repartition(_tasks(trees, n), "tree")
    sums = F.count("*").cast("double").alias("n"), F.sum(F.col("label").cast("decimal(28,12)")).cast("double").alias("total")
    return drawn.groupBy("tree", F.lit(1).cast("bigint").alias("node"), "codes").agg(*sums)


def _best_splits(rows: DataFrame) -> DataFrame:
    """``feature``, ``cut`` and ``gain`` of the best split of each node that has one."""
    node = ["tree", "node"]
    cells = rows.select(*node, F.posexplode("codes").alias("feature", "cut"), "n", "total").groupBy(*node, "feature", "cut").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    whole = Window.partitionBy(*node, "feature")
    below = whole.orderBy("cut").rowsBetween(Window.unboundedPreceding, 0)
    sums = cells.select(*node, "feature", "cut", *(F.sum(c).over(w).alias(f"{c}_{name}") for c in ("n", "total") for name, w in (("left", below), ("all", whole)))).where("n_left < n_all")
    square = lambda total, n: total * total / n
    right = square(F.col("total_all") - F.col("total_left"), F.col("n_all") - F.col("n_left"))
    explained, before = square(F.col("total_left"), F.col("n_left")) + right, square(F.col("total_all"), F.col("n_all"))
    useful = sums.withColumns({"explained": explained, "gain": explained - before}).where(explained > before * (1 + _ROUNDING))
    best = useful.groupBy(*node).agg(F.max_by(F.struct("feature", "cut", "gain"), F.struct("explained", -F.col("feature"), -F.col("cut"))).alias("best"))
    return best.select(*node, "best.*")


def _moved(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Rows at the nodes of ``splits`` go on to a child; others stay. The children of
    node k are 2k and 2k+1."""
    found = rows.join(splits.select("tree", "node", "feature", "cut"), ["tree", "node"], "left")
    right = F.get("codes", F.col("feature")) > F.col("cut")
    return found.withColumn("node", F.when(F.col("cut").isNull(), F.col("node")).otherwise(2 * F.col("node") + right.cast("int"))).select(*rows.columns)


@dataclass(frozen=True)
class Forest:
    """``splits``, one table per level, lead to the nodes of ``branches``, which hold all that is below them."""

    thresholds: list[list[float]]
    splits: list[DataFrame]
    branches: DataFrame
    trees: int
    featureImportances: DenseVector

    def save(self, path: str) -> None:
        """Writes the forest as tables."""
        spark = self.branches.sparkSession
        about = spark.createDataFrame([(self.thresholds, self.trees, len(self.splits), self.featureImportances.toArray().tolist())], "thresholds array<array<double>>, trees int, levels int, importances array<double>")
        for name, table in {"about": about, "branches": self.branches, **{f"splits_{i}": s for i, s in enumerate(self.splits)}}.items():
            table.write.mode("overwrite").parquet(f"{path}/{name}")

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``, the mean of the trees. Rows with equal codes
        are predicted once."""

        def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    codes = batch.column("rows")[i].values
                    table = codes.flatten().to_numpy().reshape(len(codes), -1)
                    values = leaf_values(table, *(batch.column(c)[i].values.to_numpy() for c in ("feature", "cut", "child", "value")))
                    yield pa.RecordBatch.from_arrays([codes, pa.array(np.full(len(codes), batch.column("tree")[i].as_py())), pa.array(values)], names=["codes", "tree", "value"])

        coded = rows.withColumn("codes", _codes(self.thresholds))
        different = materialize(coded.select("codes").distinct())
        count = max(different.count(), 1)
        parts = math.ceil(count / ROWS_PER_TASK)
        at = different.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(self.trees - 1).cast("bigint"))).alias("tree"), F.lit(1).cast("bigint").alias("node"), "codes")
        at = reduce(_moved, self.splits, at).repartition(_tasks(self.trees, count), "tree")
        lists = at.groupBy("tree", "node", F.pmod(F.hash("codes"), F.lit(parts)).alias("part")).agg(F.collect_list("codes").alias("rows"))
        found = lists.join(self.branches, ["tree", "node"]).mapInArrow(leaves, "codes array<smallint>, tree bigint, value double")
        # Added up in the order of the trees, so that repeated runs agree to the last digit.
        values = F.array_sort(F.collect_list(F.struct("tree", "value")))
        mean = F.aggregate(values, F.lit(0.0), lambda total, v: total + v["value"]) / self.trees
        means = materialize(found.groupBy("codes").agg(mean.alias("prediction")))
        return coded.join(means, "codes", "left").select(*rows.columns, "prediction")


def load_forest(spark: SparkSession, path: str) -> Forest:
    """A forest that ``save`` wrote."""
    about = spark.read.parquet(f"{path}/about").first()
    splits = [spark.read.parquet(f"{path}/splits_{i}") for i in range(about["levels"])]
    return Forest(about["thresholds"], splits, spark.read.parquet(f"{path}/branches"), about["trees"], DenseVector(about["importances"]))


def fit(train: DataFrame, n: int, trees: int, levels: int, bins: int, seed: int, partitions: int, rows_per_task: int = ROWS_PER_NODE) -> Forest:
    """Trees of at most ``levels`` levels of splits over the ``n`` rows of ``train``
    (``state``, ``county``, ``features``, ``label``), each split being the best of
    ``bins`` - 1 thresholds of every feature."""
    columns = ["state", "county", "label", "features"]
    numbered = rank_all(train.select(*columns), [F.asc(c) for c in columns], ["features", "label"])
    thresholds = _thresholds(numbered, bins)
    rows = materialize(numbered.select("rank", _codes(thresholds), "label").repartition(partitions, "rank"))
    tasks, sample, splits = _tasks(trees, n), _bootstrap(rows, n, trees, seed), []
    while n > rows_per_task and len(splits) < levels:
        sample = materialize(sample)
        large = sample.groupBy("tree", "node").agg(F.count("*").alias("rows")).where(F.col("rows") > rows_per_task)
        # Only nodes of the last level are new; larger ones above them have no useful split.
        large = large.where(F.col("node") >= 1 << len(splits))
        best = materialize(_best_splits(sample.join(large, ["tree", "node"], "left_semi")))
        if best.isEmpty():
            break
        splits.append(best)
        sample = _moved(sample, best)

    def below(table: pa.Table) -> pa.Table:
        codes = table.column("codes").combine_chunks()
        codes = codes.flatten().to_numpy().reshape(len(codes), -1)
        order = np.lexsort(codes.T)
        node = table.column("node")[0].as_py()
        *nodes, gain = grow(codes[order], *(table.column(c).to_numpy()[order] for c in ("n", "total")), bins, levels - node.bit_length() + 1)
        gains = np.bincount(nodes[0] + 1, gain, codes.shape[1] + 1)[1:]
        kinds = (pa.int16(), pa.int16(), pa.int32(), pa.float64(), pa.float64())
        arrays = [pa.array([column], pa.list_(kind)) for column, kind in zip((*nodes, gains), kinds, strict=True)]
        return pa.Table.from_arrays([pa.array([table.column("tree")[0].as_py()]), pa.array([node]), *arrays], names=["tree", "node", "feature", "cut", "child", "value", "gains"])

    grown = sample.repartition(tasks, "tree").groupBy("tree", "node").applyInArrow(below, f"tree bigint, node bigint, {_NODES}, gains array<double>")
    branches = materialize(grown)
    return Forest(thresholds, splits, branches, trees, _importances(branches, splits, trees, len(thresholds)))


def _importances(branches: DataFrame, splits: list[DataFrame], trees: int, features: int) -> DenseVector:
    """Each feature's share of what a tree's splits gain, averaged over the trees."""
    gains = np.zeros((trees, features))
    tables = [branches.select("tree", "node", F.posexplode("gains").alias("feature", "gain")), *(s.select("tree", "node", "feature", "gain") for s in splits)]
    summed = reduce(DataFrame.unionByName, tables).groupBy("tree", "feature").agg(F.array_sort(F.collect_list("gain")).alias("gains"))
    for row in summed.collect():
        gains[row["tree"], row["feature"]] = sum(row["gains"])
    whole = gains.sum(axis=1, keepdims=True)
    mean = np.divide(gains, whole, out=np.zeros_like(gains), where=whole > 0).sum(axis=0)
    return DenseVector(mean / mean.sum() if mean.sum() else mean)
