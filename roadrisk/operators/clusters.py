"""Groups of neighbouring boundaries whose rates are together high or low.

Boundaries are neighbours when they share a point. The edges of all shapes are put
into the cells of a fine grid that they pass, and only edges of one cell are tested
for a common point. A shape that lies within another without touching its outline is
found by a single one of its corners. The score of a boundary compares the sum over
it and its neighbours with what equally many boundaries have on average."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.boundaries import points_in_shapes, shape_edges
from roadrisk.operators.lineage import materialize

#: Side of a grid cell in degrees; a county's edges are mostly shorter.
CELL = 1 / 16
#: More than rounding can move a point of an edge, in degrees.
_MARGIN = 1e-9
#: Scores from which a group counts as high, or as low below zero (5% by chance).
NOTABLE = 1.96


def _side(e: str, x: Column, y: Column) -> Column:
    """On which side of an edge a point lies: -1, 0 or 1."""
    x1, y1, x2, y2 = (F.col(f"{e}.{name}") for name in ("x1", "y1", "x2", "y2"))
    return F.signum((x2 - x1) * (y - y1) - (x - x1) * (y2 - y1))


def _touch(a: str, b: str) -> Column:
    """Whether two edges share a point."""
    ends = lambda of, n: (F.col(f"{of}.x{n}"), F.col(f"{of}.y{n}"))
    apart = F.lit(False)
    for c in "xy":
        low, high = (lambda of, f=f: f(f"{of}.{c}1", f"{of}.{c}2") for f in (F.least, F.greatest))
        apart = apart | (high(a) < low(b)) | (high(b) < low(a))
    return ~apart & (_side(a, *ends(b, 1)) * _side(a, *ends(b, 2)) <= 0) & (_side(b, *ends(a, 1)) * _side(b, *ends(a, 2)) <= 0)


def _edges_by_cell(edges: DataFrame) -> DataFrame:
    """Each edge once for every cell that it passes."""
    cell = lambda value: F.floor(value / CELL).cast("int")
    rows = edges.select("geoid", F.struct("x1", "y1", "x2", "y2").alias("edge"), F.explode(F.sequence(cell(F.least("y1", "y2")), cell(F.greatest("y1", "y2")))).alias("row"))
    x1, y1, x2, y2 = (F.col(f"edge.{name}") for name in ("x1", "y1", "x2", "y2"))
    # The part of the edge between the lower and the upper side of the row.
    within = lambda y: F.greatest(F.least(y1, y2), F.least(F.greatest(y1, y2), y))
    at = lambda y: F.when(y1 == y2, x1).otherwise(x1 + (within(y) - y1) * ((x2 - x1) / F.nullif(y2 - y1, F.lit(0.0))))
    one, two = at(F.col("row") * CELL), F.when(y1 == y2, x2).otherwise(at((F.col("row") + 1) * CELL))
    return rows.select("geoid", "edge", "row", F.explode(F.sequence(cell(F.least(one, two) - _MARGIN), cell(F.greatest(one, two) + _MARGIN))).alias("col"))


def neighbouring_shapes(shapes: DataFrame) -> DataFrame:
    """Pairs ``geoid``, ``other`` of shapes that share a point, in both orders.
    Outlines, those of holes too, belong to a shape. Of shapes with one geoid one is
    compared; geometry that can't be read has no neighbours."""
    shapes = shapes.select("geoid", "geometry").dropna().dropDuplicates(["geoid"])
    edges = materialize(shape_edges(shapes))
    cells = _edges_by_cell(edges)
    one = cells.select("row", "col", "geoid", F.col("edge").alias("a"))
    two = cells.select("row", "col", F.col("geoid").alias("other"), F.col("edge").alias("b"))
    touching = one.join(two, (one["row"] == two["row"]) & (one["col"] == two["col"]) & (F.col("geoid") < F.col("other")) & _touch("a", "b")).select("geoid", "other")
    corner = F.min(F.struct("x1", "y1")).alias("corner")
    corners = edges.groupBy(F.col("geoid").alias("other"), "part").agg(corner).select("other", F.col("corner.x1").alias("x"), F.col("corner.y1").alias("y"))
    within = points_in_shapes(corners, shapes, "x", "y").where("geoid <> other").select("geoid", "other")
    pairs = touching.unionByName(within).distinct()
    return pairs.unionByName(pairs.select(F.col("other").alias("geoid"), F.col("geoid").alias("other"))).distinct()


def rate_clusters(rates: DataFrame, shapes: DataFrame) -> DataFrame:
    """One row per boundary that has a rate: ``geoid``, ``name``,
    ``accidents_per_1000``, its number of ``neighbours`` with a rate, the score ``z``
    and the ``cluster``: high, low or none.

    ``z`` is the local G* statistic; it is null where all boundaries are neighbours or
    all rates are equal. Rows that share a geoid count as neighbours of each other."""
    rated = materialize(rates.select("geoid", "name", "accidents_per_1000").where("accidents_per_1000 is not null"))
    rate = F.col("accidents_per_1000")
    n, mean, spread, least, most = rated.agg(F.count("*"), F.avg(rate), F.stddev_pop(rate), F.min(rate), F.max(rate)).first()
    by_shape = rated.groupBy("geoid").agg(F.count("*").alias("n"), F.sum(rate).alias("total"))
    around = neighbouring_shapes(shapes.join(by_shape, "geoid", "left_semi")).join(by_shape.withColumnRenamed("geoid", "other"), "other")
    around = around.groupBy("geoid").agg(F.sum("n").alias("near_n"), F.sum("total").alias("near_total"))
    found = rated.join(by_shape, "geoid", "left").join(around, "geoid", "left")
    k = F.coalesce("n", F.lit(1)) + F.coalesce("near_n", F.lit(0))
    total = F.coalesce("total", rate) + F.coalesce("near_total", F.lit(0.0))
    if n > 1 and least < most:
        z = F.when(k < n, (total - k * F.lit(mean)) / (F.lit(spread) * F.sqrt((n * k - k * k) / F.lit(n - 1.0))))
    else:
        z = F.lit(None).cast("double")
    cluster = F.when(F.col("z") >= NOTABLE, "high").when(F.col("z") <= -NOTABLE, "low").otherwise("none")
    return found.select("geoid", "name", "accidents_per_1000", (k - 1).cast("long").alias("neighbours"), z.alias("z")).withColumn("cluster", cluster)
