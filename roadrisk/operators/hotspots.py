"""Places where accidents gather, whatever their shape: clustering by density.

An accident is a core when enough accidents lie within reach of it; cores within
reach of each other belong to one hotspot. Accidents are put into cells so small that
all accidents of a cell reach each other. Accidents of a crowded cell are then cores
without a comparison, and only the few of a sparse cell are compared with those
around them. Whether two cells have cores within reach is settled by the boxes that
hold their accidents. These are cut finer only where they leave open whether two groups
of cells belong together. So the work grows with the number of accidents, also where a
third of them share a junction.

Places are points in space, so that neither the poles nor the date line need special
cases; distances between them run straight through the ground."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.crossfeed import EARTH_RADIUS_M
from roadrisk.operators.lineage import materialize

MOST_METRES, LEAST_ACCIDENTS = 150.0, 10
#: Into how many parts a side of a box is cut where it leaves a link open.
_FINER = 4
#: Width of the coarse cells over which boxes are joined, as a multiple of the reach.
_COARSE = 8


def _cell(side: float) -> Column:
    """The cube of the grid that holds a point."""
    return F.struct(*(F.floor(F.col(c) / side).alias(c) for c in "xyz"))


def _box() -> Column:
    """The smallest box around the points of a group."""
    return F.struct(*(f(c).alias(f"{name}_{c}") for c in "xyz" for name, f in (("low", F.min), ("high", F.max)))).alias("box")


def _point_box() -> Column:
    return F.struct(*(F.col(c).alias(f"{name}_{c}") for c in "xyz" for name in ("low", "high"))).alias("box")


def _apart(a: str, b: str, farthest: bool) -> Column:
    """The greatest or the least possible distance between points of two boxes."""
    total = F.lit(0.0)
    for c in "xyz":
        ab, ba = F.col(f"{a}.high_{c}") - F.col(f"{b}.low_{c}"), F.col(f"{b}.high_{c}") - F.col(f"{a}.low_{c}")
        side = F.greatest(ab, ba) if farthest else F.greatest(-ab, -ba, F.lit(0.0))
        total = total + side * side
    return F.sqrt(total)


def _near(ones: DataFrame, others: DataFrame, reach: float, widest: float) -> DataFrame:
    """Pairs of rows whose boxes are within reach, joined over coarse cells. No ``box``
    of ``ones`` is wider than ``widest``; all other columns must differ.

    Each of ``ones`` stays in the coarse cell of its low corner. Only ``others`` are
    copied, to all coarse cells from which they can be reached, so these should be the fewer."""
    wide = _COARSE * reach
    index = others.withColumnRenamed("box", "other_box")
    search = ones
    for c in "xyz":
        search = search.withColumn(f"at_{c}", F.floor(F.col(f"box.low_{c}") / wide))
        first, last = F.col(f"other_box.low_{c}") - reach - widest, F.col(f"other_box.high_{c}") + reach
        index = index.withColumn(f"at_{c}", F.explode(F.sequence(F.floor(first / wide), F.floor(last / wide))))
    at = [f"at_{c}" for c in "xyz"]
    within = _apart("box", "other_box", farthest=False) <= reach
    on = [search[c] == index[c] for c in at]
    return search.join(index, [*on, within]).drop(*at)


def _neighbours(points: DataFrame, members: DataFrame, reach: float) -> DataFrame:
    """``lat``, ``lng`` of each point with each ``near_cell`` of ``members`` that has
    any within reach, and the ``weight`` of those. Cells that lie within reach as a
    whole are not looked into."""
    cells = members.groupBy(F.col("cell").alias("near_cell")).agg(_box(), F.sum("n").alias("cell_n"))
    met = _near(points.select("lat", "lng", _point_box()), cells, reach, widest=0.0)
    at, whole = [F.col(f"box.low_{c}").alias(c) for c in "xyz"], _apart("box", "other_box", farthest=True) <= reach
    met = materialize(met.select("lat", "lng", *at, "near_cell", "cell_n", whole.alias("whole")))
    distance = F.sqrt(sum(((F.col(c) - F.col(f"m{c}")) * (F.col(c) - F.col(f"m{c}")) for c in "xyz"), F.lit(0.0)))
    inside = members.select(F.col("cell").alias("in_cell"), F.col("n"), *(F.col(c).alias(f"m{c}") for c in "xyz"))
    partly = met.where("not whole").join(inside, (F.col("near_cell") == F.col("in_cell")) & (distance <= reach))
    partly = partly.groupBy("lat", "lng", "near_cell").agg(F.sum("n").alias("weight"))
    return met.where("whole").select("lat", "lng", "near_cell", F.col("cell_n").alias("weight")).unionByName(partly)


def _linked(cores: DataFrame, reach: float, side: float) -> DataFrame:
    """``node`` and ``first`` as in ``connected_groups``, for nodes (cells, named by their
    first core) that have cores within reach.

    Nodes whose boxes settle that they reach each other are grouped first. Only pairs
    of nodes from different groups are then looked into, and only until one of them
    links the two groups."""
    part, sure = cores.schema["cell"].dataType, (_apart("box", "other_box", farthest=True) <= reach).alias("sure")
    boxes = cores.groupBy("node").agg(_box())
    met = materialize(_near(boxes.withColumnRenamed("node", "a"), boxes.withColumnRenamed("node", "b"), reach, widest=reach).where("a < b").select("a", "b", sure))
    grouped = connected_groups(met.where("sure").select("a", "b"))
    left = met.where("not sure")
    for end in "ab":
        left = left.join(grouped.select(F.col("node").alias(end), F.col("first").alias(f"group_{end}")), end, "left")
        left = left.withColumns({f"group_{end}": F.coalesce(f"group_{end}", end), f"part_{end}": F.lit(None).cast(part)})
    left = materialize(left.where("group_a <> group_b").drop("sure"))
    groups, parent = ["group_a", "group_b"], F.lit(None).cast(part)
    links = left.select(*groups).limit(0)
    while not left.isEmpty():
        asked = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        cores, side = materialize(cores.select("node", *"xyz").join(asked, "node", "left_semi")), side / _FINER
        finer = cores.groupBy("node", parent.alias("parent"), _cell(side).alias("part")).agg(_box())
        own = lambda end, box: finer.select(F.col("node").alias(end), F.col("parent").alias(f"part_{end}"), F.col("part").alias(f"new_{end}"), F.col("box").alias(box))
        on = lambda left, right, end: left[end].eqNullSafe(right[end]) & left[f"part_{end}"].eqNullSafe(right[f"part_{end}"])
        for end, box in (("a", "box"), ("b", "other_box")):
            cut = own(end, box)
            left = left.join(cut, on(left, cut, end)).drop(cut[end]).drop(cut[f"part_{end}"])
        left = left.where(_apart("box", "other_box", farthest=False) <= reach)
        met = materialize(left.select("a", "b", *groups, F.col("new_a").alias("part_a"), F.col("new_b").alias("part_b"), sure))
        found = met.where("sure").select(*groups).distinct()
        links, parent = links.unionByName(found), _cell(side)
        left = met.where("not sure").drop("sure").join(found, groups, "left_anti")
    joined = connected_groups(links.toDF("a", "b"))
    firsts = joined.select(F.col("node").alias("first"), F.col("first").alias("joined_first"))
    return grouped.join(firsts, "first", "left").select("node", F.coalesce("joined_first", "first").alias("first")).unionByName(joined)


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the smallest node that it is linked with over any
    number of links ``a``, ``b``. Each round ties the neighbours of a node to the
    smallest of them, until every node hangs on its first one directly."""
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while not (links.groupBy("a").count().where("count > 1").isEmpty() and links.join(links.select(F.col("b").alias("a")), "a", "left_semi").isEmpty()):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = materialize(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("first"))


def accident_hotspots(accidents: DataFrame, most_metres: float = MOST_METRES, least_accidents: int = LEAST_ACCIDENTS) -> DataFrame:
    """One row per hotspot: ``hotspot`` (the least id of its cores), number of
    ``cores``, number of ``accidents`` within reach of any core, cores included, and
    their ``avg_severity``, ``centre_lat`` and ``centre_lng``.

    ``accidents`` has one row per ``id``, with ``start_lat``, ``start_lng`` and
    ``severity``. Rows without an id or a place on Earth are left out. An accident
    near two hotspots counts in both."""
    reach = 2 * EARTH_RADIUS_M * math.sin(most_metres / 2 / EARTH_RADIUS_M)
    side = reach / math.sqrt(3) * (1 - 1e-6)
    lat, lng = F.radians("lat"), F.radians("lng")
    usable = accidents.where("id is not null and start_lat between -90 and 90 and start_lng between -180 and 180")
    # Accidents at one place are one row from here on.
    places = usable.groupBy(F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng")).agg(
        F.count("*").alias("n"), F.min("id").alias("id"), F.sum("severity").alias("severity"), F.count("severity").alias("n_severity")
    )
    places = places.withColumns({"x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lng), "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lng), "z": EARTH_RADIUS_M * F.sin(lat)})
    places = materialize(places.withColumn("cell", _cell(side)))
    crowded = places.groupBy("cell").agg(F.sum("n").alias("cell_n")).where(F.col("cell_n") >= least_accidents).select("cell")
    sparse = places.join(crowded, "cell", "left_anti")
    around = _neighbours(sparse, places, reach).groupBy("lat", "lng").agg(F.sum("weight").alias("weight"))
    sparse = materialize(sparse.join(around, ["lat", "lng"]).withColumn("core", F.col("weight") >= least_accidents).drop("weight"))
    cores = places.join(crowded, "cell", "left_semi").unionByName(sparse.where("core").drop("core"))
    cores = materialize(cores.join(cores.groupBy("cell").agg(F.min("id").alias("node")), "cell"))
    groups = _linked(cores, reach, side)
    hotspot = F.coalesce("first", "node").alias("hotspot")
    nodes = cores.select("cell", "node").distinct().join(groups, "node", "left").select(F.col("cell").alias("near_cell"), hotspot)
    others = _neighbours(sparse.where("not core"), cores, reach).join(nodes, "near_cell").select("lat", "lng", "hotspot").distinct()
    sums = ["lat", "lng", "n", "severity", "n_severity"]
    members = cores.withColumnRenamed("cell", "near_cell").join(nodes, "near_cell").select("hotspot", *sums, F.col("n").alias("cores"))
    members = members.unionByName(others.join(sparse, ["lat", "lng"]).select("hotspot", *sums, F.lit(0).cast("long").alias("cores")))
    total = F.sum("n")
    return members.groupBy("hotspot").agg(
        F.sum("cores").alias("cores"), total.alias("accidents"), F.try_divide(F.sum("severity"), F.sum("n_severity")).alias("avg_severity"),
        (F.sum(F.col("lat") * F.col("n")) / total).alias("centre_lat"), (F.sum(F.col("lng") * F.col("n")) / total).alias("centre_lng"),
    )
