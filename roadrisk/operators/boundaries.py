"""Which boundary a point lies in: a join over a grid index of the shapes.

The shapes are cut into edges once. For each grid cell that a shape reaches, the
index holds the edges that a ray from a point in the cell to the east can cross; a
cell that lies inside a shape as a whole needs none. A point is then joined with
the shapes of its cell and tested against a few edges, in the JVM."""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.lineage import materialize
from roadrisk.operators.places import PLACE_SUFFIXES, place_county, population_by_place
from roadrisk.operators.rates import rate_per_1000
from roadrisk.functions.states import fips_state_name

# Python workers get these functions by value, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Side of a grid cell in degrees, a power of two so that dividing by it is exact.
CELL = 0.25
#: Coordinates beyond this are no longitudes or latitudes.
_FARTHEST = 400.0
#: An index with up to this many edges (some 40 bytes each) is sent to every executor.
BROADCAST_EDGES = 1_000_000

POLYGON, MULTIPOLYGON = 3, 6


def _read_polygon(data: bytes, at: int) -> tuple[list, int]:
    """Type and rings of the geometry at a position, and where it ends."""
    order = "<" if data[at] else ">"
    (code,) = struct.unpack_from(f"{order}I", data, at + 1)
    at += 9 if code & 0x20000000 else 5  # an id of the reference system may follow
    kind, extra = (code & 0xFFFF) % 1000, (code & 0xFFFF) // 1000
    values = 2 + (1 if extra in (1, 2) else 2 if extra == 3 else 0) + bool(code & 0x80000000) + bool(code & 0x40000000)
    (n,) = struct.unpack_from(f"{order}I", data, at)
    at += 4
    if kind == MULTIPOLYGON:
        parts = []
        for _ in range(n):
            own, at = _read_polygon(data, at)
            parts += own
        return parts, at
    if kind != POLYGON:
        raise ValueError(f"geometry type {kind}")
    rings = []
    for _ in range(n):
        (points,) = struct.unpack_from(f"{order}I", data, at)
        numbers = struct.unpack_from(f"{order}{points * values}d", data, at + 4)
        rings.append(list(zip(numbers[::values], numbers[1::values], strict=True)))
        at += 4 + 8 * points * values
    return [rings], at


def polygons(data: bytes | None) -> list[list[list[tuple[float, float]]]]:
    """The rings of each polygon in well-known binary; none if it can't be read
    as a polygon or multipolygon."""
    try:
        parts, _ = _read_polygon(bytes(data or b""), 0)
    except (ValueError, IndexError, struct.error):
        return []
    inside = all(abs(v) <= _FARTHEST for rings in parts for ring in rings for point in ring for v in point)
    return parts if inside else []


def shape_edges(shapes: DataFrame) -> DataFrame:
    """``geoid``, ``part`` (number of the polygon) and ends of every edge."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (geoid, part, *a, *b)
                for geoid, data in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for part, rings in enumerate(polygons(data))
                for ring in rings
                for a, b in zip(ring, ring[1:] + ring[:1], strict=True)
                if a != b
            ]
            columns = zip(*rows, strict=True) if rows else [()] * 6
            kinds = [pa.string(), pa.int32(), *[pa.float64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["geoid", "part", "x1", "y1", "x2", "y2"])

    return shapes.select("geoid", "geometry").mapInArrow(edges, "geoid string, part int, x1 double, y1 double, x2 double, y2 double")


def _contains(edges: Column, x: Column, y: Column) -> Column:
    """Whether a polygon contains a point: it lies on an edge, or a ray to the
    east crosses an odd number of them. Rings of holes count like any other."""
    side = lambda e: (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])
    on_edge = lambda e: (side(e) == 0) & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])) & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))
    crosses = lambda e: ((e["y1"] <= y) & (y < e["y2"]) & (side(e) > 0)) | ((e["y2"] <= y) & (y < e["y1"]) & (side(e) < 0))
    return F.exists(edges, on_edge) | (F.size(F.filter(edges, crosses)) % 2 == 1)


def grid_index(shapes: DataFrame) -> DataFrame:
    """``col`` and ``row`` of each cell with ``geoid``, ``whole`` (the cell lies
    inside) and ``parts``, the edges per polygon that points of the cell are tested on."""
    cell = lambda value: F.floor(value / CELL).cast("int")
    edge = F.struct("x1", "y1", "x2", "y2")
    bands = shape_edges(shapes.dropDuplicates(["geoid"])).select(
        "geoid", "part", edge.alias("edge"), F.explode(F.sequence(cell(F.least("y1", "y2")), cell(F.greatest("y1", "y2")))).alias("row")
    )
    west, east = lambda e: F.least(e["x1"], e["x2"]), lambda e: F.greatest(e["x1"], e["x2"])
    bands = bands.groupBy("geoid", "part", "row").agg(F.collect_list("edge").alias("edges"), F.min(west(F.col("edge"))).alias("west"), F.max(east(F.col("edge"))).alias("east"))
    cells = bands.select("geoid", "part", "row", "edges", F.explode(F.sequence(cell(F.col("west")), cell(F.col("east")))).alias("col"))
    left = F.col("col") * CELL
    crossed = F.exists("edges", lambda e: (west(e) <= left + CELL) & (east(e) >= left))
    whole = ~crossed & _contains(F.col("edges"), left + CELL / 2, F.col("row") * CELL + CELL / 2)
    near = F.when(whole, F.slice("edges", 1, 0)).otherwise(F.filter("edges", lambda e: east(e) >= left))
    cells = cells.select("geoid", "row", "col", crossed.alias("crossed"), whole.alias("whole"), near.alias("edges")).where("crossed or whole")
    return cells.groupBy("col", "row", "geoid").agg(F.max("whole").alias("whole"), F.collect_list("edges").alias("parts"))


def points_in_shapes(points: DataFrame, shapes: DataFrame, lng_col: str = "start_lng", lat_col: str = "start_lat") -> DataFrame:
    """Every point row once for each shape that contains it, with its ``geoid``.
    Outlines belong to a shape, holes do not."""
    index = materialize(grid_index(shapes))
    edges = index.agg(F.sum(F.aggregate("parts", F.lit(0), lambda n, part: n + F.size(part)))).first()[0] or 0
    at = {"col": F.floor(F.col(lng_col) / CELL).cast("int"), "row": F.floor(F.col(lat_col) / CELL).cast("int")}
    here = points.where((F.abs(lng_col) <= _FARTHEST) & (F.abs(lat_col) <= _FARTHEST)).select(F.struct("*").alias("point"), *(c.alias(name) for name, c in at.items()))
    met = here.join(F.broadcast(index) if edges <= BROADCAST_EDGES else index, ["col", "row"])
    inside = F.exists("parts", lambda edges: _contains(edges, F.col("point")[lng_col], F.col("point")[lat_col]))
    return met.where(F.col("whole") | inside).select("point.*", "geoid")


def boundary_rates(accidents: DataFrame, pop: DataFrame, shapes: DataFrame, suffixes: tuple[str, ...] = PLACE_SUFFIXES) -> DataFrame:
    """Accidents per 1,000 adults for each shape, counted by where they started.
    A shape without accidents has zero; one without a population has no rate."""
    found = points_in_shapes(accidents.select("id", "start_lng", "start_lat"), shapes).groupBy("geoid").agg(F.count("id").alias("n"))
    keyed = shapes.select("geoid", "statefp", "name", fips_state_name("statefp").alias("state"), place_county("name", suffixes).alias("county"))
    joined = keyed.join(found, "geoid", "left").join(population_by_place(pop, suffixes), ["state", "county"], "left")
    total = F.coalesce("n", F.lit(0)).cast("long")
    return joined.select("geoid", "statefp", "name", total.alias("total_accidents"), "adult_population", rate_per_1000(total, "adult_population").alias("accidents_per_1000"))
