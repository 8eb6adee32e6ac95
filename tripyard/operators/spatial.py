"""Which polygon holds a point: an equality join on grid cells, then an exact test of the few polygons left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells along the longer side of the rectangle around all polygons.
GRID = 64

#: Degrees are counted in these units, so that up to seven decimals are whole numbers and sums of products exact.
UNITS = 1e7


def _units(degrees: Column) -> Column:
    scaled = degrees * F.lit(UNITS)
    return F.when(F.abs(scaled - F.rint(scaled)) < 1e-4, F.rint(scaled)).otherwise(scaled)


def polygon_edges(boundary: Column) -> Column:
    """Edges (x1, y1, x2, y2) of a boundary: its points joined in order, and the last one to the first."""
    points = F.transform(boundary, lambda p: F.struct(_units(p["longitude"]).alias("x"), _units(p["latitude"]).alias("y")))
    after = F.concat(F.slice(points, 2, F.size(points)), F.slice(points, 1, 1))
    return F.zip_with(points, after, lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")))


def holds_point(edges: Column, x: Column, y: Column) -> Column:
    """Even-odd rule, with the boundary itself inside. ``x`` and ``y`` are in the edges' units."""

    def side(e: Column) -> Column:
        return (x - e["x1"]) * (e["y2"] - e["y1"]) - (y - e["y1"]) * (e["x2"] - e["x1"])

    def touches(e: Column) -> Column:
        return (side(e) == 0) & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])) & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))

    def crosses(e: Column) -> Column:
        upward = e["y2"] > e["y1"]
        return ((e["y1"] > y) != (e["y2"] > y)) & ((side(e) < 0) == upward)

    return F.exists(edges, touches) | (F.size(F.filter(edges, crosses)) % 2 == 1)


def locate_points(points: DataFrame, longitude: Column, latitude: Column, polygons: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the least ``location_id`` of the polygons that hold each row's point, NULL if none does.

    ``polygons`` has ``location_id`` and ``boundary``, a list of (longitude, latitude). One with fewer than
    three points or a NULL in it holds nothing. Rows never multiply: each grid cell has one row with all its
    polygons. Spark broadcasts these if they are small. If not, rows without a match can't crowd one
    task, because those without a point are spread over keys of their own.
    """
    whole = polygons.filter((F.size("boundary") >= 3) & F.forall("boundary", lambda p: p["longitude"].isNotNull() & p["latitude"].isNotNull()))
    xs, ys = F.transform("edges", lambda e: e["x1"]), F.transform("edges", lambda e: e["y1"])
    shapes = whole.select("location_id", polygon_edges(F.col("boundary")).alias("edges")).withColumns(
        {"min_x": F.array_min(xs), "max_x": F.array_max(xs), "min_y": F.array_min(ys), "max_y": F.array_max(ys)}
    )
    x0, y0, x1, y1 = shapes.agg(F.min("min_x"), F.min("min_y"), F.max("max_x"), F.max("max_y")).first()
    if x0 is None:
        return points.withColumn(name, F.lit(None).cast("int"))
    width = max(x1 - x0, y1 - y0, 1.0) / GRID

    def cell(value: Column, start: float) -> Column:
        return F.floor((value - F.lit(start)) / F.lit(width))

    def cells(axis: str, start: float) -> Column:
        return F.explode(F.sequence(cell(F.col(f"min_{axis}"), start), cell(F.col(f"max_{axis}"), start)))

    index = (
        shapes.select("location_id", "edges", "min_y", "max_y", cells("x", x0).alias("_cx"))
        .select("location_id", "edges", "_cx", cells("y", y0).alias("_cy"))
        .groupBy((F.col("_cx") * 2 * GRID + F.col("_cy")).alias("_cell"))
        .agg(F.array_sort(F.collect_list(F.struct("location_id", "edges"))).alias("_near"))
    )
    x, y = F.col("_x"), F.col("_y")
    inside = x.between(x0, x1) & y.between(y0, y1)
    elsewhere = -1 - F.pmod(F.xxhash64(*points.columns), F.lit(1 << 20))
    placed = points.withColumns({"_x": _units(longitude), "_y": _units(latitude)}).withColumn(
        "_cell", F.when(inside, cell(x, x0) * 2 * GRID + cell(y, y0)).otherwise(elsewhere)
    )
    found = F.filter("_near", lambda p: holds_point(p["edges"], x, y))
    return placed.join(index, "_cell", "left").select(*points.columns, F.get(found, F.lit(0))["location_id"].cast("int").alias(name))
