"""Web-map tiles: polygon layers cut along the square grid of each zoom level.

A tile of one zoom is four tiles of the next, so features are halved again and
again, first at a meridian, then at a parallel.  Each piece is cut from the
piece around it, not from the whole feature, and a ring that lies on one side
of a line is passed on as it is.  Records are cut where they are, without a
shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.geometry import GEOMETRY_TYPE, POINTS_TYPE, ring_signed_area

#: Where the square world map ends, in degrees of latitude.
LAST_LATITUDE = math.degrees(math.atan(math.sinh(math.pi)))


def meridian(tile: Column, tiles: int) -> Column:
    """Longitude of the western edge of a column of tiles."""
    return tile / F.lit(float(tiles)) * 360.0 - 180.0


def parallel(tile: Column, tiles: int) -> Column:
    """Latitude of the northern edge of a row of tiles."""
    return F.degrees(F.atan(F.sinh((1.0 - 2.0 * tile / F.lit(float(tiles))) * math.pi)))


def cut_ring(ring: Column, axis: str, line: Column, above: bool) -> Column:
    """The part of an open ring on one side of ``axis = line``; empty if it only touches the line.

    A border segment is cut at the same point whichever way it runs, so neighbours still fit together.
    """
    other = "y" if axis == "x" else "x"
    signed = (lambda p: p[axis] - line) if above else (lambda p: line - p[axis])

    def crossing(a: Column, b: Column) -> Column:
        p, q = F.least(a, b), F.greatest(a, b)
        value = p[other] + (line - p[axis]) / (q[axis] - p[axis]) * (q[other] - p[other])
        value = F.greatest(F.least(p[other], q[other]), F.least(F.greatest(p[other], q[other]), value))
        named = {axis: line, other: value}
        return F.struct(named["x"].alias("x"), named["y"].alias("y"))

    def step(a: Column, b: Column) -> Column:
        crosses = F.signum(signed(a)) * F.signum(signed(b)) < 0
        cut = F.when(crosses, F.array(crossing(a, b))).otherwise(F.array().cast(POINTS_TYPE))
        return F.when(signed(b) >= 0, F.concat(cut, F.array(b))).otherwise(cut)

    before = F.concat(F.slice(ring, -1, 1), F.slice(ring, 1, F.size(ring) - 1))
    return (
        F.when(~F.exists(ring, lambda p: signed(p) > 0), F.array().cast(POINTS_TYPE))
        .when(~F.exists(ring, lambda p: signed(p) < 0), ring)
        .otherwise(F.flatten(F.zip_with(before, ring, step)))
    )


def cut_geometry(geometry: Column, axis: str, line: Column, above: bool) -> Column:
    """The part of a geometry of open rings on one side of a line; polygons and holes that lie beyond it vanish."""
    cut = F.transform(geometry, lambda polygon: F.transform(polygon, lambda ring: cut_ring(ring, axis, line, above)))
    shells = F.filter(cut, lambda polygon: F.size(polygon[0]) >= 3)
    return F.transform(shells, lambda polygon: F.filter(polygon, lambda ring: F.size(ring) >= 3))


def open_rings(geometry: Column) -> Column:
    """Rings without the repeated first point at their end; empty rings and polygons are left out."""
    opened = F.transform(
        F.filter(geometry, lambda polygon: F.size(polygon) > 0),
        lambda polygon: F.transform(polygon, lambda r: F.when((F.size(r) > 1) & (F.get(r, F.lit(0)) == F.get(r, F.size(r) - 1)), F.slice(r, 1, F.size(r) - 1)).otherwise(r)),
    )
    return F.filter(opened, lambda polygon: F.size(polygon[0]) >= 3)


def closed_rings(geometry: Column) -> Column:
    """Rings with their first point repeated at the end."""
    return F.transform(geometry, lambda polygon: F.transform(polygon, lambda ring: F.concat(ring, F.slice(ring, 1, 1))))


def planar_area(geometry: Column) -> Column:
    """Area in square degrees, holes taken away."""
    areas = F.transform(geometry, lambda polygon: F.aggregate(F.transform(polygon, lambda ring, i: F.when(i == 0, 1.0).otherwise(-1.0) * F.abs(ring_signed_area(ring))), F.lit(0.0), lambda t, a: t + a))
    return F.aggregate(areas, F.lit(0.0), lambda t, a: t + a)


def map_tiles(features: DataFrame, first_zoom: int = 4, last_zoom: int = 8, least_area: float = 1e-9) -> DataFrame:
    """Cut features (``layer, record_no, region_key, geometry``) into the tiles of some zoom levels.

    One row per tile and record that overlap: ``zoom``, ``tile_x`` (from west) and
    ``tile_y`` (from north), ``overlap_area`` in square degrees and the
    ``geometry`` inside the tile.  A part joined to another only by a narrow
    neck outside the tile may stay joined to it along the tile's edge, by a line
    without area.  Overlaps under ``least_area`` and what lies beyond 85.05 degrees of latitude, where
    the map ends, are left out; so are records without a geometry.
    """
    # Each expression below is built once and serves every zoom: building one takes longer than cutting a small layer.
    t = F.col("t")
    cut = {(axis, above): cut_geometry(t["geometry"], axis, F.col("line"), above) for axis in "xy" for above in (False, True)}

    def part(zoom: Column, x: Column, y: Column, still_open: bool, geometry: Column) -> Column:
        return F.struct(zoom.alias("zoom"), x.alias("tile_x"), y.alias("tile_y"), F.lit(still_open).alias("open"), geometry.alias("geometry"))

    kept = part(t["zoom"], t["tile_x"], t["tile_y"], False, t["geometry"])
    inside = {key: [part(t["zoom"], t["tile_x"], t["tile_y"], True, side)] for key, side in cut.items()}
    halves = [part(t["zoom"], 2 * t["tile_x"] + east, t["tile_y"], True, cut["x", bool(east)]) for east in (0, 1)]
    quarters = [part(t["zoom"] + 1, t["tile_x"], 2 * t["tile_y"] + south, True, cut["y", not south]) for south in (0, 1)]

    def divided(rows: DataFrame, line: Column, parts: list[Column]) -> DataFrame:
        """The rows with each open piece replaced by its parts beside ``line``."""
        rows = rows.select("layer", "record_no", "region_key", "t", line.alias("line"))
        # An outer explode: Spark would cut everything a second time to filter rows before a plain one.
        pieces = F.explode_outer(F.when(t["open"], F.array(*parts)).otherwise(F.array(t)))
        return rows.select("layer", "record_no", "region_key", pieces.alias("t")).where(F.size("t.geometry") > 0)

    # A layer is often one small file: its records are spread over all task slots first.
    rows = features.where(F.col("geometry").isNotNull()).repartition(2 * features.sparkSession.sparkContext.defaultParallelism)
    world = part(F.lit(0), F.lit(0), F.lit(0), True, open_rings(F.col("geometry").cast(GEOMETRY_TYPE)))
    rows = rows.select("layer", "record_no", "region_key", world.alias("t"))
    for axis, end in (("x", 180.0), ("y", LAST_LATITUDE)):
        rows = divided(divided(rows, F.lit(-end), inside[axis, True]), F.lit(end), inside[axis, False])
    for zoom in range(last_zoom):
        # From the first zoom on, a tile is kept as it is beside its halves.
        rows = divided(rows, meridian(2 * t["tile_x"] + 1, 2 ** (zoom + 1)), [kept, *halves] if zoom >= first_zoom else halves)
        rows = divided(rows, parallel(2 * t["tile_y"] + 1, 2 ** (zoom + 1)), quarters)

    out = rows.select("layer", "t.zoom", "t.tile_x", "t.tile_y", "record_no", "region_key", planar_area(F.col("t.geometry")).alias("overlap_area"), closed_rings(F.col("t.geometry")).alias("geometry"))
    return out.where(F.col("overlap_area") >= least_area)


def write_tiles(tiles: DataFrame, path: str) -> DataFrame:
    """Write each tile as its own file, in place of earlier tiles; the tiles as written.

    A reader that names ``zoom``, ``tile_x`` and ``tile_y`` opens that file alone.
    """
    keys = ["zoom", "tile_x", "tile_y"]
    tiles.repartition(*keys).write.mode("overwrite").partitionBy(*keys).parquet(path)
    return tiles.sparkSession.read.schema(tiles.schema).parquet(path).select(*tiles.columns)
