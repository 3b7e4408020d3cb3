"""Map tiles of small shapes and of the real layers: nothing is lost, and nothing leaves its tile."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import geometry, tiles


def edges(zoom, x, y):
    """West, east, south and north of a tile."""
    n = 2**zoom
    latitude = lambda row: math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * row / n))))
    return x / n * 360 - 180, (x + 1) / n * 360 - 180, latitude(y + 1), latitude(y)


def shapes(spark, *records):
    rows = [("city", i, str(i), [[[tuple(map(float, p)) for p in ring] for ring in polygon] for polygon in g] if g is not None else None) for i, g in enumerate(records)]
    return spark.createDataFrame(rows, f"layer string, record_no bigint, region_key string, geometry {geometry.GEOMETRY_TYPE}")


def box(west, south, east, north):
    return [(west, south), (west, north), (east, north), (east, south), (west, south)]


def test_boxes_fall_into_the_tiles_that_they_cover(spark):
    lake = box(-40, -20, -10, -5)
    features = shapes(spark, [[box(-50, -30, 10, 20), lake[::-1]]], [[box(100, 0, 101, 1)]], None, [])
    found = {(r.record_no, r.zoom, r.tile_x, r.tile_y): r.overlap_area for r in tiles.map_tiles(features, 1, 3).collect()}
    want = {}
    overlap = lambda b, e: max(0, min(b[2][0], e[1]) - max(b[0][0], e[0])) * max(0, min(b[1][1], e[3]) - max(b[0][1], e[2]))
    for zoom in (1, 2, 3):
        for x in range(2**zoom):
            for y in range(2**zoom):
                e = edges(zoom, x, y)
                for record, area in ((0, overlap(box(-50, -30, 10, 20), e) - overlap(lake, e)), (1, overlap(box(100, 0, 101, 1), e))):
                    if area > 0:
                        want[record, zoom, x, y] = area
    assert found == pytest.approx(want)


def test_shape_that_touches_a_tile_is_not_in_it(spark):
    features = shapes(spark, [[box(0, 0, 45, 20)]], [[[(-90, 10), (-45, 30), (0, 10), (-45, -10)]]])
    found = tiles.map_tiles(features, 3, 3).collect()
    assert {(r.tile_x, r.tile_y) for r in found if r.record_no == 0} == {(4, 3)}
    assert {r.tile_x for r in found if r.record_no == 1} == {2, 3}


def test_rerun_replaces_tiles_and_one_tile_is_read_alone(spark, tmp_path):
    path = f"{tmp_path}/tiles"
    tiles.write_tiles(tiles.map_tiles(shapes(spark, [[box(-50, -30, 10, 20)]]), 4, 4), path)
    written = tiles.write_tiles(tiles.map_tiles(shapes(spark, [[box(-50, -30, -40, -20)]]), 4, 4), path)
    assert written.agg(F.sum("overlap_area")).first()[0] == pytest.approx(100)
    one = written.where("zoom = 4 and tile_x = 5 and tile_y = 9")
    assert len({r[0] for r in one.select(F.input_file_name()).collect()}) == 1 and one.count() == 1
    assert "PartitionFilters: [isnotnull(zoom" in one._jdf.queryExecution().toString()
