"""Polygon shapefile layers as a Spark data source (``spark.read.format("shapefile")``).

Reads the ESRI Shapefile format (ESRI Shapefile Technical Description,
1998): ``.shp`` geometry, ``.shx`` record index, ``.dbf`` attributes, and the
optional ``.prj`` coordinate system and ``.cpg`` attribute charset.  The
reader plans one input partition per range of record numbers, found from
the ``.shx`` size alone; each task seeks straight to its records in the
``.shp`` and ``.dbf``, so large layers are read in parallel.

Each shape record becomes one row: ``record_no`` (0-based position),
``region_key`` and ``nome`` from the attribute fields named by the ``key``
and ``name`` options, ``geometry`` as polygons of rings of points, and
``srid`` from the coordinate-system file.  Rings keep their file order;
a clockwise ring starts a polygon and a counter-clockwise ring is a hole
placed under the shell that contains it.  A null shape gives NULL geometry.

Options: ``path`` (the layer's ``.shp`` file or its path without extension),
``layer`` (label for the ``layer`` column), ``key``, ``name`` and
``records_per_partition`` (default 2000).  Paths are read with Python file
I/O, so on a cluster they must be on storage every executor can open.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
SCHEMA = StructType(
    [
        StructField("layer", StringType()),
        StructField("record_no", LongType()),
        StructField("region_key", StringType()),
        StructField("nome", StringType()),
        StructField("geometry", ArrayType(ArrayType(ArrayType(POINT)))),
        StructField("srid", IntegerType()),
    ]
)

# Coordinate systems known by name when a .prj carries no EPSG authority.
KNOWN_SRIDS = {"GCS_SIRGAS_2000": 4674, "GCS_WGS_1984": 4326}


def base_path(path: str) -> str:
    return path[:-4] if path.lower().endswith(".shp") else path


def read_srid(base: str) -> int | None:
    """EPSG code from the ``.prj`` file: its AUTHORITY clause, else a known coordinate-system name."""
    try:
        with open(base + ".prj", encoding="latin-1") as f:
            wkt = f.read()
    except FileNotFoundError:
        return None
    m = re.search(r'AUTHORITY\["EPSG"\s*,\s*"?(\d+)"?\]\s*\]\s*$', wkt.strip())
    if m:
        return int(m.group(1))
    m = re.match(r'\s*GEOGCS\["([^"]+)"', wkt)
    return KNOWN_SRIDS.get(m.group(1)) if m else None


def read_charset(base: str) -> str:
    try:
        with open(base + ".cpg", encoding="ascii") as f:
            return f.read().strip() or "latin-1"
    except FileNotFoundError:
        return "latin-1"


def dbf_layout(f) -> tuple[int, int, int, list[tuple[str, int, int]]]:
    """(records, header length, record length, [(name, offset, width)]) of an open ``.dbf``."""
    head = f.read(32)
    n, header_len, rec_len = struct.unpack("<IHH", head[4:12])
    fields, offset = [], 1
    while True:
        d = f.read(32)
        if not d or d[0] == 0x0D:
            break
        name = d[:11].split(b"\x00", 1)[0].decode("ascii")
        width = d[16]
        fields.append((name, offset, width))
        offset += width
    return n, header_len, rec_len, fields


def signed_area(ring: list[tuple[float, float]]) -> float:
    s = 0.0
    for (x0, y0), (x1, y1) in zip(ring, ring[1:] + ring[:1]):
        s += x0 * y1 - x1 * y0
    return s / 2.0


def point_in_ring(x: float, y: float, ring: list[tuple[float, float]]) -> bool:
    inside = False
    for (x0, y0), (x1, y1) in zip(ring, ring[1:] + ring[:1]):
        if (y0 > y) != (y1 > y) and x < x0 + (y - y0) * (x1 - x0) / (y1 - y0):
            inside = not inside
    return inside


def nest_rings(rings: list[list[tuple[float, float]]]) -> list[list[list[tuple[float, float]]]]:
    """Shells (clockwise) start polygons; each hole goes under the shell containing it."""
    polygons: list[list[list[tuple[float, float]]]] = []
    for ring in rings:
        if signed_area(ring) < 0 or not polygons:
            polygons.append([ring])
            continue
        home = None
        for poly in reversed(polygons):
            if ring and point_in_ring(ring[0][0], ring[0][1], poly[0]):
                home = poly
                break
        (home if home is not None else polygons[-1]).append(ring)
    return polygons


def parse_shape(content: bytes):
    """Rings of a polygon record's content (shape type 5), or None for a null shape."""
    (shape_type,) = struct.unpack("<i", content[:4])
    if shape_type == 0:
        return None
    if shape_type not in (5, 15, 25):
        raise ValueError(f"not a polygon shape: type {shape_type}")
    num_parts, num_points = struct.unpack("<ii", content[36:44])
    parts = list(struct.unpack(f"<{num_parts}i", content[44 : 44 + 4 * num_parts]))
    start = 44 + 4 * num_parts
    coords = struct.unpack(f"<{2 * num_points}d", content[start : start + 16 * num_points])
    points = list(zip(coords[0::2], coords[1::2]))
    bounds = parts + [num_points]
    return [points[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


class RecordRange(InputPartition):
    def __init__(self, start: int, stop: int):
        super().__init__((start, stop))
        self.start = start
        self.stop = stop


class ShapefileReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base = base_path(options["path"])
        self.layer = options.get("layer")
        self.key = options.get("key")
        self.name_field = options.get("name")
        self.step = int(options.get("records_per_partition", "2000"))

    def partitions(self):
        n = (os.path.getsize(self.base + ".shx") - 100) // 8
        return [RecordRange(s, min(s + self.step, n)) for s in range(0, n, self.step)] or [RecordRange(0, 0)]

    def read(self, partition: RecordRange) -> Iterator[tuple]:
        srid = read_srid(self.base)
        charset = read_charset(self.base)
        with open(self.base + ".shx", "rb") as shx, open(self.base + ".shp", "rb") as shp, open(self.base + ".dbf", "rb") as dbf:
            _, header_len, rec_len, fields = dbf_layout(dbf)
            by_name = {name.lower(): (off, width) for name, off, width in fields}
            shx.seek(100 + 8 * partition.start)
            index = shx.read(8 * (partition.stop - partition.start))
            for k in range(partition.stop - partition.start):
                record_no = partition.start + k
                offset_words, length_words = struct.unpack(">ii", index[8 * k : 8 * k + 8])
                shp.seek(2 * offset_words + 8)
                rings = parse_shape(shp.read(2 * length_words))
                dbf.seek(header_len + rec_len * record_no)
                rec = dbf.read(rec_len)

                def attr(field):
                    if field is None or field.lower() not in by_name:
                        return None
                    off, width = by_name[field.lower()]
                    text = rec[off : off + width].decode(charset).rstrip(" ")
                    return text or None

                geometry = None
                if rings is not None:
                    geometry = [[[(x, y) for x, y in ring] for ring in poly] for poly in nest_rings(rings)]
                yield (self.layer, record_no, attr(self.key), attr(self.name_field), geometry, srid)


class ShapefileDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self):
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ShapefileReader(self.options)


def read_layer(spark, path: str, layer: str, key: str, name: str):
    """One polygon layer as rows of ``layer, record_no, region_key, nome, geometry, srid``."""
    spark.dataSource.register(ShapefileDataSource)
    return (
        spark.read.format("shapefile")
        .option("path", path)
        .option("layer", layer)
        .option("key", key)
        .option("name", name)
        .load()
    )
