"""Polygon-layer operators on the nested ``geometry`` column.

A layer holds one row per shape record; ``geometry`` is
``array<array<array<struct<x:double,y:double>>>>``: polygons, then rings,
then points.  Ring 1 of a polygon is its shell (clockwise), later rings are
holes; x is longitude and y latitude, in degrees.

Everything here is written with Spark's higher-order array functions, so a
record is processed where it is stored: bounds, areas and validation never
shuffle, and only the final per-layer figures are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"
POINTS_TYPE = "array<struct<x:double,y:double>>"


def layer_features(cities: DataFrame | None = None, states: DataFrame | None = None) -> DataFrame:
    """Both layers as ``layer, record_no, region_key, nome, geometry`` rows.

    Cities are keyed by ``geocodigo`` and states by ``sigla``.
    """
    parts = []
    if cities is not None:
        parts.append(
            cities.select(
                F.lit("city").alias("layer"),
                "record_no",
                F.col("geocodigo").cast("string").alias("region_key"),
                F.col("nome").cast("string").alias("nome"),
                "geometry",
            )
        )
    if states is not None:
        parts.append(
            states.select(
                F.lit("state").alias("layer"),
                "record_no",
                F.col("sigla").cast("string").alias("region_key"),
                F.col("nome").cast("string").alias("nome"),
                "geometry",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_points(geometry: Column | str = "geometry") -> Column:
    """Every stored point of a record, all rings, in stored order."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    return F.flatten(F.flatten(g))


def rings_with_holes(geometry: Column | str = "geometry") -> Column:
    """The record's rings in order, each as ``struct(points, hole)``.

    ``hole`` is true for every ring after the first of its polygon.
    """
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    return F.flatten(
        F.transform(g, lambda poly: F.transform(poly, lambda ring, i: F.struct(ring.alias("points"), (i > 0).alias("hole"))))
    )


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of a ring (positive when counter-clockwise).

    The closing edge from the last point back to the first is included, so
    open and closed rings give the same area.
    """
    n = F.size(ring)
    terms = F.aggregate(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        F.lit(0.0),
        lambda acc, i: acc
        + F.when(
            i < n,
            F.element_at(ring, i + 1)["x"] * F.element_at(ring, F.pmod(i + 1, n) + 1)["y"]
            - F.element_at(ring, F.pmod(i + 1, n) + 1)["x"] * F.element_at(ring, i + 1)["y"],
        ).otherwise(F.lit(0.0)),
    )
    return F.when(n >= 3, terms / 2.0).otherwise(F.lit(0.0))


def ring_moments(ring: Column) -> Column:
    """Signed first moments ``struct(mx, my)`` of a ring (centroid times signed area)."""
    n = F.size(ring)

    def term(i, axis):
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, F.pmod(i + 1, n) + 1)
        cross = a["x"] * b["y"] - b["x"] * a["y"]
        return (a[axis] + b[axis]) * cross

    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    mx = F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + F.when(n >= 3, term(i, "x")).otherwise(0.0))
    my = F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + F.when(n >= 3, term(i, "y")).otherwise(0.0))
    return F.struct((mx / 6.0).alias("mx"), (my / 6.0).alias("my"))


def area_and_centroid(features: DataFrame) -> DataFrame:
    """Planar area (holes subtracted) and area-weighted centroid of every non-NULL record."""
    rings = F.transform(
        rings_with_holes(),
        lambda r: F.struct(
            ring_signed_area(r["points"]).alias("a"),
            ring_moments(r["points"]).alias("m"),
            r["hole"].alias("hole"),
        ),
    )
    # A shell adds its absolute area, a hole removes it; moments follow the same sign.
    parts = F.transform(
        rings,
        lambda r: F.struct(
            (F.when(r["hole"], -1.0).otherwise(1.0) * F.abs(r["a"])).alias("a"),
            (F.when(r["hole"], -1.0).otherwise(1.0) * F.signum(r["a"]) * r["m"]["mx"]).alias("mx"),
            (F.when(r["hole"], -1.0).otherwise(1.0) * F.signum(r["a"]) * r["m"]["my"]).alias("my"),
        ),
    )
    totals = F.aggregate(
        parts,
        F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
        lambda acc, p: F.struct(
            (acc["a"] + p["a"]).alias("a"), (acc["mx"] + p["mx"]).alias("mx"), (acc["my"] + p["my"]).alias("my")
        ),
    )
    t = features.where(F.col("geometry").isNotNull()).select("layer", "record_no", "region_key", totals.alias("t"))
    return t.select(
        "layer",
        "record_no",
        "region_key",
        F.col("t.a").alias("area"),
        F.when(F.col("t.a") != 0, F.col("t.mx") / F.col("t.a")).alias("centroid_x"),
        F.when(F.col("t.a") != 0, F.col("t.my") / F.col("t.a")).alias("centroid_y"),
    )


def feature_bounds(features: DataFrame) -> DataFrame:
    """Bounding box and stored point count of every record with a geometry."""
    pts = all_points()
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return features.where(F.col("geometry").isNotNull()).select(
        "layer",
        "record_no",
        "region_key",
        F.array_min(xs).alias("min_x"),
        F.array_max(xs).alias("max_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(ys).alias("max_y"),
        F.size(pts).cast("bigint").alias("points"),
    )


def layer_extent(features: DataFrame) -> DataFrame:
    """Coordinate range of each layer: per-record bounds, then one small aggregation."""
    b = feature_bounds(features)
    return b.groupBy("layer").agg(
        F.min("min_x").alias("min_long"),
        F.max("max_x").alias("max_long"),
        F.min("min_y").alias("min_lat"),
        F.max("max_y").alias("max_lat"),
    )


def vertex_table(features: DataFrame) -> DataFrame:
    """One row per stored ring vertex with ``id, piece, order, hole, group, long, lat``.

    ``piece`` numbers rings through the feature's polygons, ``order`` numbers
    points through the whole feature, both from 1; drawing code relies on
    ``order`` because Spark keeps no row order.
    """
    pts = F.flatten(
        F.transform(
            rings_with_holes(),
            lambda r, i: F.transform(
                r["points"],
                lambda p: F.struct(
                    (i + 1).alias("piece"), r["hole"].alias("hole"), p["x"].alias("long"), p["y"].alias("lat")
                ),
            ),
        )
    )
    keep = [c for c in features.columns if c != "geometry"]
    exploded = features.where(F.col("geometry").isNotNull()).select(*keep, F.posexplode(pts).alias("pos", "v"))
    return exploded.select(
        F.col("record_no").cast("string").alias("id"),
        F.col("v.piece").cast("int").alias("piece"),
        (F.col("pos") + 1).cast("int").alias("order"),
        F.col("v.hole").alias("hole"),
        F.concat(F.col("record_no").cast("string"), F.lit("."), F.col("v.piece").cast("string")).alias("group"),
        F.col("v.long").alias("long"),
        F.col("v.lat").alias("lat"),
        *[c for c in keep if c != "record_no"],
    )


def boundary_lines(states: DataFrame) -> DataFrame:
    """One closed, ordered point path per ring of every state, holes and islands included."""
    rings = F.flatten(F.col("geometry"))
    exploded = states.where(F.col("geometry").isNotNull()).select(
        "record_no", "sigla", "nome", F.posexplode(rings).alias("pos", "ring")
    )
    r = F.col("ring")
    closed = F.when(
        (F.size(r) > 0) & ~(F.element_at(r, 1) == F.element_at(r, -1)), F.concat(r, F.array(F.element_at(r, 1)))
    ).otherwise(r)
    return exploded.select(
        "record_no", "sigla", "nome", (F.col("pos") + 1).cast("int").alias("path_no"), closed.alias("points")
    )


def geometry_issues(features: DataFrame) -> DataFrame:
    """Missing shapes, open or short rings and wrong ring orientation, per record and issue.

    ``rings`` counts the rings with the issue (0 for a missing shape).
    """
    info = F.transform(
        rings_with_holes(),
        lambda r: F.struct(
            (
                (F.size(r["points"]) > 0)
                & ~(F.element_at(r["points"], 1) == F.element_at(r["points"], -1))
            ).alias("open"),
            (F.size(r["points"]) < 4).alias("short"),
            (~r["hole"] & (ring_signed_area(r["points"]) >= 0)).alias("shell_bad"),
            (r["hole"] & (ring_signed_area(r["points"]) <= 0)).alias("hole_bad"),
        ),
    )
    def count_where(field):
        return F.size(F.filter(F.col("info"), lambda r: r[field])).cast("bigint")

    t = features.select(
        "layer",
        "record_no",
        (F.col("geometry").isNull() | (F.coalesce(F.size(all_points()), F.lit(0)) <= 0)).alias("missing"),
        info.alias("info"),
    )
    issues = F.array(
        F.struct(F.lit("null_geometry").alias("issue"), F.when(F.col("missing"), F.lit(0).cast("bigint")).alias("rings")),
        F.struct(F.lit("open_ring").alias("issue"), F.when(~F.col("missing"), count_where("open")).alias("rings")),
        F.struct(F.lit("short_ring").alias("issue"), F.when(~F.col("missing"), count_where("short")).alias("rings")),
        F.struct(F.lit("shell_orientation").alias("issue"), F.when(~F.col("missing"), count_where("shell_bad")).alias("rings")),
        F.struct(F.lit("hole_orientation").alias("issue"), F.when(~F.col("missing"), count_where("hole_bad")).alias("rings")),
    )
    e = t.select("layer", "record_no", "missing", F.explode(issues).alias("i"))
    return e.where(
        (F.col("missing") & (F.col("i.issue") == "null_geometry"))
        | (~F.col("missing") & (F.col("i.rings") > 0))
    ).select("layer", "record_no", F.col("i.issue").alias("issue"), F.col("i.rings").alias("rings"))


def state_area_reconciliation(cities: DataFrame, states: DataFrame) -> DataFrame:
    """Each state's area against the summed areas of the cities whose codes belong to it."""
    feats = layer_features(cities, states)
    areas = area_and_centroid(feats)
    city_area = (
        areas.where(F.col("layer") == "city")
        .select(F.substring("region_key", 1, 2).alias("_uf"), "area")
        .groupBy("_uf")
        .agg(F.sum("area").alias("city_area"))
    )
    city_count = (
        cities.where(F.col("geocodigo").isNotNull())
        .select(F.substring("geocodigo", 1, 2).alias("_uf"), "geocodigo")
        .groupBy("_uf")
        .agg(F.countDistinct("geocodigo").alias("cities"))
    )
    st_area = areas.where(F.col("layer") == "state").select("record_no", F.col("area").alias("state_area"))
    s = states.select("record_no", "sigla", "geocodigo").join(st_area, "record_no", "left")
    j = s.join(city_count, s["geocodigo"] == city_count["_uf"], "left").drop("_uf")
    j = j.join(city_area, j["geocodigo"] == city_area["_uf"], "left").drop("_uf")
    city_a = F.coalesce(F.col("city_area"), F.lit(0.0))
    gap = F.bround((F.col("state_area") - city_a).cast("decimal(38,12)"), 6).cast("double")
    return j.select(
        "sigla",
        "geocodigo",
        F.coalesce(F.col("cities"), F.lit(0)).cast("bigint").alias("cities"),
        "state_area",
        city_a.alias("city_area"),
        gap.alias("gap"),
    )


def ring_segments(cities: DataFrame, key: str = "geocodigo") -> DataFrame:
    """Every ring segment of every record as an undirected edge ``(a, b)`` with its length.

    Endpoints are ordered so that the same border walked in either
    direction gives the same edge.
    """
    rings = cities.where(F.col("geometry").isNotNull()).select(key, F.explode(F.flatten("geometry")).alias("ring"))
    n = F.size("ring")
    pairs = F.arrays_zip(F.slice("ring", 1, n - 1).alias("p"), F.slice("ring", 2, n - 1).alias("q"))
    seg = rings.where(n >= 2).select(key, F.explode(pairs).alias("s"))
    p, q = F.col("s.p"), F.col("s.q")
    return seg.where(~(p == q)).select(
        key,
        F.least(p, q).alias("a"),
        F.greatest(p, q).alias("b"),
        F.sqrt((p["x"] - q["x"]) ** 2 + (p["y"] - q["y"]) ** 2).alias("length"),
    )


def city_adjacency(cities: DataFrame) -> DataFrame:
    """Pairs of cities sharing a border of positive length, with the shared length.

    Neighbouring outlines share identical border vertices, so a shared
    border is a set of edges owned by two different cities.  Edges are
    grouped by their endpoints (a shuffle keyed by the edge, not by city),
    and only edges with two or more owners produce pairs; touching at a
    single vertex shares no edge and gives no pair.
    """
    edges = ring_segments(cities).dropDuplicates(["geocodigo", "a", "b"])
    owners = edges.groupBy("a", "b").agg(F.array_sort(F.collect_set("geocodigo")).alias("cities"), F.first("length").alias("length"))
    shared = owners.where(F.size("cities") >= 2)
    # Nearly always exactly two owners; a degenerate overlap of k outlines gives its k(k-1)/2 pairs.
    idx = F.sequence(F.lit(1), F.size("cities"))
    pairs = F.flatten(
        F.transform(idx, lambda i: F.transform(F.filter(idx, lambda j: j > i), lambda j: F.struct(
            F.element_at("cities", i).alias("city_a"), F.element_at("cities", j).alias("city_b"))))
    )
    p = shared.select(F.explode(pairs).alias("pr"), "length").select("pr.city_a", "pr.city_b", "length")
    return p.groupBy("city_a", "city_b").agg(F.sum("length").alias("shared_length"))
