"""How far candidates live from the places where the exam is held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.geometry import area_and_centroid, layer_features
from tessera.operators.prepare import distinct_rows
from tessera.operators.stats import null_safe_join
from tessera.session import stored

EARTH_KM = 6371.0


def city_points(cities: DataFrame) -> DataFrame:
    """``geocodigo, lon, lat`` of each city's centroid, all its records taken together; cities without area have none."""
    parts = area_and_centroid(layer_features(cities)).where(F.col("area") > 0)
    weighted = lambda c: F.sum(F.col(c) * F.col("area")) / F.sum("area")
    return parts.groupBy(F.col("region_key").alias("geocodigo")).agg(weighted("centroid_x").alias("lon"), weighted("centroid_y").alias("lat"))


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance on the sphere (haversine form, exact zero for equal points)."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    h = half(lat_a, lat_b) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b) ** 2
    # least() would take 1 for an unknown distance.
    return F.when(h.isNotNull(), 2 * EARTH_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0))))


def cell(side: float) -> list[Column]:
    """Cube of the given side, in radii of the sphere, that holds a point (``lon``, ``lat``).

    Cubes need no special case at the poles or the date line.
    """
    lon, lat = F.radians("lon"), F.radians("lat")
    return [F.floor(v / side) for v in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest(points: DataFrame, targets: DataFrame, side: float = 0.03) -> DataFrame:
    """For each point the nearest target of its edition, the smaller code on ties.

    Both hold ``nu_ano, code, lon, lat``, a code once per edition.  Returns
    ``nu_ano, code, nearest, km``; points of editions without targets are missing.

    Targets are looked for in the cube of a point and the 26 around it.  Whatever is closer than a cube's side lies
    there, so a target found within it is the nearest.  The other points are searched again in
    cubes four times as wide.
    """
    open_points, found = points.join(targets.select("nu_ano").distinct(), "nu_ano", "left_semi"), None
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    while True:
        x, y, z = cell(side)
        near = open_points.select("nu_ano", "code", "lon", "lat", F.explode(F.transform(around, lambda i: x + i)).alias("x"))
        near = near.select("*", F.explode(F.transform(around, lambda i: y + i)).alias("y")).select("*", F.explode(F.transform(around, lambda i: z + i)).alias("z"))
        there = targets.select(F.col("nu_ano"), F.col("code").alias("target"), F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"), x.alias("x"), y.alias("y"), z.alias("z"))
        km = great_circle_km(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat"))
        best = near.join(there, ["nu_ano", "x", "y", "z"]).groupBy("nu_ano", "code").agg(F.min(F.struct(km.alias("km"), F.col("target").alias("nearest"))).alias("b"))
        # A chord is shorter than its arc, so an arc of one side or less is surely inside the cubes searched.
        sure = best.select("nu_ano", "code", "b.nearest", "b.km")
        if side < 2:
            sure = sure.where(F.col("km") <= side * EARTH_KM)
        found = sure if found is None else found.unionByName(sure)
        open_points = open_points.join(sure.select("nu_ano", "code"), ["nu_ano", "code"], "left_anti")
        if side >= 2 or open_points.isEmpty():
            return found
        side *= 4


def exam_access(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Per edition and home city: candidates, the nearest exam city and its distance, and the mean distance really travelled.

    Every distinct row counts, eligible or not.  Home cities without a located polygon are left out;
    rows whose exam city has none count as candidates but not in the mean.
    """
    located = stored(city_points(cities), "city-points")
    home, exam = "co_municipio_residencia", "co_municipio_prova"
    trips = distinct_rows(raw, ["nu_ano", home, exam]).groupBy("nu_ano", home, exam).agg(F.count(F.lit(1)).alias("n"))
    trips = stored(trips, "trips")
    at = lambda column: trips.select("nu_ano", F.col(column).alias("code")).distinct().join(located.withColumnRenamed("geocodigo", "code"), "code").select("nu_ano", "code", "lon", "lat")
    closest = nearest(at(home), at(exam))

    start = located.select(F.col("geocodigo").alias(home), "lon", "lat")
    end = located.select(F.col("geocodigo").alias(exam), F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"))
    km = great_circle_km(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat"))
    travelled = trips.join(start, home).join(end, exam, "left").withColumn("km", km)
    n = F.when(F.col("km").isNotNull(), F.col("n"))
    per_city = travelled.groupBy("nu_ano", home).agg(F.sum("n").alias("candidates"), (F.sum(F.col("km") * n) / F.sum(n)).alias("mean_km"))
    out = null_safe_join(per_city, closest.select("nu_ano", F.col("code").alias(home), F.col("nearest").alias("nearest_city"), F.col("km").alias("nearest_km")), ["nu_ano", home], "left")
    # A mean of equal distances may round to just below them.
    mean = F.when(F.col("mean_km").isNotNull(), F.greatest("mean_km", "nearest_km"))
    return out.select("nu_ano", home, "candidates", "nearest_city", "nearest_km", mean.alias("mean_km"))
