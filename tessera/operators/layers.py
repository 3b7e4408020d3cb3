"""Map layers: statistics attached to polygons, styled and simplified.

The polygon layers are fixed in size while the microdata grows, so every
job aggregates candidates first (one shuffle, partial aggregation absorbs
big cities), joins the small per-region statistics to slim polygon
attributes, and attaches geometry last by record number.  Geometry is
simplified once per record, never once per edition, and is never shuffled:
the attribute side, bounded by features times editions, is broadcast after
its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import style
from tessera.operators import exam, geometry, simplify
from tessera.session import sized_broadcast, stored

STAT_COLUMNS = ("count", "nu_nota_ch", "nu_nota_cn", "nu_nota_lc", "nu_nota_mt", "nu_nota_redacao", "nota_med")


def editions(raw: DataFrame) -> list[str]:
    """Distinct editions of the microdata (a handful of values, read from one column)."""
    return sorted(r[0] for r in raw.select("nu_ano").where(F.col("nu_ano").isNotNull()).distinct().collect())


def per_edition(df: DataFrame, values: list[str]) -> DataFrame:
    """``df`` repeated once per edition, with an ``nu_ano`` column."""
    return df.withColumn("nu_ano", F.explode(F.array(*[F.lit(v) for v in values]).cast("array<string>")))


def city_attributes(raw: DataFrame, cities: DataFrame, partials: DataFrame | None = None) -> DataFrame:
    """Per edition and city record: the matching city statistics, or NULLs.

    A code seen under two states gives two rows; statistics that match no
    record vanish; NULL codes never match.
    """
    partials = stored(exam.city_partials(raw), "city-partials") if partials is None else partials
    stats = exam.city_scores_full(raw, partials).where(F.col("co_municipio_residencia").isNotNull())
    stats = sized_broadcast(stats, 2_000_000)
    polys = per_edition(cities.select("record_no", "geocodigo", "nome"), editions(raw))
    j = polys.join(
        stats,
        (polys["nu_ano"] == stats["nu_ano"]) & (polys["geocodigo"] == stats["co_municipio_residencia"]),
        "left",
    )
    return j.select(polys["nu_ano"], "record_no", "geocodigo", "nome", "sg_uf_residencia", *STAT_COLUMNS)


def state_attributes(raw: DataFrame, states: DataFrame, partials: DataFrame | None = None) -> DataFrame:
    """Per edition and state record: the state's statistics, or NULLs."""
    partials = stored(exam.city_partials(raw), "city-partials") if partials is None else partials
    stats = exam.state_scores_full(raw, partials).where(F.col("sg_uf_residencia").isNotNull())
    stats = sized_broadcast(stats, 2_000_000)
    polys = per_edition(states.select("record_no", "sigla", "nome", "regiao"), editions(raw))
    j = polys.join(
        stats, (polys["nu_ano"] == stats["nu_ano"]) & (polys["sigla"] == stats["sg_uf_residencia"]), "left"
    )
    return j.select(polys["nu_ano"], "record_no", "sigla", "nome", "regiao", *STAT_COLUMNS)


def attach_geometry(attrs: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add each record's ``geometry`` to the attribute rows without moving geometry."""
    side = sized_broadcast(attrs, 5_000_000)
    return shapes.select("record_no", "geometry").join(side, "record_no")


def city_polygon_join(raw: DataFrame, cities: DataFrame) -> DataFrame:
    attrs = city_attributes(raw, cities)
    j = attach_geometry(attrs, cities)
    return j.select("nu_ano", "record_no", "geocodigo", "nome", "sg_uf_residencia", *STAT_COLUMNS, "geometry")


def state_polygon_join(raw: DataFrame, states: DataFrame) -> DataFrame:
    attrs = state_attributes(raw, states)
    j = attach_geometry(attrs, states)
    return j.select("nu_ano", "record_no", "sigla", "nome", "regiao", *STAT_COLUMNS, "geometry")


def domain_of(rows: DataFrame) -> DataFrame:
    """``lo, hi, features`` of the rounded score per edition (NULL scores ignored)."""
    return (
        rows.where(F.col("nota_med").isNotNull())
        .groupBy("nu_ano")
        .agg(F.min("nota_med").alias("lo"), F.max("nota_med").alias("hi"), F.count(F.lit(1)).alias("features"))
    )


def coloured(rows: DataFrame, domain: DataFrame) -> DataFrame:
    """Rows with ``colour`` from the scale fitted to their edition's domain."""
    d = F.broadcast(domain.select("nu_ano", "lo", "hi"))  # one row per edition
    j = rows.join(d, "nu_ano", "left")
    return j.withColumn("colour", style.scale_colour("nota_med", "lo", "hi")).drop("lo", "hi")


def styled_city_attributes(
    raw: DataFrame, cities: DataFrame, partials: DataFrame | None = None, attrs: DataFrame | None = None
) -> DataFrame:
    """Scored city rows with colour and popup (``attrs``: precomputed city attributes, if any)."""
    base = city_attributes(raw, cities, partials) if attrs is None else attrs
    attrs = base.where(F.col("nota_med").isNotNull())
    out = coloured(attrs, domain_of(attrs))
    return out.withColumn("popup", style.city_popup("nome", "sg_uf_residencia", "nota_med", "count"))


def styled_state_attributes(
    raw: DataFrame, states: DataFrame, partials: DataFrame | None = None, attrs: DataFrame | None = None
) -> DataFrame:
    """All state rows with colour (grey when unscored) and the state's own popup."""
    attrs = state_attributes(raw, states, partials) if attrs is None else attrs
    out = coloured(attrs, domain_of(attrs))
    return out.withColumn("popup", style.state_popup("nome", "nota_med", "count"))


def value_domain(raw: DataFrame, cities: DataFrame, states: DataFrame, partials: DataFrame | None = None) -> DataFrame:
    partials = stored(exam.city_partials(raw), "city-partials") if partials is None else partials
    return domains(city_attributes(raw, cities, partials), state_attributes(raw, states, partials))


def domains(city_attrs: DataFrame, state_attrs: DataFrame) -> DataFrame:
    """Score range of both layers per edition, from their attribute rows."""
    c = domain_of(city_attrs).withColumn("layer", F.lit("city"))
    s = domain_of(state_attrs).withColumn("layer", F.lit("state"))
    return c.unionByName(s).select("layer", "nu_ano", "lo", "hi", "features")


def colour_scale(raw: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    c = styled_city_attributes(raw, cities).select(
        F.lit("city").alias("layer"), "nu_ano", "record_no", F.col("geocodigo").alias("region_key"),
        "sg_uf_residencia", "nota_med", "colour",
    )
    s = styled_state_attributes(raw, states).select(
        F.lit("state").alias("layer"), "nu_ano", "record_no", F.col("sigla").alias("region_key"),
        F.lit(None).cast("string").alias("sg_uf_residencia"), "nota_med", "colour",
    )
    return c.unionByName(s)


def legend_breaks(domain: DataFrame) -> DataFrame:
    """Round ticks over each layer and edition's score range, with label and colour."""
    ticks = domain.select("layer", "nu_ano", "lo", "hi", F.explode(style.tick_values("lo", "hi")).alias("tick"))
    return ticks.select(
        "layer",
        "nu_ano",
        "tick",
        style.number_text("tick").alias("label"),
        style.scale_colour("tick", "lo", "hi").alias("colour"),
    )


def axis_labels(extent: DataFrame) -> DataFrame:
    """Longitude and latitude ticks of each layer's extent, labelled with hemisphere suffixes."""
    axes = extent.select(
        "layer",
        F.explode(
            F.array(
                F.struct(F.lit("x").alias("axis"), F.col("min_long").alias("lo"), F.col("max_long").alias("hi")),
                F.struct(F.lit("y").alias("axis"), F.col("min_lat").alias("lo"), F.col("max_lat").alias("hi")),
            )
        ).alias("a"),
    ).select("layer", "a.axis", "a.lo", "a.hi")
    ticks = axes.select("layer", "axis", F.explode(style.tick_values("lo", "hi")).alias("tick"))
    label = F.when(F.col("axis") == "x", style.lon_label("tick")).otherwise(style.lat_label("tick"))
    return ticks.select("layer", "axis", "tick", label.alias("label"))


def quantile_class_breaks(scores: DataFrame, classes: int = 5) -> DataFrame:
    """Quantile class bounds of each layer and edition's feature scores.

    ``scores`` has ``layer, nu_ano, nota_med``.  Values are ranked per layer
    and edition (bounded by the number of features), class bounds are read
    at ranks ceil(c * n / classes), and class sizes come from cumulative
    counts, so no value is compared with every class.
    """
    from pyspark.sql import Window

    v = scores.where(F.col("nota_med").isNotNull()).select("layer", "nu_ano", "nota_med")
    part = Window.partitionBy("layer", "nu_ano")
    ranked = v.select(
        "layer", "nu_ano", "nota_med",
        F.row_number().over(part.orderBy("nota_med")).alias("rk"),
        F.count(F.lit(1)).over(part).alias("n"),
    )
    cls = ranked.select("layer", "nu_ano", "n").distinct().select(
        "layer", "nu_ano", "n", F.explode(F.sequence(F.lit(1), F.lit(classes))).alias("class")
    )
    cls = cls.select(
        "layer", "nu_ano", "class",
        F.when(F.col("class") == 1, F.lit(1)).otherwise(F.ceil((F.col("class") - 1) * F.col("n") / classes)).cast("long").alias("lo_rank"),
        F.ceil(F.col("class") * F.col("n") / classes).cast("long").alias("hi_rank"),
    )
    at = ranked.select("layer", "nu_ano", F.col("rk").alias("_rk"), F.col("nota_med").alias("_v"))
    lo = at.withColumnRenamed("_rk", "lo_rank").withColumnRenamed("_v", "lower")
    hi = at.withColumnRenamed("_rk", "hi_rank").withColumnRenamed("_v", "upper")
    b = cls.join(lo, ["layer", "nu_ano", "lo_rank"]).join(hi, ["layer", "nu_ano", "hi_rank"])
    # Cumulative counts per distinct value: how many values are <= and < it.
    cnt = v.groupBy("layer", "nu_ano", "nota_med").agg(F.count(F.lit(1)).alias("k"))
    cum = cnt.select(
        "layer", "nu_ano", "nota_med",
        F.sum("k").over(part.orderBy("nota_med").rowsBetween(Window.unboundedPreceding, 0)).alias("le"),
        "k",
    ).withColumn("lt", F.col("le") - F.col("k"))
    le_u = cum.select("layer", "nu_ano", F.col("nota_med").alias("upper"), F.col("le").alias("le_upper"))
    at_l = cum.select("layer", "nu_ano", F.col("nota_med").alias("lower"), F.col("le").alias("le_lower"), F.col("lt").alias("lt_lower"))
    b = b.join(le_u, ["layer", "nu_ano", "upper"]).join(at_l, ["layer", "nu_ano", "lower"])
    feats = F.col("le_upper") - F.when(F.col("class") == 1, F.col("lt_lower")).otherwise(F.col("le_lower"))
    return b.select("layer", "nu_ano", F.col("class").cast("int").alias("class"), "lower", "upper", feats.cast("bigint").alias("features"))


def simplified(shapes: DataFrame, tolerance: float) -> DataFrame:
    """``record_no, geometry`` of every record, simplified once; a missing geometry stays missing."""
    return simplify.simplify_features(shapes.select("record_no", "geometry"), tolerance)


def city_interactive_layer(raw: DataFrame, cities: DataFrame, tolerance: float = 0.008, partials: DataFrame | None = None, attrs: DataFrame | None = None) -> DataFrame:
    attrs = styled_city_attributes(raw, cities, partials, attrs)
    j = attach_geometry(attrs, simplified(cities, tolerance))
    return j.select(
        "nu_ano", "record_no", "geocodigo", "nome", "sg_uf_residencia", "count", "nota_med", "colour", "popup", "geometry"
    )


def state_interactive_layer(raw: DataFrame, states: DataFrame, tolerance: float = 0.008, partials: DataFrame | None = None, attrs: DataFrame | None = None) -> DataFrame:
    attrs = styled_state_attributes(raw, states, partials, attrs)
    j = attach_geometry(attrs, simplified(states, tolerance))
    return j.select("nu_ano", "record_no", "sigla", "nome", "count", "nota_med", "colour", "popup", "geometry")


def _vertices(features: DataFrame) -> DataFrame:
    return geometry.vertex_table(features)


def city_static_layer(raw: DataFrame, cities: DataFrame, tolerance: float = 0.025, partials: DataFrame | None = None, attrs: DataFrame | None = None) -> DataFrame:
    attrs = styled_city_attributes(raw, cities, partials, attrs).drop("popup")
    feats = attach_geometry(attrs, simplified(cities, tolerance))
    v = _vertices(feats)
    return v.select(
        "nu_ano", "id", "piece", "order", "hole", "group", "long", "lat",
        "geocodigo", "nome", "sg_uf_residencia", "count", "nota_med", "colour",
    )


def state_static_layer(raw: DataFrame, states: DataFrame, tolerance: float = 0.025, partials: DataFrame | None = None, attrs: DataFrame | None = None) -> DataFrame:
    attrs = styled_state_attributes(raw, states, partials, attrs).drop("popup")
    feats = attach_geometry(attrs, simplified(states, tolerance))
    v = _vertices(feats)
    return v.select(
        "nu_ano", "id", "piece", "order", "hole", "group", "long", "lat", "sigla", "nome", "count", "nota_med", "colour"
    )


def simplify_outlines(cities: DataFrame, states: DataFrame, tolerance: float) -> DataFrame:
    feats = geometry.layer_features(cities, states).where(F.col("geometry").isNotNull())
    return simplify.simplify_features(feats, tolerance)


def geojson_features(layer_rows: DataFrame, layer: str) -> DataFrame:
    """One GeoJSON Feature per interactive-layer row, NULL values kept as JSON null."""
    key = "geocodigo" if layer == "city" else "sigla"
    state = F.col("sg_uf_residencia") if layer == "city" else F.lit(None).cast("string")
    coords = F.transform(
        "geometry", lambda poly: F.transform(poly, lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"])))
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.when(F.col("geometry").isNotNull(), F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates"))).alias("geometry"),
        F.struct(
            F.col(key).alias("region_key"),
            F.col("nome").alias("nome"),
            state.alias("sg_uf_residencia"),
            F.col("count").alias("count"),
            F.col("nota_med").alias("nota_med"),
            F.col("colour").alias("colour"),
            F.col("popup").alias("popup"),
        ).alias("properties"),
    )
    return layer_rows.select(
        F.lit(layer).alias("layer"),
        "nu_ano",
        "record_no",
        state.alias("sg_uf_residencia"),
        F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"),
    )
