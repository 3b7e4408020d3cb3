"""Runnable map-layer queries: polygons joined to statistics, styling and layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import style
from tessera.operators import geometry, layers
from tessera.session import output_root, stored
from tessera.sources.tables import read_table

STATIC_TOLERANCE = 0.025
INTERACTIVE_TOLERANCE = 0.008


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def city_polygon_join(spark: SparkSession, folder: str) -> DataFrame:
    return layers.city_polygon_join(_t(spark, folder, "exam_records"), _t(spark, folder, "city_shapes"))


def state_polygon_join(spark: SparkSession, folder: str) -> DataFrame:
    return layers.state_polygon_join(_t(spark, folder, "exam_records"), _t(spark, folder, "state_shapes"))


def value_domain(spark: SparkSession, folder: str) -> DataFrame:
    return layers.value_domain(
        _t(spark, folder, "exam_records"), _t(spark, folder, "city_shapes"), _t(spark, folder, "state_shapes")
    )


def colour_scale(spark: SparkSession, folder: str) -> DataFrame:
    return layers.colour_scale(
        _t(spark, folder, "exam_records"), _t(spark, folder, "city_shapes"), _t(spark, folder, "state_shapes")
    )


def legend_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return layers.legend_breaks(value_domain(spark, folder))


def axis_labels(spark: SparkSession, folder: str) -> DataFrame:
    feats = geometry.layer_features(_t(spark, folder, "city_shapes"), _t(spark, folder, "state_shapes"))
    return layers.axis_labels(geometry.layer_extent(feats))


def quantile_class_breaks(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "exam_records")
    c = layers.city_attributes(raw, _t(spark, folder, "city_shapes")).select(F.lit("city").alias("layer"), "nu_ano", "nota_med")
    s = layers.state_attributes(raw, _t(spark, folder, "state_shapes")).select(F.lit("state").alias("layer"), "nu_ano", "nota_med")
    return layers.quantile_class_breaks(c.unionByName(s))


def city_popups(spark: SparkSession, folder: str) -> DataFrame:
    a = layers.city_attributes(_t(spark, folder, "exam_records"), _t(spark, folder, "city_shapes"))
    return a.where(F.col("nota_med").isNotNull()).select(
        "nu_ano", "record_no", "sg_uf_residencia", style.city_popup("nome", "sg_uf_residencia", "nota_med", "count").alias("popup")
    )


def state_popups(spark: SparkSession, folder: str) -> DataFrame:
    a = layers.state_attributes(_t(spark, folder, "exam_records"), _t(spark, folder, "state_shapes"))
    return a.select("nu_ano", "record_no", "sigla", style.state_popup("nome", "nota_med", "count").alias("popup"))


def simplify_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Both layers simplified at the static-map tolerance."""
    return layers.simplify_outlines(_t(spark, folder, "city_shapes"), _t(spark, folder, "state_shapes"), STATIC_TOLERANCE)


def written(spark: SparkSession, folder: str, name: str, layer: DataFrame, **beside: DataFrame) -> DataFrame:
    """Write a finished layer and the tables that are drawn with it, replacing earlier ones; the layer as written."""
    root = output_root(spark, folder, name)
    for table, rows in {"layer": layer, **beside}.items():
        rows.write.mode("overwrite").parquet(f"{root}/{table}")
    return spark.read.schema(layer.schema).parquet(f"{root}/layer")


def _legend(attrs: DataFrame, layer: str) -> DataFrame:
    """The legend of a layer, from its own attribute rows."""
    return layers.legend_breaks(layers.domain_of(attrs).withColumn("layer", F.lit(layer)))


def city_static_layer(spark: SparkSession, folder: str) -> DataFrame:
    layer = layers.city_static_layer(_t(spark, folder, "exam_records"), _t(spark, folder, "city_shapes"), STATIC_TOLERANCE)
    return written(spark, folder, "city_static_layer", layer, boundary_lines=geometry.boundary_lines(_t(spark, folder, "state_shapes")))


def state_static_layer(spark: SparkSession, folder: str) -> DataFrame:
    layer = layers.state_static_layer(_t(spark, folder, "exam_records"), _t(spark, folder, "state_shapes"), STATIC_TOLERANCE)
    return written(spark, folder, "state_static_layer", layer)


def city_interactive_layer(spark: SparkSession, folder: str) -> DataFrame:
    raw, cities = _t(spark, folder, "exam_records"), _t(spark, folder, "city_shapes")
    attrs = stored(layers.city_attributes(raw, cities), "city-attributes")
    layer = layers.city_interactive_layer(raw, cities, INTERACTIVE_TOLERANCE, attrs=attrs)
    lines = geometry.boundary_lines(_t(spark, folder, "state_shapes"))
    return written(spark, folder, "city_interactive_layer", layer, boundary_lines=lines, legend_breaks=_legend(attrs, "city"))


def state_interactive_layer(spark: SparkSession, folder: str) -> DataFrame:
    raw, states = _t(spark, folder, "exam_records"), _t(spark, folder, "state_shapes")
    attrs = stored(layers.state_attributes(raw, states), "state-attributes")
    layer = layers.state_interactive_layer(raw, states, INTERACTIVE_TOLERANCE, attrs=attrs)
    return written(spark, folder, "state_interactive_layer", layer, legend_breaks=_legend(attrs, "state"))
