"""Republishing the interactive maps after score revisions: only what changed is written again.

The published layers are stored in ``PARTS`` folders for each edition, by
record number.  A refresh finds the features whose score or colour differs,
cuts outlines for cities that had none on the map, and replaces the
folders that hold a changed feature.  All other files stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import exam, layers
from tessera.operators.stats import null_safe_join
from tessera.plans.exam_reports import write_typed_rows
from tessera.session import output_root, sized_broadcast, stored
from tessera.sources.tables import read_table
from tessera.streaming.revisions import revised_partials

PARTS = 16
TOLERANCE = 0.008
#: What names a feature in each layer; a city seen under two states has two.
KEYS = {"city": ["nu_ano", "record_no", "sg_uf_residencia"], "state": ["nu_ano", "record_no"]}
REGION = {"city": "geocodigo", "state": "sigla"}


def styled(rows: DataFrame, shapes: DataFrame, layer: str, partials: DataFrame) -> DataFrame:
    """The layer's attribute rows with colour and popup, built from score partials."""
    build = layers.styled_city_attributes if layer == "city" else layers.styled_state_attributes
    columns = ["nu_ano", "record_no", REGION[layer], "nome", *(["sg_uf_residencia"] if layer == "city" else []), "count", "nota_med", "colour", "popup"]
    return build(rows, shapes, partials).select(*columns)


def write_parts(features: DataFrame, path: str, only_changed: bool) -> None:
    """Write a layer by edition and part; with ``only_changed``, the folders of the given rows alone are replaced."""
    rows = features.withColumn("edition", F.col("nu_ano")).withColumn("part", F.pmod("record_no", F.lit(PARTS)))
    mode = "dynamic" if only_changed else "static"
    rows.repartition("edition", "part").write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("edition", "part").parquet(path)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """A published layer."""
    return spark.read.parquet(path).drop("edition", "part")


def write_legend(domain: DataFrame, path: str, only_changed: bool) -> None:
    """Write the legends of maps (``layer, nu_ano, lo, hi``), each in its own folder."""
    ticks = layers.legend_breaks(domain).withColumn("map", F.concat_ws("-", "layer", "nu_ano"))
    ticks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if only_changed else "static").partitionBy("map").parquet(path)


def publish(attributes: DataFrame, shapes: DataFrame, path: str) -> None:
    """Write a whole layer: attribute rows with their simplified outlines."""
    write_parts(layers.attach_geometry(attributes, layers.simplified(shapes, TOLERANCE)), path, only_changed=False)


def changes(old: DataFrame, new: DataFrame, layer: str) -> DataFrame:
    """Features whose score or colour differs; the values of one that is new or gone are NULL on the other side."""
    keys, facts = KEYS[layer], ["nota_med", "colour"]
    before = old.select(*keys, F.lit(True).alias("was"), *[F.col(c).alias(f"old_{c}") for c in facts])
    both = null_safe_join(new.withColumn("is", F.lit(True)), before, keys, "full")
    differs = ~F.col("was").eqNullSafe(F.col("is"))
    for c in facts:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return both.where(differs)


def update(published: DataFrame, changed: DataFrame, shapes: DataFrame, layer: str, path: str) -> None:
    """Replace the changed features of a published layer, in the folders that hold them."""
    keys = KEYS[layer]
    part = F.pmod("record_no", F.lit(PARTS))
    touched = changed.select("nu_ano", part.alias("part")).distinct()
    around = published.withColumn("part", part).join(F.broadcast(touched), ["nu_ano", "part"], "left_semi").drop("part")  # at most PARTS rows an edition
    kept = null_safe_join(around, changed.select(*keys), keys, "left_anti")
    records = sized_broadcast(changed.select("record_no").distinct())
    outlines = layers.simplified(shapes.join(records, "record_no", "left_semi"), TOLERANCE)
    renewed = layers.attach_geometry(changed.where("is").select(*[c for c in published.columns if c != "geometry"]), outlines)
    # Stored first, because the folders that it replaces are still being read.
    write_parts(stored(kept.unionByName(renewed), f"{layer}-renewed"), path, only_changed=True)


def refresh_maps(raw: DataFrame, revisions: DataFrame, cities: DataFrame, states: DataFrame, out_dir: str) -> DataFrame:
    """Publish both interactive layers and their legends as delivered, apply the revisions, and return what they changed.

    One row for each feature with another score or colour.  A colour can change where the score does
    not, because the edition's range moved; then the map's legend is written again too.
    Repeated revisions, and their order, change nothing.
    """
    spark = raw.sparkSession
    typed = write_typed_rows(raw, f"{out_dir}/typed_rows")
    before, after = stored(exam.city_partials(typed), "published-partials"), stored(revised_partials(typed, revisions), "revised-partials")
    found = []
    for layer, shapes in (("city", cities), ("state", states)):
        path = f"{out_dir}/{layer}_interactive_layer"
        old, new = (stored(styled(typed, shapes, layer, p), f"{layer}-attributes") for p in (before, after))
        publish(old, shapes, path)
        old_domain, new_domain = (layers.domain_of(x).select(F.lit(layer).alias("layer"), "nu_ano", "lo", "hi") for x in (old, new))
        write_legend(old_domain, f"{out_dir}/{layer}_legend_breaks", only_changed=False)

        changed = stored(changes(old, new, layer), f"{layer}-changes")
        update(read_layer(spark, path), changed, shapes, layer, path)
        write_legend(new_domain.exceptAll(old_domain), f"{out_dir}/{layer}_legend_breaks", only_changed=True)
        state = F.col("sg_uf_residencia") if layer == "city" else F.lit(None).cast("string")
        found.append(changed.select(
            F.lit(layer).alias("layer"), "nu_ano", "record_no", F.col(REGION[layer]).alias("region_key"), state.alias("sg_uf_residencia"),
            "old_nota_med", "nota_med", "old_colour", "colour", "popup",
        ))
    return found[0].unionByName(found[1])


def map_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The interactive maps of a folder's tables, brought up to date with its score revisions; returns the changed features."""
    tables = [read_table(spark, folder, name) for name in ("exam_records", "score_revisions", "city_shapes", "state_shapes")]
    return refresh_maps(*tables, output_root(spark, folder, "map_refresh"))
