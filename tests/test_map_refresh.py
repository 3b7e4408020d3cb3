"""Refreshed map layers equal layers built anew from revised rows, and untouched files stay."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import geometry, layers
from tessera.plans import map_refresh
from tessera.sources.tables import read_table
from tessera.streaming import revisions


def rows_of(df):
    """Rows as comparable text, outlines by their digest."""
    plain = df.withColumn("geometry", F.sha2(F.to_json("geometry"), 256)) if "geometry" in df.columns else df
    return sorted(str(tuple(r[c] for c in sorted(plain.columns))) for r in plain.collect())


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [read_table(spark, f"{data_root}/sf0.001", n) for n in ("exam_records", "score_revisions", "city_shapes", "state_shapes")]


def test_refreshed_layers_equal_layers_built_in_full(spark, tables, tmp_path):
    raw, feed, cities, states = tables
    changed = map_refresh.refresh_maps(raw, feed, cities, states, str(tmp_path)).cache()
    again = map_refresh.refresh_maps(raw, feed.unionByName(feed).orderBy(F.desc("revision_id")), cities, states, f"{tmp_path}/again")
    assert rows_of(changed) == rows_of(again) and changed.count() > 0
    assert changed.where("nota_med <=> old_nota_med and colour <=> old_colour").count() == 0

    partials = revisions.revised_partials(raw, feed)
    for layer, shapes, build in (("city", cities, layers.city_interactive_layer), ("state", states, layers.state_interactive_layer)):
        published = map_refresh.read_layer(spark, f"{tmp_path}/{layer}_interactive_layer")
        full = build(raw, shapes, partials=partials)
        assert sorted(published.columns) == sorted(full.columns) and rows_of(published) == rows_of(full)
        domain = layers.domain_of(full).withColumn("layer", F.lit(layer))
        assert rows_of(spark.read.parquet(f"{tmp_path}/{layer}_legend_breaks").drop("map")) == rows_of(layers.legend_breaks(domain))
    scores = {(r.nu_ano, r.co_municipio_residencia, r.sg_uf_residencia): r.nota_med for r in revisions.revised_city_scores(raw, feed).collect()}
    for r in changed.where("layer = 'city'").collect():
        assert scores[r.nu_ano, r.region_key, r.sg_uf_residencia] == r.nota_med


def test_without_revisions_nothing_changes(tables, tmp_path):
    raw, feed, cities, states = tables
    assert map_refresh.refresh_maps(raw, feed.limit(0), cities, states, str(tmp_path)).count() == 0


def test_only_folders_of_changed_features_are_written(spark, tmp_path):
    square = [[[(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]]]
    shapes = spark.createDataFrame([(i, square) for i in (1, 2, 3)], f"record_no bigint, geometry {geometry.GEOMETRY_TYPE}")
    attributes = lambda *scores: spark.createDataFrame([("2017", i, "S", float(s), "#000000") for i, s in scores], "nu_ano string, record_no bigint, sigla string, nota_med double, colour string")
    path = f"{tmp_path}/layer"
    old, new = attributes((1, 500), (2, 600)), attributes((1, 500), (2, 601), (3, 700))
    map_refresh.publish(old, shapes, path)
    files = lambda: {p.parent.name: p.name for p in (tmp_path / "layer").rglob("*.parquet")}
    before = files()
    changed = map_refresh.changes(old, new, "state")
    assert sorted((r.record_no, r.old_nota_med, r.nota_med) for r in changed.collect()) == [(2, 600, 601), (3, None, 700)]
    map_refresh.update(map_refresh.read_layer(spark, path), changed, shapes, "state", path)
    after = files()
    assert after["part=1"] == before["part=1"] and after["part=2"] != before["part=2"] and "part=3" in after
    assert sorted((r.record_no, r.nota_med) for r in map_refresh.read_layer(spark, path).collect()) == [(1, 500), (2, 601), (3, 700)]
