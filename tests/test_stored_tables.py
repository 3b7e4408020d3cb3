"""Tables that jobs write, and very large groups, on rows made up for these tests."""

import tempfile

from pyspark.sql import functions as F

from tessera.operators import exam, layers, stats
from tessera.plans import exam_reports, map_layers


def test_composite_of_very_large_groups(spark):
    """Counts beyond ten digits, and an exact tie that rounds half to even."""
    groups = [(n, mean) for n in (3, 6, 7, 10**12) for mean in ("512.25", "512.35")]
    rows = spark.createDataFrame([(str(i), n, str(n), mean) for i, (n, mean) in enumerate(groups)], "k string, count long, n string, mean string")
    sums = [(F.col("n").cast("decimal(18,0)") * F.col("mean").cast("decimal(8,2)")).cast("decimal(26,8)").alias(f"s_{s}") for s in stats.SUBJECTS]
    partials = rows.select("k", "count", *sums, *[F.col("count").alias(f"n_{s}") for s in stats.SUBJECTS])
    found = stats.finish_scores(partials, ["k"]).orderBy(F.col("k").cast("int")).collect()
    assert [r.nota_med for r in found] == [512.2, 512.4] * 4


def test_reports_read_the_distinct_table(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/exam_records.parquet")
    path = tempfile.mkdtemp(prefix="tessera-distinct-") + "/t"
    exam_reports.write_distinct_rows(raw, path)
    table = exam_reports.write_distinct_rows(raw.unionByName(raw), path)
    assert table.count() == raw.distinct().count()
    want, got = exam.city_scores(raw), exam.city_scores(table)
    assert want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()
    scan = got._jdf.queryExecution().executedPlan().toString()
    assert "tx_respostas_mt" not in scan


def test_scored_cities_without_outline_stay_in_the_layer(spark, sf0001):
    raw, cities = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("exam_records", "city_shapes"))
    few = cities.limit(60).withColumn("geometry", F.when(F.col("record_no") % 2 == 0, F.col("geometry")))
    layer = layers.city_interactive_layer(raw, few)
    scored = layers.city_attributes(raw, few).filter("nota_med is not null")
    assert layer.count() == scored.count()
    features = layers.geojson_features(layer.filter("geometry is null"), "city")
    assert features.filter(~F.col("feature").contains('"geometry":null')).isEmpty()


def test_layers_are_written_with_what_is_drawn_on_them(spark, sf0001):
    layer = map_layers.state_interactive_layer(spark, sf0001)
    folder = layer.inputFiles()[0].rpartition("/layer/")[0]
    assert spark.read.parquet(f"{folder}/legend_breaks").count() > 0
