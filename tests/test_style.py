"""Labels, colours, ticks and popups on worked examples."""
from tessera.operators import layers


def one_col(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr).collect()]


def test_legend_ticks(spark):
    d = spark.createDataFrame([("city", "2017", 471.4, 601.1), ("state", "2017", 500.0, 500.0)], "layer string, nu_ano string, lo double, hi double")
    rows = layers.legend_breaks(d).collect()
    city = sorted(r.tick for r in rows if r.layer == "city")
    assert city == [480.0, 500.0, 520.0, 540.0, 560.0, 580.0, 600.0]
    assert [r.label for r in rows if r.layer == "city"][0] in {"480", "500", "520", "540", "560", "580", "600"}
    assert [r.tick for r in rows if r.layer == "state"] == [500.0]
