"""Laws of the reports that no SQL statement pins down, checked on the sf0.01 tables or small rows."""

import json
import math

import pytest
from pyspark.sql import functions as F

from helpers import exam_frame
from tessera.functions.parse import lenient_decimal
from tessera.operators import exam, layers, prepare, quality


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return spark.read.parquet(f"{sf001}/exam_records.parquet").cache()


def test_approximate_distinct_within_five_percent(raw):
    approx = {(r.nu_ano, r.sg_uf_residencia): (r.candidates, r.rows) for r in exam.distinct_candidates_approx(raw).collect()}
    exact = raw.groupBy("nu_ano", "sg_uf_residencia").agg(F.countDistinct("nu_inscricao").alias("d"), F.count(F.lit(1)).alias("n"))
    for r in exact.collect():
        got, rows = approx[(r.nu_ano, r.sg_uf_residencia)]
        assert rows == r.n
        assert abs(got - r.d) <= 0.05 * r.d


def test_approximate_quantiles_within_rank_error(raw):
    out = exam.score_quantiles_approx(raw).where(F.col("subject") == "MT").collect()
    rows = prepare.eligible_rows(raw, ["nu_ano", "sg_uf_residencia", "nu_nota_mt"])
    vals = rows.select("nu_ano", "sg_uf_residencia", lenient_decimal("nu_nota_mt").cast("double").alias("v")).where("v IS NOT NULL")
    groups = {}
    for r in vals.collect():
        groups.setdefault((r.nu_ano, r.sg_uf_residencia), []).append(r.v)
    for r in out:
        v = sorted(groups[(r.nu_ano, r.sg_uf_residencia)])
        n = len(v)
        assert r.n == n
        for p, q in ((0.1, r.q10), (0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            lo = v.index(q) + 1
            hi = n - v[::-1].index(q)
            target = math.ceil(p * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_stratified_sample_laws(raw):
    a = exam.state_stratified_sample(raw, 0.01, seed=5).collect()
    b = exam.state_stratified_sample(raw, 0.01, seed=5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    sizes = {}
    for r in prepare.eligible_rows(raw, ["nu_ano", "sg_uf_residencia", "nu_inscricao", "co_municipio_residencia"]).collect():
        sizes[(r.nu_ano, r.sg_uf_residencia)] = sizes.get((r.nu_ano, r.sg_uf_residencia), 0) + 1
    got = {}
    for r in a:
        got[(r.nu_ano, r.sg_uf_residencia)] = got.get((r.nu_ano, r.sg_uf_residencia), 0) + 1
    for k, n in sizes.items():
        assert got[k] == max(1, math.floor(0.01 * n + 0.5))


def test_percentile_matches_brute_force(spark):
    rows = [{"nu_inscricao": str(i), "nu_ano": "2017", "in_treineiro": "0", "tp_presenca_cn": "1", "tp_presenca_ch": "1",
             "tp_presenca_lc": "1", "tp_presenca_mt": "1", "nu_nota_cn": str(s), "nu_nota_ch": "500", "nu_nota_lc": "500",
             "nu_nota_mt": "500", "nu_nota_redacao": "500"} for i, s in enumerate([400, 500, 500, 600, 700])]
    rows.append(dict(rows[0], nu_inscricao="99", nu_nota_mt="n/d"))  # an unreadable score leaves the row out
    out = {r.nu_inscricao: r.percentile for r in exam.candidate_percentile(exam_frame(spark, rows)).collect()}
    assert out == {"0": 0.0, "1": 0.25, "2": 0.25, "3": 0.75, "4": 1.0}


def test_quantile_classes_match_brute_force(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 5.0, 8.0, 13.0]
    df = spark.createDataFrame([("city", "2017", v) for v in vals] + [("city", "2017", None)], "layer string, nu_ano string, nota_med double")
    got = {r["class"]: (r.lower, r.upper, r.features) for r in layers.quantile_class_breaks(df).collect()}
    n = len(vals)
    for c in range(1, 6):
        lower = vals[0] if c == 1 else vals[math.ceil((c - 1) * n / 5) - 1]
        upper = vals[math.ceil(c * n / 5) - 1]
        feats = sum(1 for v in vals if (lower <= v if c == 1 else lower < v) and v <= upper)
        assert got[c] == (lower, upper, feats)


def test_geojson_round_trip(spark):
    geom = [[[{"x": -50.5, "y": -20.25}, {"x": -50.5, "y": -20.0}, {"x": -50.0, "y": -20.0}, {"x": -50.5, "y": -20.25}]]]
    df = spark.createDataFrame(
        [("2017", 7, "1100000", 'Vila "A"', "UA", 3, 512.2, "#000004", "<b>x</b>", geom),
         ("2017", 8, "1100001", "B", "UA", None, None, "#808080", "NA", geom)],
        "nu_ano string, record_no long, geocodigo string, nome string, sg_uf_residencia string, count long, "
        "nota_med double, colour string, popup string, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    rows = {r.record_no: json.loads(r.feature) for r in layers.geojson_features(df, "city").collect()}
    f = rows[7]
    assert f["type"] == "Feature" and f["geometry"]["type"] == "MultiPolygon"
    assert f["geometry"]["coordinates"] == [[[[p["x"], p["y"]] for p in geom[0][0]]]]
    assert f["properties"] == {"region_key": "1100000", "nome": 'Vila "A"', "sg_uf_residencia": "UA", "count": 3,
                               "nota_med": 512.2, "colour": "#000004", "popup": "<b>x</b>"}
    assert rows[8]["properties"]["count"] is None and rows[8]["properties"]["nota_med"] is None


def test_city_name_match_ignores_case_accents_and_blanks(spark):
    grid = "array<array<array<struct<x:double,y:double>>>>"
    cities = spark.createDataFrame([(0, "1100001", "São João", None), (1, "1100002", "Sao Joao", None), (2, "1100003", "Ita", None)],
                                   f"record_no long, geocodigo string, nome string, geometry {grid}")
    states = spark.createDataFrame([(0, "UA", "11", "A", "R")], "record_no long, sigla string, geocodigo string, nome string, regiao string")
    rows = [{"nu_inscricao": str(i), "nu_ano": "2017", "sg_uf_residencia": "UA", "no_municipio_residencia": n}
            for i, n in enumerate(["ITA", " ita  ", "Itá", "São João", "Nowhere"])]
    out = {r.no_municipio_residencia: r.matched_code for r in quality.city_name_match(exam_frame(spark, rows), cities, states).collect()}
    assert out["ITA"] == out[" ita  "] == out["Itá"] == "1100003"
    assert out["São João"] is None  # two layer cities share the normal form
    assert out["Nowhere"] is None
