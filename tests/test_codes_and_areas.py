"""Code consistency and area reconciliation on small made-up rows and shapes."""

from helpers import exam_frame
from tessera.operators import geometry, quality

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def square(x0, y0, w):
    pts = [(x0, y0), (x0, y0 + w), (x0 + w, y0 + w), (x0 + w, y0), (x0, y0)]
    return [[[{"x": float(x), "y": float(y)} for x, y in pts]]]


def states(spark):
    return spark.createDataFrame(
        [(0, "UA", "11", "A", "R", square(0, 0, 2)), (1, "UB", "12", "B", "R", square(2, 0, 1))],
        f"record_no long, sigla string, geocodigo string, nome string, regiao string, geometry {GEOM}",
    )


def test_city_state_consistency_issues(spark):
    rows = [
        {"nu_inscricao": "1", "nu_ano": "2017", "co_municipio_residencia": "1100001", "co_uf_residencia": "11", "sg_uf_residencia": "UA"},
        {"nu_inscricao": "2", "nu_ano": "2017", "co_municipio_residencia": "1100001", "co_uf_residencia": "12", "sg_uf_residencia": "UB"},
        {"nu_inscricao": "3", "nu_ano": "2017", "co_municipio_residencia": "9999999", "co_uf_residencia": "99", "sg_uf_residencia": "ZZ"},
        {"nu_inscricao": "4", "nu_ano": "2017", "co_municipio_residencia": "1200001", "co_uf_residencia": "12", "sg_uf_residencia": "UA"},
        {"nu_inscricao": "5", "nu_ano": "2017", "co_municipio_residencia": None, "co_uf_residencia": "12", "sg_uf_residencia": "UA"},
    ]
    out = {(r.nu_ano, r.issue): r.rows for r in quality.city_state_consistency(exam_frame(spark, rows), states(spark)).collect()}
    # Row 2: prefix 11 vs state code 12.  Row 3: unknown prefix and no state 99.  Row 4: 12 is UB, not UA.
    assert out == {("2017", "code_prefix"): 1, ("2017", "unknown_state"): 1, ("2017", "abbreviation"): 2}


def test_state_area_reconciliation_gap_is_zero_when_cities_tile(spark):
    cities = spark.createDataFrame(
        [(0, "1100001", "a", square(0, 0, 1)), (1, "1100002", "b", square(1, 0, 1)), (2, "1100003", "c", square(0, 1, 1)),
         (3, "1100004", "d", square(1, 1, 1)), (4, "1200001", "e", square(2, 0, 0.5)), (5, "1200001", "e", None)],
        f"record_no long, geocodigo string, nome string, geometry {GEOM}",
    )
    out = {r.sigla: (r.cities, r.state_area, r.city_area, r.gap) for r in geometry.state_area_reconciliation(cities, states(spark)).collect()}
    assert out["UA"] == (4, 4.0, 4.0, 0.0)
    assert out["UB"] == (1, 1.0, 0.25, 0.75)
