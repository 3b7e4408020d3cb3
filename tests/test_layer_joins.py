"""Statistics on polygons, score ranges, extents, keys and the quick look, worked out by hand on rows made up for these tests."""

import pytest
from helpers import exam_frame

from tessera.operators import exam, geometry, layers, prepare

POLYGONS = "array<array<array<struct<x:double,y:double>>>>"


def ring(west, south, east, north):
    return [(float(x), float(y)) for x, y in ((west, south), (west, north), (east, north), (east, south), (west, south))]


def sitting(i, city, state, score, year="2017", **more):
    scores = {f"nu_nota_{s}": score for s in ("cn", "ch", "lc", "mt", "redacao")}
    present = {f"tp_presenca_{t}": "1" for t in ("cn", "ch", "lc", "mt")}
    return {"nu_inscricao": str(i), "nu_ano": year, "co_municipio_residencia": city, "sg_uf_residencia": state, "in_treineiro": "0", **present, **scores, **more}


@pytest.fixture(scope="module")
def raw(spark):
    """City 10 under two states, an unknown and a missing code, an unreadable score, and an edition without eligible rows."""
    rows = [
        sitting(1, "10", "AA", "500"), sitting(2, "10", "AA", "600"), sitting(3, "10", "BB", "700"), sitting(4, "20", "BB", "n/d"),
        sitting(5, "99", "AA", "400"), sitting(6, None, "AA", "300"), sitting(7, "20", None, "450"), sitting(8, "10", "AA", "900", year="2018", in_treineiro="1"),
    ]
    return exam_frame(spark, [*rows, rows[0]])


@pytest.fixture(scope="module")
def cities(spark):
    rows = [(0, "10", "Ten", [[ring(0, 0, 1, 1)]], 4674), (1, "20", "Twenty", [[ring(1, 0, 2, 3), ring(1.2, 1, 1.5, 2)], [ring(-4, 7, -3, 8)]], 4674), (2, "30", "Thirty", None, 4674), (3, "10", "Ten again", [[ring(5, 5, 6, 6)]], 4674)]
    return spark.createDataFrame(rows, f"record_no bigint, geocodigo string, nome string, geometry {POLYGONS}, srid int")


@pytest.fixture(scope="module")
def states(spark):
    rows = [(0, "AA", "1", "State A", "North", [[ring(0, 0, 2, 3)]], 4674), (1, "CC", "3", "State C", "South", [[ring(-9, -9, -8, -8)]], 4674)]
    return spark.createDataFrame(rows, f"record_no bigint, sigla string, geocodigo string, nome string, regiao string, geometry {POLYGONS}, srid int")


def test_every_city_polygon_gets_its_statistics_or_none(raw, cities):
    found = {(r.nu_ano, r.record_no, r.sg_uf_residencia): (r["count"], r.nota_med) for r in layers.city_polygon_join(raw, cities).collect()}
    want = {("2017", record, state): stats for record in (0, 3) for state, stats in (("AA", (2, 550.0)), ("BB", (1, 700.0)))}
    want |= {("2017", 1, "BB"): (1, None), ("2017", 1, None): (1, 450.0), ("2017", 2, None): (None, None)}
    want |= {("2018", record, None): (None, None) for record in range(4)}
    assert found == want


def test_every_state_polygon_gets_its_statistics_or_none(raw, states):
    found = {(r.nu_ano, r.sigla): (r["count"], r.nota_med, r.nu_nota_cn) for r in layers.state_polygon_join(raw, states).collect()}
    assert found == {("2017", "AA"): (4, 450.0, 450.0), ("2017", "CC"): (None,) * 3, ("2018", "AA"): (None,) * 3, ("2018", "CC"): (None,) * 3}


def test_typed_rows_give_the_same_statistics(raw, cities):
    key = lambda df: sorted(str(tuple(r)) for r in df.collect())
    assert key(layers.city_polygon_join(prepare.typed_rows(raw), cities)) == key(layers.city_polygon_join(raw, cities))


def test_score_ranges_count_scored_features_only(raw, cities, states):
    found = {tuple(r) for r in layers.value_domain(raw, cities, states).collect()}
    assert found == {("city", "2017", 450.0, 700.0, 5), ("state", "2017", 450.0, 450.0, 1)}


def test_extents_and_bounds_cover_islands_and_skip_missing_outlines(cities, states):
    features = geometry.layer_features(cities, states)
    assert {tuple(r) for r in geometry.layer_extent(features).collect()} == {("city", -4.0, 6.0, 0.0, 8.0), ("state", -9.0, 2.0, -9.0, 3.0)}
    bounds = {(r.layer, r.record_no): (r.min_x, r.max_x, r.min_y, r.max_y, r.points) for r in geometry.feature_bounds(features).collect()}
    assert bounds[("city", 1)] == (-4.0, 2.0, 0.0, 8.0, 15) and ("city", 2) not in bounds


def test_numeric_region_codes_become_text_keys(spark):
    numbered = spark.createDataFrame([(0, 1100015, "A", None)], f"record_no bigint, geocodigo int, nome string, geometry {POLYGONS}")
    row = geometry.layer_features(numbered).first()
    assert (row.layer, row.region_key, row.geometry) == ("city", "1100015", None)


def test_quick_look_returns_rows_of_the_table_cut_to_five_columns(spark, raw):
    columns = raw.columns[:5]
    known = {tuple(r) for r in raw.select(*columns).collect()}
    few = exam.preview_rows(spark, raw, n=4)
    assert few.columns == columns and few.count() == 4 and {tuple(r) for r in few.collect()} <= known
    assert exam.preview_rows(spark, raw).count() == raw.count() == 9


def test_eligible_candidates_are_distinct_and_keep_their_text(raw):
    found = prepare.eligible_candidates(raw).collect()
    assert sorted(r.nu_inscricao for r in found) == list("1234567")
    assert next(r.nu_nota_mt for r in found if r.nu_inscricao == "4") == "n/d"
