"""Composite scores on a hand-made table whose answers are worked out by hand."""

import pytest

from helpers import exam_frame
from tessera.operators import exam, prepare

# Made-up candidates: (registration, city, state, trainee, presence CN CH LC MT, scores CN CH LC MT essay).
ROWS = [
    ("1", "1100000", "UA", "0", "1", "1", "1", "1", "500", "500", "500", "500", "700"),
    ("2", "1100000", "UA", "0", "1", "1", "1", "1", "600", "600", "600", "600", None),
    ("3", "1100000", "UA", "1", "1", "1", "1", "1", "900", "900", "900", "900", "1000"),
    ("4", "1100000", "UA", "0", "1", "1", "1", "0", "900", "900", "900", None, "1000"),
    ("5", "1100000", "UA", None, "1", "1", "1", "1", "900", "900", "900", "900", "1000"),
    ("6", "1100001", "UA", "0", "1", "1", "1", "1", "400", "400", "400", "400", "0"),
    ("7", "1100002", "UA", "0", "1", "1", "1", "1", "450", "450", "450", "n/d", None),
    ("8", "1100003", "UA", "0", "2", "1", "1", "1", None, "700", "700", "700", "700"),
    ("9", "1200000", "UB", "0", "1", "1", "1", "1", "512", "512", "512", "512", "512"),
    ("10", "1200000", "UB", "0", "1", "1", "1", "1", "512.5", "512.5", "512.5", "512.5", "512.5"),
    ("11", None, "UB", "0", "1", "1", "1", "1", "700", "700", "700", "700", "700"),
]


def raw(spark, extra=()):
    cols = ["nu_inscricao", "co_municipio_residencia", "sg_uf_residencia", "in_treineiro", "tp_presenca_cn",
            "tp_presenca_ch", "tp_presenca_lc", "tp_presenca_mt", "nu_nota_cn", "nu_nota_ch", "nu_nota_lc",
            "nu_nota_mt", "nu_nota_redacao"]
    rows = [dict(zip(cols, r), nu_ano="2017") for r in [*ROWS, *extra]]
    return exam_frame(spark, rows)


@pytest.fixture(scope="module")
def city(spark):
    out = exam.city_scores(raw(spark)).collect()
    return {(r.co_municipio_residencia, r.sg_uf_residencia): (r["count"], r.nota_med) for r in out}


def test_city_groups(city):
    assert city[("1100000", "UA")] == (2, 580.0)  # trainee, absentee and NULL flag drop out
    assert city[("1100001", "UA")] == (1, 320.0)  # a zero essay counts
    assert city[("1100002", "UA")] == (1, None)  # bad cast and a missing subject
    assert ("1100003", "UA") not in city  # presence code 2 is not 1
    assert city[("1200000", "UB")] == (2, 512.2)  # 512.25 rounds half to even
    assert city[(None, "UB")] == (1, 700.0)  # a NULL code forms a group


def test_state_groups_pool_candidates(spark):
    out = {r.sg_uf_residencia: (r["count"], r.nota_med) for r in exam.state_scores(raw(spark)).collect()}
    assert out["UA"] == (4, 462.5)
    assert out["UB"] == (3, 574.8)


def test_identical_rows_count_once_but_versions_count(spark):
    again = ROWS[0]
    other = ("1", "1100000", "UA", "0", "1", "1", "1", "1", "500", "500", "500", "600", "700")
    out = {
        (r.co_municipio_residencia, r.sg_uf_residencia): r["count"]
        for r in exam.city_scores(raw(spark, [again, other])).collect()
    }
    assert out[("1100000", "UA")] == 3


def test_city_means_keep_own_denominators(spark):
    r = {x.co_municipio_residencia: x for x in exam.city_means(raw(spark)).collect()}["1100000"]
    assert r.nu_nota_redacao == 700.0 and r.nu_nota_cn == 550.0


def test_typed_subset_is_lenient(spark):
    rows = [{"nu_inscricao": "1", "nu_ano": "2017", "in_treineiro": "2", "nu_nota_cn": " 498.1 ",
             "nu_nota_ch": "512,3", "nu_nota_lc": "", "nu_nota_mt": "1d", "tp_presenca_cn": "1.0"}]
    t = prepare.typed_subset(exam_frame(spark, rows)).collect()[0]
    assert t.in_treineiro is None
    assert (t.nu_nota_cn, t.nu_nota_ch, t.nu_nota_lc, t.nu_nota_mt) == (498.1, None, None, None)
    assert t.tp_presenca_cn == 1.0


def test_rollup_levels_agree(spark):
    r = exam.score_rollup(raw(spark)).collect()
    levels = {(x.level, x.sg_uf_residencia, x.co_municipio_residencia): (x["count"], x.nota_med) for x in r}
    assert levels[("state", "UA", None)] == (4, 462.5)
    assert levels[("city", "UB", None)] == (1, 700.0)
    assert levels[("edition", None, None)][0] == 7


def eleven_cities(spark):
    """Ten made-up cities scoring 500 on everything and one scoring 900, one candidate each."""
    rows = []
    for i in range(11):
        v = "900" if i == 10 else "500"
        rows.append({"nu_inscricao": str(i), "nu_ano": "2017", "co_municipio_residencia": f"11000{i:02d}", "sg_uf_residencia": "UA",
                     "in_treineiro": "0", "tp_presenca_cn": "1", "tp_presenca_ch": "1", "tp_presenca_lc": "1", "tp_presenca_mt": "1",
                     "nu_nota_cn": v, "nu_nota_ch": v, "nu_nota_lc": v, "nu_nota_mt": v, "nu_nota_redacao": v})
    return exam_frame(spark, rows)


def test_city_outliers_worked_example(spark):
    out = exam.city_outliers(eleven_cities(spark)).collect()
    assert len(out) == 1
    r = out[0]
    mean = (10 * 500 + 900) / 11
    sd = ((10 * (500 - mean) ** 2 + (900 - mean) ** 2) / 11) ** 0.5
    assert r.co_municipio_residencia == "1100010" and r.composite == 900.0
    assert abs(r.state_mean - mean) < 1e-9 and abs(r.state_sd - sd) < 1e-9 and abs(r.z - (900 - mean) / sd) < 1e-9


def test_shrunk_scores_pull_toward_the_state(spark):
    out = {r.co_municipio_residencia: (r.raw, r.shrunk) for r in exam.shrunk_city_scores(eleven_cities(spark)).collect()}
    state = (10 * 500 + 900) / 11
    assert out["1100010"] == (900.0, round((900 + 20 * state) / 21, 1))
    assert out["1100000"] == (500.0, round((500 + 20 * state) / 21, 1))


def test_city_score_spread_worked_example(spark):
    base = {"nu_ano": "2017", "co_municipio_residencia": "1100000", "sg_uf_residencia": "UA", "in_treineiro": "0",
            "tp_presenca_cn": "1", "tp_presenca_ch": "1", "tp_presenca_lc": "1", "tp_presenca_mt": "1"}
    rows = [dict(base, nu_inscricao=str(i), **{c: v for c in ["nu_nota_cn", "nu_nota_ch", "nu_nota_lc", "nu_nota_mt", "nu_nota_redacao"]})
            for i, v in enumerate(["500", "600"])]
    rows.append(dict(rows[0], nu_inscricao="9", nu_nota_mt="n/d"))  # a row without all five scores is left out
    r = exam.city_score_spread(exam_frame(spark, rows)).collect()[0]
    sd = (2 * 50.0 ** 2) ** 0.5
    assert (r.n, r.mean) == (2, 550.0)
    assert abs(r.sd - sd) < 1e-9
    assert abs(r.ci_low - (550 - 1.96 * sd / 2 ** 0.5)) < 1e-9 and abs(r.ci_high - (550 + 1.96 * sd / 2 ** 0.5)) < 1e-9


def test_top_city_per_region_keeps_ties_and_names(spark):
    grid = "array<array<array<struct<x:double,y:double>>>>"
    base = {"nu_ano": "2017", "in_treineiro": "0", "tp_presenca_cn": "1", "tp_presenca_ch": "1", "tp_presenca_lc": "1", "tp_presenca_mt": "1"}
    scores = [("1100001", "UA", "900"), ("1200001", "UB", "900"), ("1200002", "UB", "700"), ("1300001", "UC", "800"), ("9999999", "ZZ", "990")]
    rows = [dict(base, nu_inscricao=str(i), co_municipio_residencia=c, sg_uf_residencia=s,
                 **{k: v for k in ["nu_nota_cn", "nu_nota_ch", "nu_nota_lc", "nu_nota_mt", "nu_nota_redacao"]})
            for i, (c, s, v) in enumerate(scores)]
    states = spark.createDataFrame([(0, "UA", "11", "A", "North", None), (1, "UB", "12", "B", "North", None), (2, "UC", "13", "C", "South", None)],
                                   f"record_no long, sigla string, geocodigo string, nome string, regiao string, geometry {grid}")
    cities = spark.createDataFrame([(5, "1100001", "Later", None), (2, "1100001", "First", None), (3, "1300001", "Sul", None)],
                                   f"record_no long, geocodigo string, nome string, geometry {grid}")
    out = sorted((r.regiao, r.co_municipio_residencia, r.nome, r.nota_med) for r in exam.top_city_per_region(exam_frame(spark, rows), cities, states).collect())
    # Made-up layer: the tie in the north gives two rows; a state outside the layer is left out.
    assert out == [("North", "1100001", "First", 900.0), ("North", "1200001", None, 900.0), ("South", "1300001", "Sul", 800.0)]


def test_cities_without_candidates_per_edition(spark):
    grid = "array<array<array<struct<x:double,y:double>>>>"
    ok = {"in_treineiro": "0", "tp_presenca_cn": "1", "tp_presenca_ch": "1", "tp_presenca_lc": "1", "tp_presenca_mt": "1"}
    rows = [
        dict(ok, nu_inscricao="1", nu_ano="2016", co_municipio_residencia="A"),
        dict(ok, nu_inscricao="2", nu_ano="2016", co_municipio_residencia="B", in_treineiro="1"),
        dict(ok, nu_inscricao="3", nu_ano="2017", co_municipio_residencia="A", tp_presenca_mt="0"),
        dict(ok, nu_inscricao="3", nu_ano="2017", co_municipio_residencia="A", tp_presenca_mt="0"),  # an identical repeat
    ]
    cities = spark.createDataFrame([(0, "A", "a", None), (1, "B", "b", None), (2, "C", "c", None)],
                                   f"record_no long, geocodigo string, nome string, geometry {grid}")
    out = sorted((r.nu_ano, r.geocodigo, r.registered) for r in exam.cities_without_candidates(exam_frame(spark, rows), cities).collect())
    assert out == [("2016", "B", 1), ("2016", "C", 0), ("2017", "A", 1), ("2017", "B", 0), ("2017", "C", 0)]


def test_city_year_trend_needs_the_edition_right_before(spark):
    ok = {"in_treineiro": "0", "tp_presenca_cn": "1", "tp_presenca_ch": "1", "tp_presenca_lc": "1", "tp_presenca_mt": "1",
          "sg_uf_residencia": "UA"}

    def row(i, year, city, v):
        return dict(ok, nu_inscricao=str(i), nu_ano=year, co_municipio_residencia=city,
                    **{k: v for k in ["nu_nota_cn", "nu_nota_ch", "nu_nota_lc", "nu_nota_mt", "nu_nota_redacao"]})

    rows = [row(1, "2016", "A", "500"), row(2, "2018", "A", "600"), row(3, "2016", "B", "500"), row(4, "2017", "B", "550"),
            row(5, "2017", None, "700"), row(6, "2016", None, "600")]
    out = [(r.co_municipio_residencia, r.nu_ano, r.previous, r.current, r.change) for r in exam.city_year_trend(exam_frame(spark, rows)).collect()]
    assert out == [("B", "2017", 500.0, 550.0, 50.0)]  # A skips 2017, and NULL codes are left out


def test_score_gap_by_sex(spark):
    ok = {"nu_ano": "2017", "in_treineiro": "0", "tp_presenca_cn": "1", "tp_presenca_ch": "1", "tp_presenca_lc": "1", "tp_presenca_mt": "1"}

    def row(i, state, sex, v):
        return dict(ok, nu_inscricao=str(i), sg_uf_residencia=state, tp_sexo=sex,
                    **{k: v for k in ["nu_nota_cn", "nu_nota_ch", "nu_nota_lc", "nu_nota_mt", "nu_nota_redacao"]})

    rows = [row(1, "UA", "F", "500"), row(2, "UA", "F", "600"), row(3, "UA", "M", "520"), row(4, "UB", "X", "500")]
    out = {r.sg_uf_residencia: (r.count_f, r.count_m, r.nota_f, r.nota_m, r.gap) for r in exam.score_gap_by_sex(exam_frame(spark, rows)).collect()}
    assert out["UA"] == (2, 1, 550.0, 520.0, -30.0)
    assert out["UB"] == (0, 0, None, None, None)
