"""Exam reports on six made-up candidates, with expected values worked out by hand."""

import pytest

from helpers import exam_frame
from tessera.operators import exam


def candidate(number, home, state, sat_in, sat_state, score, **more):
    """A made-up candidate with the same score in all five subjects; without a score, absent from all tests."""
    there = "0" if score is None else "1"
    tests = {f"{name}_{t}": value for t in ("cn", "ch", "lc", "mt") for name, value in (("tp_presenca", there), ("nu_nota", score))}
    row = {"nu_inscricao": number, "nu_ano": "2017", "co_municipio_residencia": home, "sg_uf_residencia": state, "co_municipio_prova": sat_in, "sg_uf_prova": sat_state}
    return row | {"in_treineiro": "0", "nu_nota_redacao": score} | tests | more


@pytest.fixture(scope="module")
def raw(spark):
    marks = {f"nu_nota_comp{i}": "100" for i in range(1, 6)}
    rows = [
        candidate("1", "1100000", "UA", "1100000", "UA", "500", co_escola="s1", q006="A", tp_status_redacao="1", **marks),
        candidate("2", "1100000", "UA", "1100001", "UA", "600", co_escola="s1", q006="A", tp_status_redacao="1", **marks),
        candidate("3", "1100001", "UA", "1200000", "UB", "400", q006="B", tp_status_redacao="4"),
        candidate("4", "1200000", "UB", "1200000", "UB", None, in_treineiro="1"),
        candidate("5", "1200000", "UB", "1100000", None, "700", in_treineiro=None, tp_presenca_ch="2"),
        candidate("6", "9999999", "UB", "9999999", "UB", "700", q006="B", tp_status_redacao="1"),
    ]
    return exam_frame(spark, [*rows, rows[1]]).cache()  # an identical row counts once


@pytest.fixture(scope="module")
def cities(spark):
    names = [(0, "1100000", "Alva"), (1, "1100001", "Bela"), (2, "1200000", "Cima"), (3, "1100000", "Alva (ilha)")]
    return spark.createDataFrame(names, "record_no long, geocodigo string, nome string")


def rows_of(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_scores_by_school_income_and_region(spark, raw):
    assert rows_of(exam.school_means(raw), "co_escola", "count", "nota_med") == {("s1", 2, 550.0)}
    assert rows_of(exam.score_by_income(raw), "q006", "count", "nota_med") == {("A", 2, 550.0), ("B", 2, 550.0)}
    states = spark.createDataFrame([("UA", "Norte")], "sigla string, regiao string")
    assert rows_of(exam.region_scores(raw, states), "regiao", "count", "nota_med") == {("Norte", 3, 500.0), (None, 1, 700.0)}


def test_city_ranks_and_unknown_codes(raw, cities):
    ranks = rows_of(exam.city_rank_in_state(raw), "co_municipio_residencia", "rank_in_state", "cities_in_state")
    assert ranks == {("1100000", 1, 2), ("1100001", 2, 2), ("9999999", 1, 1)}
    assert rows_of(exam.top_cities(raw, cities, k=2), "rank", "co_municipio_residencia", "nome") == {(1, "9999999", None), (2, "1100000", "Alva")}
    assert rows_of(exam.unmatched_city_codes(raw, cities), "co_municipio_residencia", "count") == {("9999999", 1)}


def test_travel_flows_count_other_states_apart(raw):
    flows = rows_of(exam.travel_flows(raw), "co_municipio_residencia", "co_municipio_prova", "candidates", "cross_state")
    assert flows == {("1100000", "1100001", 1, 0), ("1100001", "1200000", 1, 1), ("1200000", "1100000", 1, 1)}


def test_trainees_and_attendance(raw):
    assert rows_of(exam.trainee_share(raw), "sg_uf_residencia", "registered", "trainees", "unknown", "trainee_share") == {("UA", 3, 0, 0, 0.0), ("UB", 3, 1, 1, 0.5)}
    tests = rows_of(exam.attendance_rates(raw).where("sg_uf_residencia = 'UB'"), "test", "present", "absent", "eliminated", "other")
    assert tests == {("CN", 2, 1, 0, 0), ("CH", 1, 1, 1, 0), ("LC", 2, 1, 0, 0), ("MT", 2, 1, 0, 0)}


def test_histogram_holds_eligible_scores_only(raw):
    bins = rows_of(exam.subject_histogram(raw), "subject", "bin_lo", "candidates")
    assert bins == {(s, low, 1) for s in ("CN", "CH", "LC", "MT", "REDACAO") for low in (400.0, 500.0, 600.0, 700.0)}


def test_essay_reports(raw):
    status = rows_of(exam.essay_status_breakdown(raw), "sg_uf_residencia", "tp_status_redacao", "essays", "mean_essay")
    assert status == {("UA", "1", 2, 550.0), ("UA", "4", 1, 400.0), ("UB", "1", 1, 700.0)}
    assert rows_of(exam.essay_total_check(raw), "nu_inscricao", "essay", "comp_sum") == {("2", 600.0, 500.0)}


def test_participation_growth_counts_registrations_once(spark):
    made_up = [("1", "2016", "UA"), ("1", "2016", "UA"), ("2", "2016", "UA"), ("3", "2017", "UA"), ("4", "2017", "UA"), ("5", "2017", "UA"), ("6", "2017", "UB")]
    rows = exam_frame(spark, [dict(zip(("nu_inscricao", "nu_ano", "sg_uf_residencia"), r, strict=True)) for r in made_up])
    found = rows_of(exam.state_participation_growth(rows), "sg_uf_residencia", "nu_ano", "registrations", "previous")
    assert found == {("UA", "2016", 2, None), ("UA", "2017", 3, 2), ("UB", "2017", 1, 0)}
