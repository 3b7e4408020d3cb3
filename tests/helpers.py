"""Small builders shared by the tests."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

EXAM_COLUMNS = [
    "nu_inscricao", "nu_ano", "co_municipio_residencia", "no_municipio_residencia", "co_uf_residencia",
    "sg_uf_residencia", "nu_idade", "tp_sexo", "tp_cor_raca", "tp_st_conclusao", "tp_escola", "co_escola",
    "in_treineiro", "co_municipio_prova", "no_municipio_prova", "sg_uf_prova", "tp_presenca_cn", "tp_presenca_ch",
    "tp_presenca_lc", "tp_presenca_mt", "co_prova_cn", "co_prova_ch", "co_prova_lc", "co_prova_mt", "nu_nota_cn",
    "nu_nota_ch", "nu_nota_lc", "nu_nota_mt", "tx_respostas_cn", "tx_gabarito_cn", "tx_respostas_ch",
    "tx_gabarito_ch", "tx_respostas_lc", "tx_gabarito_lc", "tx_respostas_mt", "tx_gabarito_mt", "tp_lingua",
    "tp_status_redacao", "nu_nota_comp1", "nu_nota_comp2", "nu_nota_comp3", "nu_nota_comp4", "nu_nota_comp5",
    "nu_nota_redacao", "q006",
]


def exam_frame(spark: SparkSession, rows: list[dict]):
    """An all-text exam table; columns a row does not name are NULL."""
    data = [tuple(r.get(c) for c in EXAM_COLUMNS) for r in rows]
    schema = ", ".join(f"{c} string" for c in EXAM_COLUMNS)
    return spark.createDataFrame(data, schema)


def same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9) -> None:
    """Order-insensitive comparison with a relative tolerance for floats."""
    def norm(v):
        if isinstance(v, float):
            return ("f", round(v, 6))
        return ("v", v)

    a = sorted(actual, key=lambda r: tuple(map(str, map(norm, r))))
    e = sorted(expected, key=lambda r: tuple(map(str, map(norm, r))))
    assert len(a) == len(e), (len(a), len(e))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (ra, re_)
            elif hasattr(x, "__float__") and hasattr(y, "__float__") and not isinstance(x, (str, bool)):
                assert math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol), (ra, re_)
            else:
                assert x == y, (ra, re_)
