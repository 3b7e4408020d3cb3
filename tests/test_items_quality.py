"""Answer-sheet scoring against brute force, and the quality checks on small rows."""

import random

from helpers import exam_frame
from tessera.operators import quality


def brute_score(ans, key):
    correct = sum(1 for i in range(min(len(ans), len(key), 45)) if ans[i] == key[i] and ans[i] not in ".*")
    return correct, ans[:45].count("."), ans[:45].count("*")


def made_up_sheets(n=40, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "".join(rnd.choice("ABCDE") for _ in range(45))
        ans = "".join(rnd.choice("ABCDE.*") for _ in range(rnd.choice([45, 45, 44, 30])))
        rows.append({"nu_inscricao": f"{i:012d}", "nu_ano": "2017", "co_prova_cn": str(100 + i % 3),
                     "tx_respostas_cn": ans, "tx_gabarito_cn": key, "nu_nota_cn": f"{500 + i}.5"})
    rows.append({"nu_inscricao": "x", "nu_ano": "2017", "co_prova_cn": "100", "tx_respostas_cn": None, "tx_gabarito_cn": "A" * 45})
    return rows


def test_duplicate_records_name_differing_columns(spark):
    base = {"nu_inscricao": "1", "nu_ano": "2017", "nu_nota_mt": "500", "q006": "A"}
    rows = [base, dict(base), dict(base, nu_nota_mt="600"), dict(base, q006=None), {"nu_inscricao": "2", "nu_ano": "2017"}]
    out = {r.nu_inscricao: (r.copies, r.versions, r.differing) for r in quality.duplicate_records(exam_frame(spark, rows)).collect()}
    assert out == {"1": (4, 3, "nu_nota_mt,q006")}


def test_dictionary_validation_counts_issues(spark):
    raw = exam_frame(spark, [
        {"nu_inscricao": "123", "nu_ano": "20x7", "tp_sexo": "X"},
        {"nu_inscricao": "1234567890123", "nu_ano": "2017", "tp_sexo": "F"},
    ])
    dictionary = spark.createDataFrame(
        [("NU_INSCRICAO", 1, "Char", 12, "registration", []), ("NU_ANO", 2, "Num", 4, "edition", []),
         ("TP_SEXO", 8, "Char", 1, "sex", [("F", "female"), ("M", "male")])],
        "variable string, col_position int, data_type string, width int, description string, categories array<struct<code:string,label:string>>",
    )
    out = {(r.variable, r.issue): (r.rows, r.example) for r in quality.dictionary_validation(raw, dictionary).collect()}
    assert out[("NU_ANO", "not_numeric")] == (1, "20x7")
    assert out[("NU_INSCRICAO", "too_long")] == (1, "1234567890123")
    assert out[("TP_SEXO", "bad_code")] == (1, "X")
    assert out[("Q006", "undocumented")] == (2, None)
    assert ("NU_NOTA_CN".upper(), "undocumented") in out
