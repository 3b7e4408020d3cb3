"""Answer-sheet pairs, item bias, access, disclosure and context reports against brute force, on rows made up for these tests."""

import itertools
import math
import random

import numpy as np
import pytest
from helpers import exam_frame

from tessera.operators import access, exam

LETTERS = "ABCDE"


def square(x, y, size=1.0):
    ring = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return [[[(float(a), float(b)) for a, b in ring]]]


def city_frame(spark, places):
    """Square cities; ``places`` maps a code to the south-western corner, or to None for a missing outline."""
    rows = [(i, code, f"City {code}", square(*p) if p else None, 4674) for i, (code, p) in enumerate(places)]
    return spark.createDataFrame(rows, "record_no bigint, geocodigo string, nome string, geometry array<array<array<struct<x:double,y:double>>>>, srid int")


def copied_sheets(seed=5):
    """Made-up sheets of weak candidates, some of whom copied from others; one candidate has two differing sheets."""
    rnd, rows = random.Random(seed), []
    keys = {b: "".join(rnd.choices(LETTERS, k=45)) for b in ("1", "2")}
    for i in range(150):
        city, booklet = rnd.choice(["10", "10", "10", "20", None]), rnd.choice(["1", "2", "2", None])
        same = [r for r in rows if r["co_prova_mt"] == booklet and r["tx_respostas_mt"]]
        if same and rnd.random() < 0.3:
            answers = "".join(a if rnd.random() < 0.8 else rnd.choice(LETTERS + ".*") for a in rnd.choice(same)["tx_respostas_mt"])
        else:
            answers = "".join(rnd.choices(LETTERS + ".*", k=rnd.choice([45, 45, 20])))
        rows.append({"nu_inscricao": f"{i % 140:03d}", "nu_ano": "2018", "co_municipio_prova": city, "co_prova_mt": booklet, "tx_respostas_mt": answers, "tx_gabarito_mt": keys.get(booklet, "A" * 45)})
    return [*rows, rows[3], {**rows[4], "nu_idade": "30"}]


def kilometres(a, b):
    (x, y), (u, v) = ([math.radians(c) for c in p] for p in (a, b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_nearest_exam_city_equals_a_search_over_all(spark):
    rnd = random.Random(4)
    places = {f"{i:03d}": (rnd.uniform(-179, 178), rnd.uniform(-85, 84)) for i in range(60)}
    places |= {"900": (10.0, 0.0), "901": (8.0, 0.0), "902": (12.0, 0.0), "999": None}
    rows = [{"nu_inscricao": str(i), "nu_ano": rnd.choice(["2016", "2017"]), "co_municipio_residencia": rnd.choice([*places, None, "x"]), "co_municipio_prova": rnd.choice(["001", "002", "003", "010", "999", None])} for i in range(300)]
    rows += [{"nu_inscricao": "a", "nu_ano": "2018", "co_municipio_residencia": "900", "co_municipio_prova": c} for c in ("901", "902", "902")]
    rows += [{"nu_inscricao": "b", "nu_ano": "2019", "co_municipio_residencia": "900", "co_municipio_prova": "999"}]
    distinct = list({tuple(sorted(r.items(), key=str)): r for r in rows}.values())
    middle = {c: (p[0] + 0.5, p[1] + 0.5) for c, p in places.items() if p}
    want = {}
    for year, home in {(r["nu_ano"], r["co_municipio_residencia"]) for r in distinct if r["co_municipio_residencia"] in middle}:
        held = {r["co_municipio_prova"] for r in distinct if r["nu_ano"] == year} & set(middle)
        own = [r["co_municipio_prova"] for r in distinct if (r["nu_ano"], r["co_municipio_residencia"]) == (year, home)]
        km, code = min(((round(kilometres(middle[home], middle[c]), 6), c) for c in held), default=(None, None))
        far = [kilometres(middle[home], middle[c]) for c in own if c in middle]
        want[year, home] = (len(own), code, km, sum(far) / len(far) if far else None)
    found = {(r[0], r[1]): r for r in access.exam_access(exam_frame(spark, rows), city_frame(spark, places.items())).collect()}
    assert set(found) == set(want) and want["2018", "900"][1] == "901" and want["2019", "900"][1] is None
    for key, (n, code, km, mean) in want.items():
        r = found[key]
        assert (r.candidates, r.nearest_city) == (n, code)
        assert r.nearest_km == (km if km is None else pytest.approx(km, abs=1e-5)) and r.mean_km == (mean if mean is None else pytest.approx(mean))
        assert r.mean_km is None or r.mean_km >= r.nearest_km


def test_disclosure_counts_people_not_rows(spark):
    person = lambda i, age, **more: {"nu_inscricao": str(i), "nu_ano": "2017", "sg_uf_residencia": "SP", "nu_idade": age, **more}
    rows = [person(i, "17") for i in range(6)] + [person(i, "18") for i in range(10, 13)] + [person(20, None), person(0, "99"), {**person(30, "17"), "sg_uf_residencia": None}]
    want = {("2017", "SP"): (10, 2, 5), ("2017", None): (1, 1, 1)}
    for given in (rows, rows * 3, [{**r, "nu_nota_mt": str(k)} for k in range(2) for r in rows]):
        assert {tuple(r[:2]): tuple(r[2:]) for r in exam.disclosure_risk(exam_frame(spark, given)).collect()} == want


def sitting(i, city, score, **more):
    scores = {f"nu_nota_{s}": str(score) for s in ("cn", "ch", "lc", "mt", "redacao")}
    return {"nu_inscricao": str(i), "nu_ano": "2017", "sg_uf_residencia": "SP", "co_municipio_residencia": city, "in_treineiro": "0", **{f"tp_presenca_{t}": "1" for t in ("cn", "ch", "lc", "mt")}, **scores, **more}


def test_context_adjustment_compares_like_candidates(spark):
    rows = [sitting(1, "1", 600, q006="Q"), sitting(2, "1", 400, q006="A"), sitting(3, "2", 620, q006="Q"), sitting(4, None, 380, q006=None)]
    out = {r.co_municipio_residencia: r for r in exam.context_adjusted_city_scores(exam_frame(spark, [*rows, rows[0]])).collect()}
    assert {c: (r["count"], r.observed, r.expected) for c, r in out.items()} == {"1": (2, 500, 505), "2": (1, 620, 610), None: (1, 380, 380)}
    assert out["1"].adjusted == pytest.approx(495) and out["2"].adjusted == pytest.approx(510)
    assert sum(r["count"] * r.adjusted for r in out.values()) / 4 == pytest.approx(500)
    # Raising one background's scores changes no difference between cities.
    raised = exam.context_adjusted_city_scores(exam_frame(spark, [sitting(1, "1", 650, q006="Q"), rows[1], sitting(3, "2", 670, q006="Q"), rows[3]]))
    again = {r.co_municipio_residencia: r.adjusted for r in raised.collect()}
    assert again["2"] - again["1"] == pytest.approx(out["2"].adjusted - out["1"].adjusted)
