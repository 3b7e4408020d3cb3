"""Item-response calibration recovers made-up parameters; smoothing and clustering behave."""

import numpy as np
import pandas as pd

from helpers import exam_frame
from tessera.operators import geometry, irt


def test_rasch_fit_recovers_made_up_difficulties(spark):
    rng = np.random.default_rng(5)
    b = rng.normal(0, 1, 45)
    b -= b.mean()
    theta = rng.normal(0, 1, 600)
    key = "A" * 45
    rows = []
    for i, t in enumerate(theta):
        p = 1 / (1 + np.exp(b - t))
        marks = "".join("A" if rng.random() < pi else "B" for pi in p)
        rows.append({"nu_inscricao": f"{i:012d}", "nu_ano": "2017", "co_prova_cn": "1", "tx_respostas_cn": marks, "tx_gabarito_cn": key})
    items, cands = irt.calibrate(exam_frame(spark, rows))
    est = np.array([r.difficulty for r in sorted(items.collect(), key=lambda r: r.item)])
    assert np.corrcoef(est, b)[0, 1] > 0.95
    ab = {r.nu_inscricao: r.ability for r in cands.collect()}
    got = np.array([ab[f"{i:012d}"] for i in range(len(theta))])
    assert np.corrcoef(got, theta)[0, 1] > 0.8


def test_adjacency_needs_a_shared_edge(spark):
    grid = "array<array<array<struct<x:double,y:double>>>>"

    def sq(x0, y0):
        pts = [(x0, y0), (x0, y0 + 1), (x0 + 1, y0 + 1), (x0 + 1, y0), (x0, y0)]
        return [[[{"x": float(x), "y": float(y)} for x, y in pts]]]

    cities = spark.createDataFrame(
        [(0, "A", "a", sq(0, 0)), (1, "B", "b", sq(1, 0)), (2, "C", "c", sq(1, 1)), (3, "A", "a", sq(0, 5))],
        f"record_no long, geocodigo string, nome string, geometry {grid}",
    )
    out = {(r.city_a, r.city_b): r.shared_length for r in geometry.city_adjacency(cities).collect()}
    assert out == {("A", "B"): 1.0, ("B", "C"): 1.0}  # A and C touch at one point only


def test_calibration_keeps_sheets_without_booklet_and_perfect_items(spark):
    rows = [
        {"nu_inscricao": str(i), "nu_ano": "2017", "co_prova_cn": code, "tx_respostas_cn": "A" * 44 + last, "tx_gabarito_cn": "A" * 45}
        for i, (code, last) in enumerate([("1", "A"), ("1", "B"), (None, "A"), (None, ".")])
    ]
    items, candidates = irt.calibrate(exam_frame(spark, rows))
    assert candidates.count() == 4
    found = {(r.co_prova, r["item"]): r.difficulty for r in items.collect()}
    assert len(found) == 90 and found[("1", 45)] > found[("1", 1)] and found[(None, 45)] > found[(None, 1)]


def test_a_billion_sheets_are_fitted_from_their_sums():
    """Made-up sums: each total is reached by as many sheets, and the first item is the hardest."""
    share = np.linspace(0.4, 0.6, 45)
    counts = pd.DataFrame([("2017", "CN", None, t, i + 1, 10**9, int(10**9 * share[i] * t / 22.5)) for t in range(10, 36) for i in range(45)], columns=[*irt.BOOKLET, "correct", "item", "sheets", "right"])
    fit = irt._start(counts)
    for _ in range(40):
        (fit,) = irt._step(1.0)([fit])
    assert len(fit) == 1 and fit["moved"][0] < 0.01
    assert (np.diff(fit["b"][0]) < 0).all() and abs(fit["b"][0].sum()) < 1e-9
