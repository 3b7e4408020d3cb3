"""Item-response calibration: a Rasch (one-parameter logistic) model per booklet.

P(correct) = 1 / (1 + exp(-(theta - b))) for a candidate of ability theta
and an item of difficulty b.  In this model a sheet's ability depends on its
total of correct items only.  So the answer sheets are read once and added up
by booklet and total, and the fit alternates two steps over these sums:

- abilities given difficulties: a Newton solve of the posterior mode under a
  standard normal prior for each total (finite even for perfect sheets);
- difficulties given abilities: one Newton step per item from sums over the
  totals, then centred so each booklet's difficulties average zero.

The sums hold 46 totals a booklet, however many candidates there are.  At the
end each sheet gets the ability of its total.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from tessera.operators.items import ITEMS, right_marks, sheets, strata
from tessera.session import stored

BOOKLET = ["nu_ano", "test", "co_prova"]
NEWTON_STEPS = 25


def _abilities(b: np.ndarray) -> np.ndarray:
    """Posterior-mode ability for each total from 0 to 45, given a booklet's difficulties."""
    totals = np.arange(ITEMS + 1)
    theta = np.zeros(ITEMS + 1)
    for _ in range(NEWTON_STEPS):
        p = 1.0 / (1.0 + np.exp(b - theta[:, None]))
        theta += (totals - p.sum(axis=1) - theta) / ((p * (1.0 - p)).sum(axis=1) + 1.0)
    return theta


@F.pandas_udf(ArrayType(DoubleType()))
def abilities(b: pd.Series) -> pd.Series:
    """Ability for each total from 0 to 45, from the difficulties of a booklet's items."""
    return pd.Series([_abilities(np.asarray(x, float)) for x in b])


@F.pandas_udf(IntegerType())
def total_correct(answers: pd.Series, keys: pd.Series) -> pd.Series:
    """Correct items of each sheet."""
    return pd.Series(right_marks(answers, keys).sum(axis=1))


FIT = "nu_ano string, test string, co_prova string, sheets array<double>, right array<double>, b array<double>, moved double"


def _start(counts: pd.DataFrame) -> pd.DataFrame:
    """A booklet's sheets by total, right answers by item, and difficulties of zero."""
    n = np.zeros((ITEMS + 1, ITEMS, 2))
    n[counts["correct"], counts["item"] - 1] = counts[["sheets", "right"]]
    return counts[BOOKLET].head(1).assign(sheets=[n[:, 0, 0]], right=[n[:, :, 1].sum(axis=0)], b=[np.zeros(ITEMS)], moved=np.inf)


def _step(most: float):
    """Function over booklets: one Newton step of at most ``most`` logits for every difficulty, then centred."""

    def run(batches):
        for pdf in batches:
            new, moved = [], []
            for n, right, b in zip(pdf["sheets"], pdf["right"], pdf["b"], strict=True):
                p = 1.0 / (1.0 + np.exp(b - _abilities(b)[:, None]))
                # On the log-posterior: dL/db = sum(P - x) - b / 9, d2L/db2 = -sum(P(1 - P)) - 1 / 9.
                move = (n @ p - right - b / 9) / (n @ (p * (1.0 - p)) + 1 / 9)
                after = b + np.clip(move, -most, most)
                new.append(after - after.mean())
                moved.append(np.abs(new[-1] - b).max())
            yield pdf.assign(b=new, moved=moved)

    return run


def _by_booklet(rows: DataFrame, booklets: DataFrame) -> DataFrame:
    """Join on the booklet columns, where a missing code is a booklet of its own.

    Broadcast: the number of booklets is set by the exam's design, not by the number of candidates.
    """
    other = booklets.select(*[F.col(c).alias(f"_b_{c}") for c in BOOKLET], *[c for c in booklets.columns if c not in BOOKLET])
    same = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in BOOKLET]
    return rows.join(F.broadcast(other), same).drop(*[f"_b_{c}" for c in BOOKLET])


def calibrate(raw: DataFrame, tol: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """(items, candidates): difficulty per booklet item, ability per sheet.

    Rounds go on until no difficulty moves by more than ``tol`` logits.  An
    item's prior (normal, deviation 3) keeps it finite when all or none
    answer it.  Steps are limited to one logit, and to ever less after ten
    rounds, so that the rounds end.
    """
    s = stored(sheets(raw).select(*BOOKLET, "nu_inscricao", "answers", "key"), "sheets")
    fit = strata(s, BOOKLET).groupBy(*BOOKLET).applyInPandas(_start, FIT).checkpoint()
    rounds, moved = 0, tol + 1
    while moved > tol:
        rounds += 1
        fit = fit.mapInPandas(_step(min(1.0, 0.8 ** (rounds - 10))), FIT).checkpoint()
        moved = fit.agg(F.max("moved")).first()[0] or 0.0
    of_total = fit.select(*BOOKLET, abilities("b").alias("abilities"))
    marked = s.select(*BOOKLET, "nu_inscricao", total_correct("answers", "key").alias("total"))
    candidates = _by_booklet(marked, of_total).select(*BOOKLET, "nu_inscricao", F.get("abilities", "total").alias("ability"))
    items = fit.select(*BOOKLET, F.posexplode("b").alias("at", "difficulty")).select(*BOOKLET, (F.col("at") + 1).alias("item"), "difficulty")
    return items, candidates


def item_response_calibration(raw: DataFrame) -> DataFrame:
    """Item difficulties and candidate abilities in one long table (``level`` item or candidate)."""
    items, cands = calibrate(raw)
    i = items.select(
        F.lit("item").alias("level"), *BOOKLET, "item", F.lit(None).cast("string").alias("nu_inscricao"), F.col("difficulty").alias("estimate")
    )
    c = cands.select(
        F.lit("candidate").alias("level"), *BOOKLET, F.lit(None).cast("int").alias("item"), "nu_inscricao", F.col("ability").alias("estimate")
    )
    return i.unionByName(c)
