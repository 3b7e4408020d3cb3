"""Grouped exam statistics: counts, subject means and the composite score.

Every grouped score is built from additive partials: per group, the row
count and, for each subject, the exact decimal sum and the number of
non-NULL scores.  Partials are combined map-side by Spark's partial
aggregation (so one city holding a tenth of all rows costs no more than any
other), and coarser levels (state, region, edition) are summed from finer
partials instead of re-reading candidate rows.

The composite (``nota_med``) is the equal-weight mean of the five subject
means, taken on the exact means and rounded half to even to one decimal:
512.25 gives 512.2.  It is not the mean of per-candidate averages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parse import EXACT_TYPE, lenient_decimal
from tessera.operators.prepare import SCORE_COLUMNS, SUBJECTS

# Exact mean of a decimal sum over a count keeps 19 decimals.
_SUM_TYPE = "decimal(26,8)"
_COUNT_TYPE = "decimal(18,0)"


def score_partials(rows: DataFrame, keys: Sequence[str], subjects: Sequence[str] = SUBJECTS, typed: bool = False, more: Sequence[Column] = ()) -> DataFrame:
    """Per group: ``count`` rows, and ``s_<S>`` exact sum, ``n_<S>`` non-NULL scores per subject.

    ``rows`` carries the score columns as delivered text, or as doubles when
    ``typed`` (then each double is read back as the decimal it was parsed from).
    ``more`` aggregates are computed in the same pass.
    """
    aggs = [F.count(F.lit(1)).alias("count")]
    for s in subjects:
        v = F.col(SCORE_COLUMNS[s]).cast(EXACT_TYPE) if typed else lenient_decimal(SCORE_COLUMNS[s])
        aggs.append(F.sum(v).alias(f"s_{s}"))
        aggs.append(F.count(v).alias(f"n_{s}"))
    return rows.groupBy(*keys).agg(*aggs, *more)


def roll_up(partials: DataFrame, keys: Sequence[str], subjects: Sequence[str] = SUBJECTS) -> DataFrame:
    """Sum finer partials into coarser groups; exact because sums are decimal."""
    aggs = [F.sum("count").alias("count")]
    for s in subjects:
        aggs.append(F.sum(f"s_{s}").alias(f"s_{s}"))
        aggs.append(F.sum(f"n_{s}").alias(f"n_{s}"))
    return partials.groupBy(*keys).agg(*aggs)


def exact_mean(s: str) -> Column:
    """Exact decimal mean of subject ``s`` from its partials; NULL when it has no scores."""
    return F.when(
        F.col(f"n_{s}") > 0,
        F.col(f"s_{s}").cast(_SUM_TYPE) / F.col(f"n_{s}").cast(_COUNT_TYPE),
    )


def exact_total() -> Column:
    """Sum of the five exact subject means; NULL when any is NULL."""
    total = exact_mean(SUBJECTS[0])
    for s in SUBJECTS[1:]:
        total = total + exact_mean(s)
    return total


def composite() -> Column:
    """Unrounded composite as a double: the mean of the five exact subject means."""
    return exact_total().cast("double") / F.lit(5.0)


def round_half_even_1(total: Column) -> Column:
    """One-decimal, half-to-even rounding of ``total / 5`` done in exact decimals.

    ``round(total / 5, 1)`` equals ``round(2 * total, 0) / 10``; the doubling
    is exact, so ties such as 512.25 are seen as ties.
    """
    return F.bround(total + total, 0).cast("double") / F.lit(10.0)


def nota_med() -> Column:
    """The published composite: mean of the five exact means, rounded half to even."""
    return round_half_even_1(exact_total())


def finish_means(partials: DataFrame, keys: Sequence[str], order: Sequence[str] = ("CH", "CN", "LC", "MT", "REDACAO")) -> DataFrame:
    """Keys, ``count`` and the five subject means as doubles, in ``order``."""
    return partials.select(
        *keys,
        "count",
        *[exact_mean(s).cast("double").alias(SCORE_COLUMNS[s]) for s in order],
    )


def finish_scores(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys, ``count`` and the rounded composite ``nota_med``."""
    return partials.select(*keys, "count", nota_med().alias("nota_med"))


def rank_desc(partition: Sequence[str], value: str) -> Column:
    """1 + the number of rows of the partition with a strictly higher value."""
    return F.rank().over(Window.partitionBy(*partition).orderBy(F.col(value).desc()))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    The right side's keys are renamed first, so joining two frames derived
    from the same source is never ambiguous.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    j = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return j
    if how in ("full", "outer", "full_outer", "fullouter", "right", "right_outer"):
        kept = [F.coalesce(left[k], F.col(f"_r_{k}")).alias(k) for k in keys]
    else:
        kept = [left[k] for k in keys]
    others = [F.col(c) for c in j.columns if c not in keys and not c.startswith("_r_")]
    return j.select(*kept, *others)
