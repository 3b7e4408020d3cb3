"""Preparation of raw candidate microdata: typing, eligibility and de-duplication.

The raw table is all text, exactly as delivered.  These operators keep the
text until the last moment and read numbers leniently (see
:mod:`tessera.functions.parse`), so malformed values become NULL instead of
failing a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import flag, is_one, lenient_double

# The five scored areas of the exam, in the order of the published layout:
# natural sciences, humanities, languages, maths, essay.
SUBJECTS = ("CN", "CH", "LC", "MT", "REDACAO")
SCORE_COLUMNS = {
    "CN": "nu_nota_cn",
    "CH": "nu_nota_ch",
    "LC": "nu_nota_lc",
    "MT": "nu_nota_mt",
    "REDACAO": "nu_nota_redacao",
}
# The four objective tests and their attendance codes.
TESTS = ("CN", "CH", "LC", "MT")
PRESENCE_COLUMNS = {t: f"tp_presenca_{t.lower()}" for t in TESTS}
TRAINEE_COLUMN = "in_treineiro"
CANDIDATE_KEY = ("nu_ano", "nu_inscricao")

# Columns of the typed analysis table, in output order.
TYPED_COLUMNS = (
    "nu_inscricao",
    "nu_ano",
    "in_treineiro",
    "tp_presenca_cn",
    "tp_presenca_ch",
    "tp_presenca_lc",
    "tp_presenca_mt",
    "co_municipio_residencia",
    "sg_uf_residencia",
    "nu_nota_ch",
    "nu_nota_cn",
    "nu_nota_lc",
    "nu_nota_mt",
    "nu_nota_redacao",
)


def is_eligible() -> Column:
    """Not a trainee and present (code 1) at all four objective tests.

    A NULL or unreadable value in any of the five columns makes the row
    ineligible.  There is no condition on the essay.
    """
    cond = F.col(TRAINEE_COLUMN) == F.lit("0")
    for c in PRESENCE_COLUMNS.values():
        cond = cond & is_one(c)
    return F.coalesce(cond, F.lit(False))


#: Only tables that hold each delivered row once have this column, a copy of ``nu_ano``.
EDITION = "edition"


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two independent hashes of the whole row, NULL positions included.

    Spark's multi-column hashes skip NULLs, so the NULL flags are hashed as
    well; otherwise ``('a', NULL)`` and ``(NULL, 'a')`` would collide.
    """
    cols = [F.col(c) for c in df.columns]
    nulls = [F.col(c).isNull() for c in df.columns]
    return [F.xxhash64(*cols, *nulls).alias("_fp1"), F.hash(*nulls, *cols).alias("_fp2")]


def distinct_rows(df: DataFrame, keep: Sequence[str], key: Sequence[str] = CANDIDATE_KEY) -> DataFrame:
    """Identical rows once, carrying only the ``keep`` columns.

    A plain ``distinct()`` would shuffle every column of a wide table.  Rows
    that are identical share their candidate key, so rows are grouped on the
    candidate key, a 96-bit fingerprint of the whole row and the kept
    columns; only those travel through the exchange, and the aggregation is
    partial on the map side.  Two different rows of one candidate would need
    to agree on both hashes and on every kept column to be merged.
    """
    keep = list(dict.fromkeys(keep))
    if EDITION in df.columns:
        return df.select(*keep)
    key = [k for k in key if k in df.columns]
    carried = [c for c in keep if c not in key]
    fp = row_fingerprint(df)
    slim = df.select(*[F.col(k) for k in key], *fp, *[F.col(c) for c in carried])
    # Identical rows agree on the carried columns too, so grouping on all of
    # them is the same de-duplication and stays a hash aggregation (taking
    # first() of text columns would force a sort-based one).
    return slim.distinct().select(*keep)


def eligible_rows(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Distinct eligible rows, with the ``keep`` columns as delivered text, or typed if ``raw`` is a typed table (:func:`typed_rows`).

    The eligibility filter is per row, so it runs before the de-duplication
    shuffle and shrinks it.
    """
    if EDITION in raw.columns:
        return raw.where(is_eligible()).select(*dict.fromkeys(keep))
    typed = "_fp1" in raw.columns
    hashed = raw if typed else raw.select("*", *row_fingerprint(raw))
    key = [k for k in CANDIDATE_KEY if k in raw.columns]
    keep = list(dict.fromkeys(keep))
    carried = [c for c in keep if c not in key]
    return hashed.where(typed_is_eligible() if typed else is_eligible()).select(*key, "_fp1", "_fp2", *carried).distinct().select(*keep)


def typed_subset(raw: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """The twelve analysis columns plus the candidate key, leniently typed.

    Nothing is dropped and repeats stay.  The trainee flag becomes boolean
    ('1' true, '0' false, anything else NULL); presence codes and scores
    become doubles, NULL where the text is not a decimal number.
    """
    exprs = {
        "nu_inscricao": F.col("nu_inscricao"),
        "nu_ano": F.col("nu_ano"),
        "in_treineiro": flag(TRAINEE_COLUMN),
        "co_municipio_residencia": F.col("co_municipio_residencia"),
        "sg_uf_residencia": F.col("sg_uf_residencia"),
    }
    for c in [*PRESENCE_COLUMNS.values(), *SCORE_COLUMNS.values()]:
        exprs[c] = lenient_double(c)
    return raw.select(*[exprs[c].alias(c) for c in TYPED_COLUMNS], *more)


def typed_rows(raw: DataFrame) -> DataFrame:
    """:func:`typed_subset` with each row's fingerprint, so that rows delivered twice can still be told from rows that only look alike here."""
    return typed_subset(raw.select("*", *row_fingerprint(raw)), ["_fp1", "_fp2"])


def typed_is_eligible() -> Column:
    """Eligibility over the typed table (boolean flag, double codes)."""
    cond = F.col(TRAINEE_COLUMN) == F.lit(False)
    for c in PRESENCE_COLUMNS.values():
        cond = cond & (F.col(c) == F.lit(1.0))
    return F.coalesce(cond, F.lit(False))


def eligible_candidates(raw: DataFrame) -> DataFrame:
    """Distinct eligible rows with key, residence and the five scores as text."""
    return eligible_rows(
        raw,
        [
            "nu_inscricao",
            "nu_ano",
            "co_municipio_residencia",
            "sg_uf_residencia",
            "nu_nota_cn",
            "nu_nota_ch",
            "nu_nota_lc",
            "nu_nota_mt",
            "nu_nota_redacao",
        ],
    )
