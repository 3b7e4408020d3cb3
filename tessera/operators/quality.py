"""Data-quality checks of the delivered microdata and its codes.

Every check is one or two aggregations over the raw table with map-side
partials; lookup data (the variable dictionary, the state layer's codes)
is tiny and is broadcast or turned into column expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.parse import DECIMAL_PATTERN
from tessera.operators.prepare import distinct_rows, row_fingerprint
from tessera.session import sized_broadcast


def duplicate_records(raw: DataFrame, key: tuple[str, ...] = ("nu_ano", "nu_inscricao")) -> DataFrame:
    """Registration numbers delivered more than once, with the columns their versions disagree on.

    Repeated keys are found first with a narrow count, so only their rows
    (about one in a hundred) are compared column by column.  Those rows are
    collapsed per key and whole-row fingerprint; a column differs when its
    minimum and maximum differ or it is NULL in some versions only.
    """
    cols = [c for c in raw.columns if c not in key]
    # Most keys occur once: find the repeated ones with a narrow count and
    # compare full rows only for them.
    repeated = (
        raw.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key).cache()
    )
    raw = raw.join(sized_broadcast(repeated, 5_000_000), list(key), "left_semi")
    fp = row_fingerprint(raw)
    lvl1 = raw.select(*key, *fp, *cols).groupBy(*key, "_fp1", "_fp2").agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.first(c, ignorenulls=False).alias(c) for c in cols],
    )
    aggs = [F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions")]
    for c in cols:
        aggs += [F.min(c).alias(f"_mn_{c}"), F.max(c).alias(f"_mx_{c}"), F.count(c).alias(f"_n_{c}")]
    g = lvl1.groupBy(*key).agg(*aggs).where(F.col("copies") > 1)
    flags = [
        F.when(
            (F.col(f"_mn_{c}") != F.col(f"_mx_{c}"))
            | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("versions"))),
            F.lit(c),
        )
        for c in cols
    ]
    return g.select(*key, "copies", "versions", F.concat_ws(",", *flags).alias("differing"))


def dictionary_rules(dictionary: DataFrame) -> list[dict]:
    """The variable dictionary as plain rules; it has one row per documented column."""
    rows = dictionary.select("variable", "data_type", "width", F.col("categories.code").alias("codes")).collect()
    return [
        {"variable": r["variable"], "data_type": r["data_type"], "width": r["width"], "codes": list(r["codes"] or [])}
        for r in rows
    ]


def _issue_flags(raw: DataFrame, rules: list[dict]) -> list[tuple[str, str, str, object]]:
    """(column, variable, issue, condition) for every check the dictionary implies."""
    by_name = {r["variable"].lower(): r for r in rules}
    checks = []
    for c in raw.columns:
        r = by_name.get(c)
        if r is None:
            continue
        v = F.col(c)
        checks.append((c, r["variable"], "missing", v.isNull()))
        if r["data_type"] == "Num":
            checks.append((c, r["variable"], "not_numeric", v.isNotNull() & ~F.trim(v).rlike(DECIMAL_PATTERN)))
        if r["width"] is not None:
            checks.append((c, r["variable"], "too_long", v.isNotNull() & (F.length(v) > F.lit(int(r["width"])))))
        if r["codes"]:
            checks.append((c, r["variable"], "bad_code", v.isNotNull() & ~v.isin(*r["codes"])))
    return checks


def dictionary_validation(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rows and the smallest example per (variable, issue); one global pass with partial aggregation."""
    rules = dictionary_rules(dictionary)
    checks = _issue_flags(raw, rules)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, _, issue, cond) in enumerate(checks):
        aggs.append(F.count(F.when(cond, 1)).alias(f"_n{i}"))
        aggs.append(F.min(F.when(cond & F.col(c).isNotNull(), F.col(c))).alias(f"_e{i}"))
    g = raw.agg(*aggs)
    documented = {r["variable"].lower() for r in rules}
    undocumented = [c for c in raw.columns if c not in documented]
    entries = [
        F.struct(
            F.lit(var).alias("variable"),
            F.lit(issue).alias("issue"),
            F.col(f"_n{i}").cast("bigint").alias("rows"),
            (F.lit(None).cast("string") if issue == "missing" else F.col(f"_e{i}")).alias("example"),
        )
        for i, (c, var, issue, _) in enumerate(checks)
    ] + [
        F.struct(
            F.lit(c.upper()).alias("variable"),
            F.lit("undocumented").alias("issue"),
            F.col("_rows").cast("bigint").alias("rows"),
            F.lit(None).cast("string").alias("example"),
        )
        for c in undocumented
    ]
    return g.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("rows") > 0)


def dictionary_quarantine(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rows with any dictionary issue other than a missing value, with the issues they have."""
    checks = [c for c in _issue_flags(raw, dictionary_rules(dictionary)) if c[2] != "missing"]
    labels = [F.when(cond, F.lit(f"{var}:{issue}")) for (_, var, issue, cond) in checks]
    tagged = raw.withColumn("issues", F.concat_ws(",", *labels))
    return tagged.where(F.col("issues") != "")


def city_state_consistency(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Rows whose city code, state code and abbreviation disagree, per edition and issue."""
    rows = distinct_rows(raw, ["nu_ano", "co_municipio_residencia", "co_uf_residencia", "sg_uf_residencia"]).where(
        F.col("co_municipio_residencia").isNotNull()
    )
    codes = sized_broadcast(states.select(F.col("geocodigo").alias("_uf"), F.col("sigla").alias("_sigla")).dropDuplicates(["_uf"]))
    prefix = F.substring("co_municipio_residencia", 1, 2)
    j = rows.join(codes.select(F.col("_uf").alias("_known")), prefix == F.col("_known"), "left")
    j = j.join(codes, F.col("co_uf_residencia") == F.col("_uf"), "left")
    issues = F.array(
        F.when(~prefix.eqNullSafe(F.col("co_uf_residencia")), F.lit("code_prefix")),
        F.when(F.col("_known").isNull(), F.lit("unknown_state")),
        F.when(F.col("_uf").isNull() | ~F.col("_sigla").eqNullSafe(F.col("sg_uf_residencia")), F.lit("abbreviation")),
    )
    e = j.select("nu_ano", F.explode(issues).alias("issue")).where(F.col("issue").isNotNull())
    return e.groupBy("nu_ano", "issue").agg(F.count(F.lit(1)).alias("rows"))


def _normal_name(s: pd.Series) -> pd.Series:
    def norm(v):
        if v is None:
            return None
        d = unicodedata.normalize("NFKD", v)
        d = "".join(ch for ch in d if not unicodedata.combining(ch))
        return " ".join(d.lower().split())

    return s.map(norm)


normal_name = F.pandas_udf(_normal_name, StringType())
normal_name.__doc__ = "Compatibility-decomposed, unaccented, lower-cased name with blank runs collapsed."


def city_name_match(raw: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    """Layer city code for each free-text (state, city name) pair, or NULL when none or ambiguous.

    Names are normalised only once per distinct pair and per layer city, so
    the Python step sees distinct names, not candidate rows.
    """
    pairs = (
        distinct_rows(raw, ["nu_ano", "nu_inscricao", "sg_uf_residencia", "no_municipio_residencia"])
        .where(F.col("no_municipio_residencia").isNotNull())
        .groupBy("sg_uf_residencia", "no_municipio_residencia")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    st = sized_broadcast(states.select(F.col("geocodigo").alias("_uf"), F.col("sigla")).dropDuplicates(["_uf"]))
    layer = (
        cities.where(F.col("geocodigo").isNotNull() & F.col("nome").isNotNull())
        .select("geocodigo", "nome")
        .join(st, F.substring("geocodigo", 1, 2) == F.col("_uf"))
        .select("sigla", "geocodigo", normal_name("nome").alias("_norm"))
        .groupBy("sigla", "_norm")
        .agg(F.countDistinct("geocodigo").alias("_codes"), F.min("geocodigo").alias("_code"))
    )
    p = pairs.withColumn("_norm", normal_name("no_municipio_residencia"))
    j = p.join(layer, (p["sg_uf_residencia"] == layer["sigla"]) & (p["_norm"] == layer["_norm"]), "left")
    return j.select(
        "sg_uf_residencia",
        "no_municipio_residencia",
        F.when(F.col("_codes") == 1, F.col("_code")).alias("matched_code"),
        "rows",
    )

