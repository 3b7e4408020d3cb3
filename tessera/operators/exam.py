"""Reports over the candidate microdata, as DataFrame-to-DataFrame functions.

All functions take the raw, all-text exam table (``exam_records``) and read
it leniently.  Unless stated otherwise identical delivered rows count once
(:func:`tessera.operators.prepare.distinct_rows`), and only the columns a
report needs travel through its shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parse import lenient_decimal, lenient_double
from tessera.operators import stats
from tessera.operators.prepare import (
    PRESENCE_COLUMNS,
    SCORE_COLUMNS,
    SUBJECTS,
    TESTS,
    distinct_rows,
    eligible_rows,
    is_eligible,
    row_fingerprint,
)
from tessera.session import sized_broadcast, stored

CITY_KEYS = ("nu_ano", "co_municipio_residencia", "sg_uf_residencia")
STATE_KEYS = ("nu_ano", "sg_uf_residencia")
SCORES = tuple(SCORE_COLUMNS[s] for s in SUBJECTS)


def city_partials(raw: DataFrame) -> DataFrame:
    """Additive score partials per edition, city code and state of residence, from delivered or typed rows."""
    rows = eligible_rows(raw, [*CITY_KEYS, *SCORES])
    return stats.score_partials(rows, CITY_KEYS, typed=rows.schema[SCORES[0]].dataType.typeName() == "double")


def city_means(raw: DataFrame) -> DataFrame:
    """Eligible count and the five null-skipping means per edition, city and state."""
    return stats.finish_means(city_partials(raw), CITY_KEYS)


def state_means(raw: DataFrame) -> DataFrame:
    """The same per edition and state, pooling candidate rows (not city means)."""
    partials = stats.roll_up(city_partials(raw), STATE_KEYS)
    return stats.finish_means(partials, STATE_KEYS)


def city_scores(raw: DataFrame) -> DataFrame:
    """Eligible count and rounded composite per edition, city and state."""
    return stats.finish_scores(city_partials(raw), CITY_KEYS)


def state_scores(raw: DataFrame) -> DataFrame:
    """Eligible count and rounded composite per edition and state."""
    return stats.finish_scores(stats.roll_up(city_partials(raw), STATE_KEYS), STATE_KEYS)


def city_scores_full(raw: DataFrame, partials: DataFrame | None = None) -> DataFrame:
    """City groups with count, the five means, unrounded ``composite`` and ``nota_med``.

    ``partials`` may pass precomputed :func:`city_partials` to reuse one read.
    """
    p = city_partials(raw) if partials is None else partials
    return p.select(
        *CITY_KEYS,
        "count",
        *[stats.exact_mean(s).cast("double").alias(SCORE_COLUMNS[s]) for s in ("CH", "CN", "LC", "MT", "REDACAO")],
        stats.composite().alias("composite"),
        stats.nota_med().alias("nota_med"),
    )


def state_scores_full(raw: DataFrame, partials: DataFrame | None = None) -> DataFrame:
    """State groups with count, the five means, unrounded ``composite`` and ``nota_med``."""
    p = stats.roll_up(city_partials(raw) if partials is None else partials, STATE_KEYS)
    return p.select(
        *STATE_KEYS,
        "count",
        *[stats.exact_mean(s).cast("double").alias(SCORE_COLUMNS[s]) for s in ("CH", "CN", "LC", "MT", "REDACAO")],
        stats.composite().alias("composite"),
        stats.nota_med().alias("nota_med"),
    )


def region_scores(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Composite per edition and macro-region, pooling the region's candidates.

    State partials (one row per edition and state) are joined to the state
    layer's attributes, so the join never sees candidate rows.  Rows whose
    state is not in the layer fall in the NULL region.
    """
    per_state = stats.roll_up(city_partials(raw), STATE_KEYS)
    regions = sized_broadcast(
        states.select(F.col("sigla").alias("sg_uf_residencia"), "regiao").dropDuplicates(["sg_uf_residencia"])
    )
    joined = per_state.join(regions, "sg_uf_residencia", "left")
    return stats.finish_scores(stats.roll_up(joined, ["nu_ano", "regiao"]), ["nu_ano", "regiao"])


def score_rollup(raw: DataFrame) -> DataFrame:
    """Edition, state and city composites in one table, each from candidate rows."""
    city = city_partials(raw).cache()
    state = stats.roll_up(city, STATE_KEYS)
    edition = stats.roll_up(city, ["nu_ano"])
    out_cols = ["level", "nu_ano", "sg_uf_residencia", "co_municipio_residencia", "count", "nota_med"]
    levels = [
        stats.finish_scores(city, CITY_KEYS).withColumn("level", F.lit("city")),
        stats.finish_scores(state, STATE_KEYS)
        .withColumn("level", F.lit("state"))
        .withColumn("co_municipio_residencia", F.lit(None).cast("string")),
        stats.finish_scores(edition, ["nu_ano"])
        .withColumn("level", F.lit("edition"))
        .withColumn("sg_uf_residencia", F.lit(None).cast("string"))
        .withColumn("co_municipio_residencia", F.lit(None).cast("string")),
    ]
    out = levels[0].select(*out_cols)
    for lv in levels[1:]:
        out = out.unionByName(lv.select(*out_cols))
    return out


def school_means(raw: DataFrame) -> DataFrame:
    """Eligible count and composite per edition and school."""
    rows = eligible_rows(raw, ["nu_ano", "co_escola", *SCORES]).where(F.col("co_escola").isNotNull())
    return stats.finish_scores(stats.score_partials(rows, ["nu_ano", "co_escola"]), ["nu_ano", "co_escola"])


def score_by_income(raw: DataFrame) -> DataFrame:
    """Subject means and composite per edition and family income band."""
    keys = ["nu_ano", "q006"]
    p = stats.score_partials(eligible_rows(raw, [*keys, *SCORES]), keys)
    return p.select(
        *keys,
        "count",
        *[stats.exact_mean(s).cast("double").alias(SCORE_COLUMNS[s]) for s in SUBJECTS],
        stats.nota_med().alias("nota_med"),
    )


def score_gap_by_sex(raw: DataFrame) -> DataFrame:
    """Unrounded composite of eligible women and men per edition and state, and the gap.

    Both sexes come out of one aggregation (partials keyed by sex, then
    pivoted), so candidate rows are shuffled once.  Every edition and state
    with eligible rows has a row; other sex codes only count toward that.
    """
    rows = eligible_rows(raw, [*STATE_KEYS, "tp_sexo", *SCORES])
    p = stats.score_partials(rows, [*STATE_KEYS, "tp_sexo"]).select(
        *STATE_KEYS, "tp_sexo", "count", stats.composite().alias("composite")
    ).cache()
    groups = p.select(*STATE_KEYS).distinct()
    f = p.where(F.col("tp_sexo") == "F").select(*STATE_KEYS, F.col("count").alias("count_f"), F.col("composite").alias("nota_f"))
    m = p.where(F.col("tp_sexo") == "M").select(*STATE_KEYS, F.col("count").alias("count_m"), F.col("composite").alias("nota_m"))
    j = stats.null_safe_join(stats.null_safe_join(groups, f, STATE_KEYS, "left"), m, STATE_KEYS, "left")
    return j.select(
        *STATE_KEYS,
        F.coalesce("count_f", F.lit(0)).cast("bigint").alias("count_f"),
        F.coalesce("count_m", F.lit(0)).cast("bigint").alias("count_m"),
        "nota_f",
        "nota_m",
        (F.col("nota_m") - F.col("nota_f")).alias("gap"),
    )


def trainee_share(raw: DataFrame) -> DataFrame:
    """Registered rows, practice-only sitters and their share per edition and state."""
    rows = distinct_rows(raw, [*STATE_KEYS, "in_treineiro"])
    t = F.col("in_treineiro")
    g = rows.groupBy(*STATE_KEYS).agg(
        F.count(F.lit(1)).alias("registered"),
        F.count(F.when(t == "1", 1)).alias("trainees"),
        F.count(F.when(~t.isin("0", "1") | t.isNull(), 1)).alias("unknown"),
    )
    known = F.col("registered") - F.col("unknown")
    return g.withColumn(
        "trainee_share", F.when(known != 0, F.col("trainees").cast("double") / known.cast("double"))
    )


def attendance_rates(raw: DataFrame) -> DataFrame:
    """Attendance, absence and elimination counts and rates per test, state and edition."""
    rows = distinct_rows(raw, [*STATE_KEYS, *PRESENCE_COLUMNS.values()])
    aggs = []
    for t in TESTS:
        code = lenient_double(PRESENCE_COLUMNS[t])
        aggs += [
            F.count(F.when(code == 1.0, 1)).alias(f"{t}_present"),
            F.count(F.when(code == 0.0, 1)).alias(f"{t}_absent"),
            F.count(F.when(code == 2.0, 1)).alias(f"{t}_eliminated"),
        ]
    g = rows.groupBy(*STATE_KEYS).agg(F.count(F.lit(1)).alias("registered"), *aggs)
    stacked = g.select(
        *STATE_KEYS,
        "registered",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(t).alias("test"),
                        F.col(f"{t}_present").alias("present"),
                        F.col(f"{t}_absent").alias("absent"),
                        F.col(f"{t}_eliminated").alias("eliminated"),
                    )
                    for t in TESTS
                ]
            )
        ).alias("t"),
    )
    return stacked.select(
        *STATE_KEYS,
        "t.test",
        "registered",
        "t.present",
        "t.absent",
        "t.eliminated",
        (F.col("registered") - F.col("t.present") - F.col("t.absent") - F.col("t.eliminated")).alias("other"),
        (F.col("t.present").cast("double") / F.col("registered").cast("double")).alias("present_rate"),
    )


def subject_histogram(raw: DataFrame) -> DataFrame:
    """Counts of eligible scores in 50-point bins per edition and subject."""
    rows = eligible_rows(raw, ["nu_ano", *SCORES])
    long = rows.select(
        "nu_ano",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("subject"), lenient_double(SCORE_COLUMNS[s]).alias("score")) for s in SUBJECTS])
        ).alias("v"),
    ).where(F.col("v.score").isNotNull())
    binned = long.select("nu_ano", F.col("v.subject").alias("subject"), (F.floor(F.col("v.score") / 50) * 50).cast("double").alias("bin_lo"))
    return binned.groupBy("nu_ano", "subject", "bin_lo").agg(F.count(F.lit(1)).alias("candidates"))


def essay_status_breakdown(raw: DataFrame) -> DataFrame:
    """Essay counts and mean essay score per edition, state and essay status."""
    rows = distinct_rows(raw, [*STATE_KEYS, "tp_status_redacao", "tp_presenca_ch", "nu_nota_redacao"]).where(
        lenient_double("tp_presenca_ch") == 1.0
    )
    v = lenient_decimal("nu_nota_redacao")
    g = rows.groupBy(*STATE_KEYS, "tp_status_redacao").agg(
        F.count(F.lit(1)).alias("essays"), F.sum(v).alias("s"), F.count(v).alias("n")
    )
    return g.select(
        *STATE_KEYS,
        "tp_status_redacao",
        "essays",
        F.when(F.col("n") > 0, (F.col("s").cast("decimal(26,8)") / F.col("n").cast("decimal(18,0)")).cast("double")).alias("mean_essay"),
    )


def travel_flows(raw: DataFrame) -> DataFrame:
    """Candidates who sat the exam outside their home city, per origin and destination."""
    rows = distinct_rows(
        raw, ["nu_ano", "co_municipio_residencia", "co_municipio_prova", "sg_uf_residencia", "sg_uf_prova"]
    ).where(
        F.col("co_municipio_residencia").isNotNull()
        & F.col("co_municipio_prova").isNotNull()
        & (F.col("co_municipio_residencia") != F.col("co_municipio_prova"))
    )
    cross = ~F.col("sg_uf_residencia").eqNullSafe(F.col("sg_uf_prova"))
    return rows.groupBy("nu_ano", "co_municipio_residencia", "co_municipio_prova").agg(
        F.count(F.lit(1)).alias("candidates"), F.count(F.when(cross, 1)).alias("cross_state")
    )


def city_rank_in_state(raw: DataFrame) -> DataFrame:
    """Rank of each scored city within its state and edition (ties share, next skipped).

    The window runs over city groups, whose number is bounded by the number
    of cities, not by the number of candidates.
    """
    kept = city_scores(raw).where(F.col("co_municipio_residencia").isNotNull() & F.col("nota_med").isNotNull())
    part = ["nu_ano", "sg_uf_residencia"]
    return kept.select(
        *STATE_KEYS,
        "co_municipio_residencia",
        "count",
        "nota_med",
        stats.rank_desc(part, "nota_med").alias("rank_in_state"),
        F.count(F.lit(1)).over(Window.partitionBy(*part)).alias("cities_in_state"),
    )


def first_city_names(cities: DataFrame) -> DataFrame:
    """The layer name of each city code, from its smallest record number."""
    return (
        cities.where(F.col("geocodigo").isNotNull())
        .groupBy("geocodigo")
        .agg(F.min_by("nome", "record_no").alias("nome"))
        .withColumnRenamed("geocodigo", "co_municipio_residencia")
    )


def top_cities(raw: DataFrame, cities: DataFrame, k: int = 10, min_count: int = 1) -> DataFrame:
    """The ``k`` best-scoring cities of each edition nationally; boundary ties all kept."""
    kept = city_scores(raw).where(
        F.col("co_municipio_residencia").isNotNull() & F.col("nota_med").isNotNull() & (F.col("count") >= min_count)
    )
    ranked = kept.withColumn("rank", stats.rank_desc(["nu_ano"], "nota_med")).where(F.col("rank") <= k)
    return ranked.join(first_city_names(cities), "co_municipio_residencia", "left").select(
        "nu_ano", "rank", "co_municipio_residencia", "sg_uf_residencia", "nome", "count", "nota_med"
    )


def top_city_per_region(raw: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    """The best-scoring city group(s) of each macro-region and edition."""
    regions = sized_broadcast(
        states.select(F.col("sigla").alias("sg_uf_residencia"), "regiao").dropDuplicates(["sg_uf_residencia"])
    )
    kept = (
        city_scores(raw)
        .where(F.col("co_municipio_residencia").isNotNull() & F.col("nota_med").isNotNull())
        .join(regions, "sg_uf_residencia", "inner")
    )
    best = kept.withColumn("_best", F.max("nota_med").over(Window.partitionBy("nu_ano", "regiao"))).where(
        F.col("nota_med") == F.col("_best")
    )
    return best.join(first_city_names(cities), "co_municipio_residencia", "left").select(
        "nu_ano", "regiao", "co_municipio_residencia", "sg_uf_residencia", "nome", "count", "nota_med"
    )


def city_outliers(raw: DataFrame, z0: float = 3.0) -> DataFrame:
    """Cities whose composite is more than ``z0`` population deviations from their state's cities."""
    c = city_scores_full(raw).where(F.col("co_municipio_residencia").isNotNull() & F.col("composite").isNotNull())
    w = Window.partitionBy("nu_ano", "sg_uf_residencia")
    c = c.withColumn("state_mean", F.avg("composite").over(w)).withColumn("state_sd", F.stddev_pop("composite").over(w))
    z = (F.col("composite") - F.col("state_mean")) / F.col("state_sd")
    return c.where((F.col("state_sd") > 0) & (F.abs(z) > z0)).select(
        *STATE_KEYS, "co_municipio_residencia", "count", "composite", "state_mean", "state_sd", z.alias("z")
    )


def shrunk_city_scores(raw: DataFrame, k: float = 20.0) -> DataFrame:
    """City composites pulled toward the state composite by ``k`` pseudo-candidates."""
    city = city_partials(raw).cache()
    state = stats.roll_up(city, STATE_KEYS).select(*STATE_KEYS, stats.exact_total().alias("_state_total"))
    c = city.where(F.col("co_municipio_residencia").isNotNull()).select(
        *CITY_KEYS, "count", stats.exact_total().alias("_total")
    )
    j = stats.null_safe_join(c, state, list(STATE_KEYS)).where(
        F.col("_total").isNotNull() & F.col("_state_total").isNotNull()
    )
    # Blend the five-mean totals; dividing by 5 afterwards keeps the rounding exact.
    n = F.col("count").cast("decimal(20,0)")
    kk = F.lit(k).cast("decimal(20,6)")
    blended = (n * F.col("_total") + kk * F.col("_state_total")) / (n + kk)
    return j.select(
        *CITY_KEYS,
        "count",
        stats.round_half_even_1(F.col("_total")).alias("raw"),
        stats.round_half_even_1(blended).alias("shrunk"),
    )


def city_year_trend(raw: DataFrame) -> DataFrame:
    """Change of each city's unrounded composite between consecutive editions."""
    c = city_scores_full(raw).select(*CITY_KEYS, "composite")
    editions = raw.select("nu_ano").where(F.col("nu_ano").isNotNull()).distinct()
    order = Window.orderBy(F.col("nu_ano").cast("double"), F.col("nu_ano"))
    prev_of = editions.select("nu_ano", F.lag("nu_ano").over(order).alias("_prev_ano"))
    cur = c.where(F.col("co_municipio_residencia").isNotNull() & F.col("composite").isNotNull()).join(
        F.broadcast(prev_of), "nu_ano"
    )
    prev = c.select(
        F.col("nu_ano").alias("_prev_ano"),
        F.col("co_municipio_residencia").alias("_c"),
        F.col("sg_uf_residencia").alias("_s"),
        F.col("composite").alias("previous"),
    ).where(F.col("previous").isNotNull())
    j = cur.join(
        prev,
        (cur["_prev_ano"] == prev["_prev_ano"])
        & (cur["co_municipio_residencia"] == prev["_c"])
        & cur["sg_uf_residencia"].eqNullSafe(prev["_s"]),
        "inner",
    )
    return j.select(
        "co_municipio_residencia",
        "sg_uf_residencia",
        "nu_ano",
        "previous",
        F.col("composite").alias("current"),
        (F.col("composite") - F.col("previous")).alias("change"),
    )


def state_participation_growth(raw: DataFrame) -> DataFrame:
    """Distinct registrations per state and edition and growth over the previous edition.

    Distinct registration numbers are found by grouping on the full key
    first, so no state's rows end up in one task.
    """
    regs = (
        raw.select(*STATE_KEYS, "nu_inscricao")
        .where(F.col("nu_inscricao").isNotNull())
        .dropDuplicates([*STATE_KEYS, "nu_inscricao"])
        .groupBy(*STATE_KEYS)
        .agg(F.count(F.lit(1)).alias("registrations"))
    )
    groups = raw.select(*STATE_KEYS).distinct()
    counted = groups.join(regs, [groups[k].eqNullSafe(regs[k]) for k in STATE_KEYS], "left").select(
        *[groups[k] for k in STATE_KEYS], F.coalesce(regs["registrations"], F.lit(0)).alias("registrations")
    )
    editions = raw.select("nu_ano").distinct()
    order = Window.orderBy(F.col("nu_ano").cast("double"), F.col("nu_ano"))
    prev_of = editions.select("nu_ano", F.lag("nu_ano").over(order).alias("_prev_ano"))
    cur = counted.join(F.broadcast(prev_of), "nu_ano")
    prev = counted.select(
        F.col("nu_ano").alias("_pa"), F.col("sg_uf_residencia").alias("_ps"), F.col("registrations").alias("_pr")
    )
    j = cur.join(prev, (cur["_prev_ano"] == prev["_pa"]) & cur["sg_uf_residencia"].eqNullSafe(prev["_ps"]), "left")
    previous = F.when(F.col("_prev_ano").isNotNull(), F.coalesce(F.col("_pr"), F.lit(0)))
    return j.select(
        "sg_uf_residencia",
        "nu_ano",
        F.col("registrations").cast("bigint").alias("registrations"),
        previous.cast("bigint").alias("previous"),
    ).withColumn(
        "growth",
        F.when(F.col("previous") > 0, F.col("registrations").cast("double") / F.col("previous").cast("double") - 1.0),
    )


def row_composite(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Distinct eligible rows with all five scores readable, plus the row's exact composite total."""
    rows = eligible_rows(raw, [*keep, *SCORES])
    vals = [lenient_decimal(c) for c in SCORES]
    total = vals[0]
    for v in vals[1:]:
        total = total + v
    return rows.select(*keep, total.alias("_total")).where(F.col("_total").isNotNull())


def city_score_spread(raw: DataFrame) -> DataFrame:
    """Sample deviation of candidates' own composites per city and a normal 95% interval."""
    rows = row_composite(raw, list(CITY_KEYS)).withColumn("_c", F.col("_total").cast("double") / 5.0)
    g = rows.groupBy(*CITY_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("_total") / F.count(F.lit(1)).cast("decimal(18,0)") / 5).cast("double").alias("mean"),
        F.stddev_samp("_c").alias("_sd"),
    )
    sd = F.when(F.col("n") >= 2, F.col("_sd"))
    half = F.lit(1.96) * F.col("sd") / F.sqrt(F.col("n").cast("double"))
    return g.select(*CITY_KEYS, "n", "mean", sd.alias("sd")).select(
        *CITY_KEYS, "n", "mean", "sd", (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high")
    )


def context_adjusted_city_scores(raw: DataFrame) -> DataFrame:
    """City scores corrected for the family income and school type of each city's candidates.

    A candidate is expected to score the edition's mean of all candidates of the same background.
    ``adjusted`` is the edition's mean plus what the city's candidates score above expectation.
    Rows are summed by city and background first; all later steps use those sums.
    """
    background = ["q006", "tp_escola"]
    cells = row_composite(raw, [*CITY_KEYS, *background]).groupBy(*CITY_KEYS, *background).agg(F.count(F.lit(1)).alias("k"), F.sum("_total").alias("s"))
    cells = stored(cells, "city-backgrounds")
    mean = lambda s, k: F.sum(s).cast("double") / F.sum(k) / 5.0
    like = cells.groupBy("nu_ano", *background).agg(mean("s", "k").alias("like"))
    edition = cells.groupBy("nu_ano").agg(mean("s", "k").alias("edition"))
    rows = stats.null_safe_join(cells, like, ["nu_ano", *background])
    cities = rows.groupBy(*CITY_KEYS).agg(F.sum("k").alias("count"), mean("s", "k").alias("observed"), (F.sum(F.col("k") * F.col("like")) / F.sum("k")).alias("expected"))
    out = cities.join(F.broadcast(edition), "nu_ano")  # one row per edition
    return out.select(*CITY_KEYS, "count", "observed", "expected", (F.col("edition") + F.col("observed") - F.col("expected")).alias("adjusted"))


PROFILE = ("co_municipio_residencia", "nu_idade", "tp_sexo", "tp_cor_raca", "tp_escola")


def disclosure_risk(raw: DataFrame, small: int = 5) -> DataFrame:
    """How many candidates stand out in the published rows by home city, age, sex, race and school type.

    ``unique_candidates`` have a profile that no other candidate of their edition and state shares,
    ``small_group`` one with fewer than ``small`` candidates.  Repeated rows change nothing.
    """
    keys = [*STATE_KEYS, *PROFILE]
    people = stored(raw.select(*keys, "nu_inscricao").distinct(), "profiles")
    rare = people.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") < small)
    # A common profile meets no rare one; Spark splits its rows if they crowd one task.
    exposed = stats.null_safe_join(people, rare, keys).groupBy(*STATE_KEYS, "nu_inscricao").agg(F.min("size").alias("size"))
    everyone = people.select(*STATE_KEYS, "nu_inscricao").distinct().groupBy(*STATE_KEYS).agg(F.count(F.lit(1)).alias("candidates"))
    found = exposed.groupBy(*STATE_KEYS).agg(F.count(F.when(F.col("size") == 1, 1)).alias("unique_candidates"), F.count(F.lit(1)).alias("small_group"))
    out = stats.null_safe_join(everyone, found, list(STATE_KEYS), "left")
    return out.select(*STATE_KEYS, "candidates", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("unique_candidates", "small_group")])


def candidate_percentile(raw: DataFrame) -> DataFrame:
    """National percentile rank of each eligible row's own composite, per edition.

    Ranks are computed over the table of distinct composite values per
    edition (bounded by the score resolution), then joined back to the rows,
    so no edition's candidates are sorted in one task.
    """
    rows = row_composite(raw, ["nu_ano", "nu_inscricao"])
    values = rows.groupBy("nu_ano", "_total").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy("nu_ano").orderBy("_total").rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.select(
        "nu_ano",
        "_total",
        F.coalesce(F.sum("_k").over(w), F.lit(0)).alias("_lower"),
        F.sum("_k").over(Window.partitionBy("nu_ano")).alias("_n"),
    )
    pct = F.when(F.col("_n") > 1, F.col("_lower").cast("double") / (F.col("_n") - 1).cast("double")).otherwise(0.0)
    ranked = ranked.select("nu_ano", "_total", pct.alias("percentile"))
    j = rows.join(ranked, ["nu_ano", "_total"])
    return j.select("nu_ano", "nu_inscricao", (F.col("_total").cast("double") / 5.0).alias("composite"), "percentile")


def distinct_candidates_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct registration numbers per edition and state.

    ``rsd`` 0.01 puts the 5% bound five standard errors away.
    """
    return raw.groupBy(*STATE_KEYS).agg(
        F.approx_count_distinct("nu_inscricao", rsd).alias("candidates"), F.count(F.lit(1)).alias("rows")
    )


def score_quantiles_approx(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles of each subject per edition and state.

    ``percentile_approx`` keeps a mergeable sketch per group, so skewed
    groups are summarised map-side; rank error is at most n / accuracy.
    """
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    rows = eligible_rows(raw, [*STATE_KEYS, *SCORES])
    aggs = []
    for s in SUBJECTS:
        v = lenient_double(SCORE_COLUMNS[s])
        aggs += [F.count(v).alias(f"{s}_n"), F.percentile_approx(v, probs, accuracy).alias(f"{s}_q")]
    g = rows.groupBy(*STATE_KEYS).agg(*aggs)
    long = g.select(
        *STATE_KEYS,
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("subject"), F.col(f"{s}_n").alias("n"), F.col(f"{s}_q").alias("q")) for s in SUBJECTS])
        ).alias("v"),
    ).where(F.col("v.n") > 0)
    return long.select(
        *STATE_KEYS,
        "v.subject",
        "v.n",
        *[F.col("v.q")[i].alias(f"q{int(round(p * 100))}") for i, p in enumerate(probs)],
    )


def state_stratified_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 17, buckets: int = 1 << 16) -> DataFrame:
    """Exactly ``max(1, round(fraction * n))`` distinct eligible rows from every (edition, state) stratum.

    Each row gets a pseudo-random key in [0, 1) hashed from the seed and the
    whole row, so the sample does not depend on partitioning, and a stratum
    keeps its ``k`` rows with the smallest keys.  The cut is found without
    sorting a stratum: keys are counted in ``buckets`` equal buckets per
    stratum (a table bounded by strata times buckets), cumulated to find the
    bucket where the count reaches ``k``, and only that boundary bucket, a
    1 / ``buckets`` slice of the stratum, is ranked.
    """
    rows = eligible_rows_with_key(raw, seed).withColumn("_bk", F.floor(F.col("_u") * buckets).cast("int"))
    hist = rows.groupBy(*STATE_KEYS, "_bk").agg(F.count(F.lit(1)).alias("_c"))
    strata = Window.partitionBy(*STATE_KEYS)
    cum = hist.select(
        *STATE_KEYS,
        "_bk",
        "_c",
        F.sum("_c").over(strata.orderBy("_bk").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_c").over(strata).alias("_n"),
    ).withColumn("_k", F.greatest(F.lit(1), F.round(F.col("_n") * F.lit(fraction)).cast("bigint")))
    # The boundary bucket is the first whose cumulative count reaches k.
    cut = (
        cum.where(F.col("_cum") >= F.col("_k"))
        .groupBy(*STATE_KEYS)
        .agg(F.min_by(F.struct("_bk", (F.col("_k") - F.col("_cum") + F.col("_c")).alias("_need")), F.col("_bk")).alias("_cut"))
        .select(*STATE_KEYS, F.col("_cut._bk").alias("_cut_bk"), F.col("_cut._need").alias("_need"))
    )
    j = stats.null_safe_join(rows, cut, list(STATE_KEYS))
    below = j.where(F.col("_bk") < F.col("_cut_bk"))
    edge = j.where(F.col("_bk") == F.col("_cut_bk")).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*STATE_KEYS).orderBy("_u", "nu_inscricao", "co_municipio_residencia"))
    ).where(F.col("_r") <= F.col("_need"))
    cols = [*STATE_KEYS, "nu_inscricao", "co_municipio_residencia"]
    return below.select(*cols).unionByName(edge.select(*cols))


def eligible_rows_with_key(raw: DataFrame, seed: int) -> DataFrame:
    """Distinct eligible rows with a uniform pseudo-random ``_u`` in [0, 1) derived from the whole row."""
    cols = [F.col(c) for c in raw.columns]
    nulls = [F.col(c).isNull() for c in raw.columns]
    u = (F.pmod(F.xxhash64(F.lit(seed), *cols, *nulls), F.lit(1 << 53)).cast("double") / float(1 << 53)).alias("_u")
    hashed = raw.where(is_eligible()).select(*STATE_KEYS, "nu_inscricao", "co_municipio_residencia", u, *row_fingerprint(raw))
    return hashed.distinct().drop("_fp1", "_fp2")


def unmatched_city_codes(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """City groups that no city polygon receives: NULL, unknown or outdated codes."""
    c = city_scores(raw).select(*CITY_KEYS, "count")
    codes = cities.select(F.col("geocodigo").alias("co_municipio_residencia")).where(F.col("co_municipio_residencia").isNotNull()).distinct()
    return c.join(codes, "co_municipio_residencia", "left_anti").select(*CITY_KEYS, "count")


def cities_without_candidates(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """City polygons with no eligible candidate in an edition, and how many registered there at all."""
    # Editions are a handful of values; every polygon is checked in each of them.
    editions = sorted(r[0] for r in raw.select("nu_ano").where(F.col("nu_ano").isNotNull()).distinct().collect())
    rows = distinct_rows(raw, ["nu_ano", "co_municipio_residencia", "in_treineiro", *PRESENCE_COLUMNS.values()])
    per_city = rows.where(F.col("co_municipio_residencia").isNotNull()).groupBy("nu_ano", "co_municipio_residencia").agg(
        F.count(F.lit(1)).alias("registered"), F.count(F.when(is_eligible(), 1)).alias("_eligible")
    )
    grid = cities.select("record_no", "geocodigo", "nome").withColumn(
        "nu_ano", F.explode(F.array(*[F.lit(e) for e in editions]).cast("array<string>"))
    )
    j = grid.join(
        per_city,
        (grid["nu_ano"] == per_city["nu_ano"]) & (grid["geocodigo"] == per_city["co_municipio_residencia"]),
        "left",
    )
    return j.where(F.coalesce(per_city["_eligible"], F.lit(0)) == 0).select(
        grid["nu_ano"], "record_no", "geocodigo", "nome", F.coalesce(per_city["registered"], F.lit(0)).alias("registered")
    )


def essay_total_check(raw: DataFrame) -> DataFrame:
    """Essays whose total differs from the sum of the five competency scores."""
    comps = [f"nu_nota_comp{i}" for i in range(1, 6)]
    rows = raw.select("nu_ano", "nu_inscricao", lenient_decimal("nu_nota_redacao").alias("_e"), *[lenient_decimal(c).alias(c) for c in comps])
    total = F.col(comps[0])
    for c in comps[1:]:
        total = total + F.col(c)
    flagged = rows.select("nu_ano", "nu_inscricao", "_e", total.alias("_s")).where(
        F.col("_e").isNotNull() & F.col("_s").isNotNull() & (F.col("_e") != F.col("_s"))
    )
    return flagged.select("nu_ano", "nu_inscricao", F.col("_e").cast("double").alias("essay"), F.col("_s").cast("double").alias("comp_sum")).distinct()


def preview_rows(spark, raw: DataFrame, view: str = "exam_records_raw", n: int = 10, width: int = 5) -> DataFrame:
    """Any ``n`` rows of a named SQL view, cut to its first ``width`` columns."""
    raw.createOrReplaceTempView(view)
    top = spark.sql(f"SELECT * FROM {view} LIMIT {int(n)}")
    return top.select(*top.columns[:width])
