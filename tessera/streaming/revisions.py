"""Score revisions after appeals: winners per candidate and area, upserts and lateness.

A revision applies once per ``revision_id``.  The winner of a (candidate,
area) key is its revision with the latest ``revised_at``, ties broken by the
larger ``revision_id``, whatever the arrival order, so winners merge with a
simple ``max`` over ``(revised_at, revision_id)`` and results do not depend
on how the feed was batched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import sized_broadcast
from tessera.streaming.common import read_batches, run_available, write_batch

KEY = ("nu_inscricao", "area")


def normalised(revisions: DataFrame) -> DataFrame:
    """Area trimmed and upper-cased."""
    return revisions.withColumn("area", F.upper(F.trim(F.col("area"))))


def _order() -> Column:
    return F.struct("revised_at", "revision_id")


def winners(revisions: DataFrame) -> DataFrame:
    """One row per key: the winning revision and the number of distinct revisions."""
    r = normalised(revisions).dropDuplicates(["revision_id"])
    return r.groupBy(*KEY).agg(
        F.max_by(F.struct("new_score", "revision_id", "revised_at"), _order()).alias("w"),
        F.count(F.lit(1)).alias("revisions"),
    ).select(*KEY, "w.new_score", "w.revision_id", "w.revised_at", "revisions")


def merge(rows: DataFrame) -> DataFrame:
    """One row per key from several winners of it: the newest revision, and all revisions counted."""
    return rows.groupBy(*KEY).agg(
        F.max_by(F.struct("new_score", "revision_id", "revised_at"), _order()).alias("w"), F.sum("revisions").alias("revisions")
    ).select(*KEY, "w.*", "revisions")


def start_revision_upsert(stream: DataFrame, state_dir: str) -> None:
    """Upsert each micro-batch into the current-score table.

    Revision ids applied by earlier batches are skipped (replays and repeats
    apply once).  A batch writes only the keys that it revises, merged with
    their rows so far, so its cost does not follow the size of the table; the
    row of a key's newest batch is the current one.  A replayed batch
    recomputes the same rows from the same earlier state.
    """
    applied_path = f"{state_dir}/applied"
    current_path = f"{state_dir}/current"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = normalised(batch).dropDuplicates(["revision_id"])
        seen = read_batches(spark, applied_path, before=batch_id)
        if seen is not None:
            fresh = fresh.join(seen.select("revision_id"), "revision_id", "left_anti")
        fresh = fresh.cache()
        write_batch(fresh.select("revision_id", *KEY), applied_path, batch_id)
        changed, table = winners(fresh), read_batches(spark, current_path, before=batch_id)
        if table is not None:
            same_key = F.col("t.nu_inscricao").eqNullSafe(F.col("k.nu_inscricao")) & F.col("t.area").eqNullSafe(F.col("k.area"))
            touched = table.alias("t").join(changed.select(*KEY).alias("k"), same_key, "left_semi")
            changed = merge(newest_rows(touched).unionByName(changed))
        write_batch(changed, current_path, batch_id)
        fresh.unpersist()

    run_available(stream.writeStream.foreachBatch(per_batch), f"{state_dir}/checkpoint")


def newest_rows(table: DataFrame) -> DataFrame:
    """Each key's row from the last batch that revised it."""
    columns = [c for c in table.columns if c not in (*KEY, "batch")]
    return table.groupBy(*KEY).agg(F.max_by(F.struct(*columns), "batch").alias("r")).select(*KEY, "r.*")


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest version of a small state table that each batch writes whole (optionally older than ``before``)."""
    versions = read_batches(spark, path, before=before)
    if versions is None:
        return None
    top = versions.agg(F.max("batch")).first()[0]
    if top is None:
        return None
    return versions.where(F.col("batch") == top).drop("batch")


def current_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current-score table: one row per candidate and area."""
    return newest_rows(read_batches(spark, f"{state_dir}/current"))


def with_revisions(rows: DataFrame, revisions: DataFrame) -> DataFrame:
    """Candidate rows with their scores replaced by the winning revisions that were not withdrawn, and ``_rev``: whether any was.

    Winners are one row per candidate and area, pivoted to one row per candidate and joined by registration number.
    """
    from tessera.operators.prepare import SCORE_COLUMNS

    w = winners(revisions).where(F.col("new_score").isNotNull())
    new = [F.max(F.when(F.col("area") == a, F.col("new_score"))).alias(f"_r_{a}") for a in SCORE_COLUMNS]
    joined = rows.join(w.groupBy("nu_inscricao").agg(*new), "nu_inscricao", "left")
    # Where scores are still text, a revised one becomes the text of the published double.
    scores = {c: F.coalesce(F.col(f"_r_{a}").cast(rows.schema[c].dataType), F.col(c)) for a, c in SCORE_COLUMNS.items()}
    replaced = F.coalesce(*[F.col(f"_r_{a}") for a in SCORE_COLUMNS]).isNotNull()
    return joined.select(*[scores.get(c, F.col(c)).alias(c) for c in rows.columns], replaced.alias("_rev"))


def revised_partials(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Score partials per edition, city and state after the revisions, and ``revised_rows``; ``raw`` is delivered or typed."""
    from tessera.operators import stats
    from tessera.operators.exam import CITY_KEYS, SCORES
    from tessera.operators.prepare import eligible_rows

    rows = with_revisions(eligible_rows(raw, ["nu_inscricao", *CITY_KEYS, *SCORES]), revisions)
    typed = rows.schema[SCORES[0]].dataType.typeName() == "double"
    return stats.score_partials(rows, CITY_KEYS, typed=typed, more=[F.count(F.when(F.col("_rev"), 1)).alias("revised_rows")])


def revised_city_scores(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """City scores after replacing scores by each candidate's winning, non-withdrawn revisions."""
    from tessera.operators import stats
    from tessera.operators.exam import CITY_KEYS

    return revised_partials(raw, revisions).select(*CITY_KEYS, "count", stats.nota_med().alias("nota_med"), "revised_rows")


def with_latest_before(revisions: DataFrame) -> DataFrame:
    """Adds ``_latest``: the largest ``revised_at`` among the rows received strictly earlier.

    The running maximum is computed per arrival hour (a small table,
    cumulated in order) plus a window inside the hour, so no single task
    sorts the whole feed.
    """
    t = F.unix_micros(F.col("received_at").cast("timestamp"))
    rows = revisions.withColumn("_hour", F.floor(t / F.lit(3_600_000_000)))
    hourly = rows.groupBy("_hour").agg(F.max("revised_at").alias("_hmax"))
    before = hourly.select(
        F.col("_hour").alias("_h"), F.max("_hmax").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior")
    )
    inside = Window.partitionBy("_hour").orderBy(t).rangeBetween(Window.unboundedPreceding, -1)
    # One row per arrival hour of the feed: broadcast after a row count, else joined by shuffle.
    r = rows.join(sized_broadcast(before, 1_000_000), F.col("_hour").eqNullSafe(F.col("_h")))
    return r.withColumn("_latest", F.greatest("_prior", F.max("revised_at").over(inside))).drop("_hour", "_h", "_prior")


def late_revision_counts(revisions: DataFrame, allowed_lateness_days: int = 2) -> DataFrame:
    """Daily revision counts by area, on time and late, under an arrival-order watermark.

    A row's watermark is the largest ``revised_at`` among rows received
    strictly earlier, minus the allowed lateness; a row older than its
    watermark is late.  Only the first arrival of a revision counts.
    """
    first = (
        normalised(revisions)
        .withColumn("_rank", F.row_number().over(Window.partitionBy("revision_id").orderBy("received_at")))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
    r, mark = with_latest_before(first), F.col("_latest")
    late = F.coalesce(F.col("revised_at") < mark - F.expr(f"INTERVAL {int(allowed_lateness_days)} DAYS"), F.lit(False))
    # Event-time windows are whole days of the (UTC) revision time.
    day = F.to_date("revised_at").cast("timestamp_ntz") if dict(revisions.dtypes)["revised_at"] == "timestamp_ntz" else F.date_trunc("day", "revised_at")
    r = r.select(day.alias("window_start"), "area", late.alias("_late"))
    return r.groupBy("window_start", "area").agg(
        F.count(F.when(~F.col("_late"), 1)).alias("on_time"), F.count(F.when(F.col("_late"), 1)).alias("late")
    )


def start_late_revision_counts(stream: DataFrame, state_dir: str, allowed_lateness_days: int = 2) -> None:
    """Daily on-time and late revision counts from the live feed, window state dropped once closed.

    Per micro-batch (rows arrive in ``received_at`` order, equal times
    together): revision ids seen before are skipped; each row's watermark is
    the largest ``revised_at`` received strictly earlier (the running
    maximum of earlier batches, or an earlier row of this batch) minus the
    allowed lateness, and a row older than its watermark counts as late.
    Counts go to the open windows; a window whose end the watermark has
    passed is written out and leaves the state.  Late rows for closed windows
    are written out too, counted apart, never dropped.  State (running
    maximum, applied ids, open windows) is versioned by batch id, so replays
    are exact.
    """
    applied_path = f"{state_dir}/applied"
    mark_path = f"{state_dir}/mark"
    open_path = f"{state_dir}/open"
    out_path = f"{state_dir}/closed"
    lateness = F.expr(f"INTERVAL {int(allowed_lateness_days)} DAYS")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = normalised(batch)
        fresh = fresh.withColumn("_rank", F.row_number().over(Window.partitionBy("revision_id").orderBy("received_at")))
        fresh = fresh.where(F.col("_rank") == 1).drop("_rank")
        seen = read_batches(spark, applied_path, before=batch_id)
        if seen is not None:
            fresh = fresh.join(seen.select("revision_id"), "revision_id", "left_anti")
        fresh = fresh.cache()
        write_batch(fresh.select("revision_id"), applied_path, batch_id)
        prior = latest_version(spark, mark_path, before=batch_id)
        prior_max = prior.first()["max_revised"] if prior is not None else None
        mark = F.greatest(F.lit(prior_max).cast(fresh.schema["revised_at"].dataType), F.col("_latest"))
        rows = with_latest_before(fresh).withColumn("_late", F.coalesce(F.col("revised_at") < mark - lateness, F.lit(False)))
        day = F.to_date("revised_at").cast(fresh.schema["revised_at"].dataType)
        counts = rows.groupBy(day.alias("window_start"), "area").agg(
            F.count(F.when(~F.col("_late"), 1)).alias("on_time"), F.count(F.when(F.col("_late"), 1)).alias("late")
        )
        batch_max = fresh.agg(F.max("revised_at")).first()[0]
        new_max = max([v for v in (prior_max, batch_max) if v is not None], default=None)
        previous_open = latest_version(spark, open_path, before=batch_id)
        merged = counts if previous_open is None else previous_open.unionByName(counts)
        merged = merged.groupBy("window_start", "area").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
        if new_max is None:
            closed_now = merged.limit(0)
            still_open = merged
        else:
            wm = F.lit(new_max).cast(fresh.schema["revised_at"].dataType) - lateness
            ends = F.col("window_start") + F.expr("INTERVAL 1 DAYS")
            closed_now = merged.where(ends <= wm)
            still_open = merged.where(~(ends <= wm))
        write_batch(closed_now, out_path, batch_id)
        write_batch(still_open, open_path, batch_id)
        write_batch(spark.createDataFrame([(new_max,)], f"max_revised {fresh.schema['revised_at'].dataType.simpleString()}"), mark_path, batch_id)
        fresh.unpersist()

    run_available(stream.writeStream.foreachBatch(per_batch), f"{state_dir}/checkpoint")


def current_late_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Closed windows plus the windows still open after the last batch."""
    parts = [p for p in (read_batches(spark, f"{state_dir}/closed"), latest_version(spark, f"{state_dir}/open")) if p is not None]
    out = parts[0].drop("batch") if "batch" in parts[0].columns else parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.drop("batch") if "batch" in p.columns else p)
    return out.groupBy("window_start", "area").agg(F.sum("on_time").cast("bigint").alias("on_time"), F.sum("late").cast("bigint").alias("late"))
