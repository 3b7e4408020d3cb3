"""Runnable exam reports: each reads the tables it needs from a folder of
Parquet tables and returns a lazy DataFrame (nothing is collected)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import access, exam, prepare
from tessera.session import output_root
from tessera.sources.tables import read_table


def _exam(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exam_records")


def write_distinct_rows(raw: DataFrame, path: str) -> DataFrame:
    """Write each different row of ``raw`` once, partitioned by ``edition``, in place of an earlier table.

    Every report takes the result instead of the delivered rows; it then reads only its columns
    and compares no whole rows.
    """
    raw.distinct().withColumn(prepare.EDITION, F.col("nu_ano")).write.mode("overwrite").partitionBy(prepare.EDITION).parquet(path)
    return raw.sparkSession.read.parquet(path)


def distinct_exam_table(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered rows, identical ones once, written under the work folder."""
    return write_distinct_rows(_exam(spark, folder), output_root(spark, folder, "distinct_exam_table")).drop(prepare.EDITION)


def write_typed_rows(raw: DataFrame, path: str) -> DataFrame:
    """Write the typed analysis table in place of an earlier one; city, state and map jobs take it instead of the delivered rows."""
    prepare.typed_rows(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def typed_subset(spark: SparkSession, folder: str) -> DataFrame:
    """The typed analysis table, written under the work folder."""
    return write_typed_rows(_exam(spark, folder), output_root(spark, folder, "typed_subset")).select(*prepare.TYPED_COLUMNS)


def eligible_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.eligible_candidates(_exam(spark, folder))


def city_means(spark: SparkSession, folder: str) -> DataFrame:
    return exam.city_means(_exam(spark, folder))


def state_means(spark: SparkSession, folder: str) -> DataFrame:
    return exam.state_means(_exam(spark, folder))


def city_scores(spark: SparkSession, folder: str) -> DataFrame:
    return exam.city_scores(_exam(spark, folder))


def state_scores(spark: SparkSession, folder: str) -> DataFrame:
    return exam.state_scores(_exam(spark, folder))


def region_scores(spark: SparkSession, folder: str) -> DataFrame:
    return exam.region_scores(_exam(spark, folder), read_table(spark, folder, "state_shapes"))


def score_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return exam.score_rollup(_exam(spark, folder))


def school_means(spark: SparkSession, folder: str) -> DataFrame:
    return exam.school_means(_exam(spark, folder))


def score_by_income(spark: SparkSession, folder: str) -> DataFrame:
    return exam.score_by_income(_exam(spark, folder))


def score_gap_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    return exam.score_gap_by_sex(_exam(spark, folder))


def trainee_share(spark: SparkSession, folder: str) -> DataFrame:
    return exam.trainee_share(_exam(spark, folder))


def attendance_rates(spark: SparkSession, folder: str) -> DataFrame:
    return exam.attendance_rates(_exam(spark, folder))


def subject_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return exam.subject_histogram(_exam(spark, folder))


def essay_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return exam.essay_status_breakdown(_exam(spark, folder))


def travel_flows(spark: SparkSession, folder: str) -> DataFrame:
    return exam.travel_flows(_exam(spark, folder))


def city_rank_in_state(spark: SparkSession, folder: str) -> DataFrame:
    return exam.city_rank_in_state(_exam(spark, folder))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    return exam.top_cities(_exam(spark, folder), read_table(spark, folder, "city_shapes"))


def top_city_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return exam.top_city_per_region(
        _exam(spark, folder), read_table(spark, folder, "city_shapes"), read_table(spark, folder, "state_shapes")
    )


def city_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return exam.city_outliers(_exam(spark, folder))


def shrunk_city_scores(spark: SparkSession, folder: str) -> DataFrame:
    return exam.shrunk_city_scores(_exam(spark, folder))


def city_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    return exam.city_year_trend(_exam(spark, folder))


def state_participation_growth(spark: SparkSession, folder: str) -> DataFrame:
    return exam.state_participation_growth(_exam(spark, folder))


def city_score_spread(spark: SparkSession, folder: str) -> DataFrame:
    return exam.city_score_spread(_exam(spark, folder))


def candidate_percentile(spark: SparkSession, folder: str) -> DataFrame:
    return exam.candidate_percentile(_exam(spark, folder))


def context_adjusted_city_scores(spark: SparkSession, folder: str) -> DataFrame:
    return exam.context_adjusted_city_scores(_exam(spark, folder))


def disclosure_risk(spark: SparkSession, folder: str) -> DataFrame:
    return exam.disclosure_risk(_exam(spark, folder))


def exam_access(spark: SparkSession, folder: str) -> DataFrame:
    return access.exam_access(_exam(spark, folder), read_table(spark, folder, "city_shapes"))


def distinct_candidates_approx(spark: SparkSession, folder: str) -> DataFrame:
    return exam.distinct_candidates_approx(_exam(spark, folder))


def score_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return exam.score_quantiles_approx(_exam(spark, folder))


def state_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    return exam.state_stratified_sample(_exam(spark, folder))


def unmatched_city_codes(spark: SparkSession, folder: str) -> DataFrame:
    return exam.unmatched_city_codes(_exam(spark, folder), read_table(spark, folder, "city_shapes"))


def cities_without_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return exam.cities_without_candidates(_exam(spark, folder), read_table(spark, folder, "city_shapes"))


def essay_total_check(spark: SparkSession, folder: str) -> DataFrame:
    return exam.essay_total_check(_exam(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return exam.preview_rows(spark, _exam(spark, folder))
