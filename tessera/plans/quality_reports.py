"""Runnable data-quality checks over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import quality
from tessera.session import work_dir
from tessera.sources.tables import read_table


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_records(read_table(spark, folder, "exam_records"))


def dictionary_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Issue counts per variable; rows with any issue other than a missing value are
    written to ``<work dir>/quarantine/dictionary_validation`` for review."""
    raw = read_table(spark, folder, "exam_records")
    dictionary = read_table(spark, folder, "variable_dictionary")
    quality.dictionary_quarantine(raw, dictionary).write.mode("overwrite").parquet(
        f"{work_dir(spark)}/quarantine/dictionary_validation"
    )
    return quality.dictionary_validation(raw, dictionary)


def city_state_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.city_state_consistency(read_table(spark, folder, "exam_records"), read_table(spark, folder, "state_shapes"))


def city_name_match(spark: SparkSession, folder: str) -> DataFrame:
    return quality.city_name_match(
        read_table(spark, folder, "exam_records"),
        read_table(spark, folder, "city_shapes"),
        read_table(spark, folder, "state_shapes"),
    )
