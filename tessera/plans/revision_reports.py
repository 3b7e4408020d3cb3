"""Runnable batch reports over the score-revision feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import read_table
from tessera.streaming import revisions


def revised_city_scores(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.revised_city_scores(read_table(spark, folder, "exam_records"), read_table(spark, folder, "score_revisions"))


def late_revision_counts(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.late_revision_counts(read_table(spark, folder, "score_revisions"))
