"""City composite scores kept up to date from a stream of microdata rows.

Identical rows count once even across micro-batches: a streaming
``dropDuplicates`` on the candidate key and whole-row fingerprint keeps the
seen rows in checkpointed state.  Each micro-batch then writes only its
additive score partials, keyed by batch id, and the current scores are the
roll-up of all partials, so restarts and replays never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import stats
from tessera.operators.exam import CITY_KEYS, SCORES
from tessera.operators.prepare import CANDIDATE_KEY, is_eligible, row_fingerprint
from tessera.streaming.common import read_batches, run_available, use_rocksdb_state, write_batch


def deduplicated_eligible(stream: DataFrame) -> DataFrame:
    """Eligible rows of a raw microdata stream, identical rows once across batches."""
    slim = stream.where(is_eligible()).select(*CANDIDATE_KEY, *row_fingerprint(stream), *[c for c in CITY_KEYS if c != "nu_ano"], *SCORES)
    return slim.dropDuplicates([*CANDIDATE_KEY, "_fp1", "_fp2"])


def start_city_scores(stream: DataFrame, state_dir: str) -> None:
    """Run the stream over everything available; partials land in ``state_dir/partials``."""
    use_rocksdb_state(stream.sparkSession)
    partials_path = f"{state_dir}/partials"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(stats.score_partials(batch, CITY_KEYS), partials_path, batch_id)

    writer = deduplicated_eligible(stream).writeStream.foreachBatch(per_batch)
    run_available(writer, f"{state_dir}/checkpoint")


def current_city_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """The scores after every processed batch: partials rolled up and finished."""
    partials = read_batches(spark, f"{state_dir}/partials")
    return stats.finish_scores(stats.roll_up(partials, CITY_KEYS), CITY_KEYS)
