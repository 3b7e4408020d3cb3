"""Streaming jobs reach the batch result whatever the batching, replays included."""

import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tessera.operators import exam
from tessera.streaming import city_scores, revisions


def stage(df, root, parts):
    for i, cond in enumerate(parts):
        df.where(cond).coalesce(1).write.parquet(f"{root}/part={i:05d}")


def test_streaming_city_scores_equal_batch(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/exam_records.parquet")
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    b = F.pmod(F.xxhash64("nu_inscricao", F.rand(11)), F.lit(3))
    staged = raw.withColumn("_b", b).cache()
    # Repeats land in different batches on purpose: all rows go to batch 0 and batch 2 again.
    stage(staged.drop("_b"), f"{root}/in", [staged["_b"] == 0, staged["_b"] == 1, staged["_b"] == 2, staged["_b"] == 0])
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/part=*")
    city_scores.start_city_scores(stream, f"{root}/state")
    city_scores.start_city_scores(stream, f"{root}/state")  # a restart finds nothing new
    got = sorted(tuple(r) for r in city_scores.current_city_scores(spark, f"{root}/state").collect())
    want = sorted(tuple(r) for r in exam.city_scores(raw).collect())
    assert got == want


def made_up_revisions(spark):
    t0 = datetime(2018, 1, 10)
    rows = [
        (1, "A", " cn ", 500.0, "r", t0, t0),
        (2, "A", "CN", 510.0, "r", t0 + timedelta(days=1), t0 + timedelta(days=1)),
        (3, "A", "CN", 520.0, "r", t0 + timedelta(days=1), t0 + timedelta(days=2)),  # same time, larger id wins
        (1, "A", " cn ", 500.0, "r", t0, t0 + timedelta(days=3)),  # replayed copy
        (4, "A", "CN", 400.0, "r", t0 - timedelta(days=5), t0 + timedelta(days=4)),  # older, arrives late
        (5, "B", "REDACAO", None, None, t0, t0 + timedelta(days=4)),  # withdrawn
    ]
    return spark.createDataFrame(rows, "revision_id long, nu_inscricao string, area string, new_score double, reason string, revised_at timestamp, received_at timestamp")


def test_revision_upsert_stream_equals_batch_winners(spark):
    revs = made_up_revisions(spark)
    root = tempfile.mkdtemp(prefix="tessera-rev-")
    days = sorted(r[0] for r in revs.select("received_at").distinct().collect())
    stage(revs, f"{root}/in", [F.col("received_at") == d for d in days])
    stream = spark.readStream.schema(revs.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/part=*")
    revisions.start_revision_upsert(stream, f"{root}/state")
    got = {(r.nu_inscricao, r.area): (r.new_score, r.revision_id, r.revisions) for r in revisions.current_scores(spark, f"{root}/state").collect()}
    assert got == {("A", "CN"): (520.0, 3, 4), ("B", "REDACAO"): (None, 5, 1)}
    batch = {(r.nu_inscricao, r.area): (r.new_score, r.revision_id, r.revisions) for r in revisions.winners(revs).collect()}
    assert got == batch


def test_a_batch_writes_only_the_keys_that_it_revises(spark):
    t = datetime(2018, 1, 10)
    # Made up: candidate A is revised in both batches, B only in the first, and an area is missing in both.
    feed = [(1, "A", "CN", 500.0, 0), (2, "B", "CN", 600.0, 0), (3, "C", None, 300.0, 0), (4, "A", "CN", 450.0, 1), (5, "C", None, 310.0, 1)]
    rows = [(i, who, area, score, "r", t + timedelta(days=i if i != 4 else -9), t + timedelta(days=day)) for i, who, area, score, day in feed]
    revs = spark.createDataFrame(rows, made_up_revisions(spark).schema)
    root = tempfile.mkdtemp(prefix="tessera-rev-")
    stage(revs, f"{root}/in", [F.col("received_at") == t + timedelta(days=d) for d in (0, 1)])
    stream = spark.readStream.schema(revs.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/part=*")
    revisions.start_revision_upsert(stream, f"{root}/state")
    got = {(r.nu_inscricao, r.area): (r.new_score, r.revision_id, r.revisions) for r in revisions.current_scores(spark, f"{root}/state").collect()}
    assert got == {("A", "CN"): (500.0, 1, 2), ("B", "CN"): (600.0, 2, 1), ("C", None): (310.0, 5, 2)}
    written = spark.read.parquet(f"{root}/state/current").groupBy("batch").count().orderBy("batch").collect()
    assert [r["count"] for r in written] == [3, 2]


def test_late_revision_counts_match_brute_force(spark):
    revs = made_up_revisions(spark)
    rows = sorted(revs.collect(), key=lambda r: r.received_at)
    seen, first = set(), []
    for r in rows:
        if r.revision_id not in seen:
            seen.add(r.revision_id)
            first.append(r)
    want = {}
    for r in first:
        earlier = [x.revised_at for x in first if x.received_at < r.received_at]
        late = bool(earlier) and r.revised_at < max(earlier) - timedelta(days=2)
        key = (datetime(r.revised_at.year, r.revised_at.month, r.revised_at.day), r.area.strip().upper())
        on, lt = want.get(key, (0, 0))
        want[key] = (on + (not late), lt + late)
    got = {(r.window_start, r.area): (r.on_time, r.late) for r in revisions.late_revision_counts(revs).collect()}
    assert got == want
