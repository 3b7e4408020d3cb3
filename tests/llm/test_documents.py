"""Operators on documents against brute force, on small rows made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import decontaminate, jaccard, language_model, mixing, sharding
from tessera.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string"


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with exact and near copies, nulls in every column, repeated rows and columns whose names clash."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 8, 40, 120]))) for _ in range(60)]
    for i in range(25):
        copy = texts[i].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts += [" ".join(copy), texts[i].upper() + "\n"]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), len(t), "x", "y") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (900, None, None, None, None, None, None), (901, "", "en", "a", 0, "x", "y"), (902, " \t\n", "en", "a", 3, "x", "y"), (None, texts[5], "en", "b", 1, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def grams(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_near_duplicates_equal_all_pairs(docs, width, percent):
    rows = docs.select("doc_id", "text").collect()
    sets = [grams(r.text, width) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    found = jaccard.near_duplicates(docs, width, percent).collect()
    assert sorted(r.n_shingles for r in found) == sorted(map(len, sets))
    named = {}
    for r in found:
        if r.component is not None:
            named.setdefault(r.component, []).append(r.key.doc_id if r.key.doc_id is not None else -1)
    want = {}
    for r, g, s in zip(rows, group, sets, strict=True):
        if s:
            want.setdefault(g, []).append(r.doc_id if r.doc_id is not None else -1)
    assert sorted(map(sorted, named.values())) == sorted(map(sorted, want.values()))


def test_keep_one_leaves_one_row_of_each_group(docs):
    kept = jaccard.keep_one(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {900, 901, 902} <= set(ids) and ids.count(3) <= 1
    again = jaccard.near_duplicates(kept).filter("component is not null")
    assert again.count() == again.select("component").distinct().count()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 301), (301, 300)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, 300: 300, 301: 300}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_marked_words_lie_in_item_windows(spark):
    rng = random.Random(5)
    text = lambda n: [rng.choice("abcd") for _ in range(n)]
    items = [(i, text(n)) for i, n in enumerate([0, 1, 3, 4, 5, 9, 12, 12])]
    rows = [(i, text(rng.choice([0, 2, 5, 30, 80]))) for i in range(60)]
    frame = lambda x: spark.createDataFrame([(i, " ".join(t)) for i, t in x], "item_id long, text string")
    for block in (200_000, 10):
        found = decontaminate.find_items(frame(rows).withColumnRenamed("item_id", "doc_id"), frame(items), window=4, block_words=block)
        for r in found.collect():
            words, hit, names = rows[r.row.doc_id][1], set(), set()
            for name, item in items:
                for k in range(max(1, len(item) - 3) if item else 0):
                    part = item[k : k + 4]
                    for at in range(len(words) - len(part) + 1):
                        if words[at : at + len(part)] == part:
                            hit |= set(range(at, at + len(part)))
                            names.add(str(name))
            assert {w for s in r.found.spans for w in range(s.start, s.end)} == hit
            assert set(r.found["items"]) == names


def test_benchmark_passages_are_cut_and_other_texts_stay(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [(1, f"Before it, {passage.upper()}! " + "rest " * 40), (2, "clean text"), (3, None), (4, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = dict(decontaminate.decontaminate(docs, spark.createDataFrame([(None, passage), (7, None)], "item_id long, text string")).collect())
    assert out == {1: "Before it, ! " + "rest " * 40, 2: "clean text", 3: None}


def test_model_prefers_seen_pairs_and_counts_exactly(spark):
    train = spark.createDataFrame([("a b a b c",)] * 6 + [(None,)], "text string")
    docs = spark.createDataFrame([(1, "A b"), (2, "b a zz"), (3, None), (4, "a b a b c")], "row long, text string")
    found = {r.row: r for r in language_model.score_corpus(docs, train, head_words=2).collect()}
    assert {k: (r.n_tokens, r.n_known, r.train_tokens) for k, r in found.items()} == {1: (3, 3, 37), 2: (4, 3, 37), 3: (1, 1, 37), 4: (6, 6, 37)}
    p = lambda c: (c + 1) / (37 + 4 + 1)
    assert 10 ** found[1].base_score == pytest.approx(p(12) * p(12) * p(7))
    assert found[4].score > found[4].base_score
    assert language_model.score_corpus(docs, train.limit(0)).filter("base_score <> 0").count() == 0


def test_scores_do_not_depend_on_head_words(docs):
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("row"), "text")
    score = lambda n: sorted((str(r.row), round(r.score, 6), r.n_known) for r in language_model.score_corpus(texts, texts, head_words=n).collect())
    assert score(20) == score(100_000)


@pytest.mark.parametrize("head_words", [1, 3, 1_000])
def test_every_seen_pair_counts_after_any_word(spark, head_words):
    train = spark.createDataFrame([("a b",)] * 3 + [("a b c d",)] + [("a",)] * 5, "text string")
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b")], "row long, text string")
    found = {r.row: r.score for r in language_model.score_corpus(docs, train, head_words=head_words).collect()}
    p = lambda word, pair, before: 0.6 * (word + 1) / (24 + 5 + 1) + 0.4 * pair / before
    assert 10 ** found[1] == pytest.approx(p(9, 8, 9) * p(4, 4, 9) * p(1, 1, 4) * p(1, 1, 1) * p(9, 1, 1))
    assert 10 ** found[2] == pytest.approx(p(9, 8, 9) * p(4, 4, 9) * p(9, 2, 4))


def test_scores_do_not_depend_on_the_parts_of_the_filter(docs):
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("row"), "text")
    score = lambda mb: sorted((str(r.row), round(r.score, 9), r.n_known) for r in language_model.score_corpus(texts, texts, max_filter_mb=mb).collect())
    assert score(0.0008) == score(1_000)


def test_mix_meets_targets_and_repeats_no_text_too_often(docs):
    sized = docs.select("doc_id", "source", mixing.words().alias("size"))
    found = mixing.mix_sources(sized, weights=(20, 1), block_words=8, run_rows=10)
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"] * F.size(p["shards"]))
    rows = found.select("row.*", "source_size", "target", taken.alias("taken")).collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r.size for r in rows)
    totals = {r.source: r for r in rows}
    assert sum(r.target for r in totals.values()) == pytest.approx(sum(r.size for r in rows))
    for source, r in totals.items():
        assert abs(sum(x.taken for x in rows if x.source == source) - r.target) <= 16
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_source_without_words_takes_no_part_in_the_mix(spark):
    rows = [(1, None, "bare"), (2, " \n", "bare"), (3, "some words here", "full"), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = docs.select("doc_id", "source", mixing.words().alias("size"))
    found = {r.row.doc_id: (r.source_size, r.target, len(r.pieces)) for r in mixing.mix_sources(sized).collect()}
    assert found == {1: (0, 0, 0), 2: (0, 0, 0), 3: (3, 3, 1), 4: (0, 0, 0)}
    assert [r.doc_id for r in mixing.mixed_documents(docs).collect()] == [3]
    assert mixing.mixed_documents(docs.filter("doc_id <> 3")).count() == 0


def test_pipeline_from_documents_to_shards(spark, tmp_path):
    """The rude words, labels and documents are made up for this test."""
    import corpus_pipeline

    rng = random.Random(11)
    words = [f"word{i}" for i in range(300)]
    passage = " ".join(f"item{i}" for i in range(12))
    text = lambda bad: " ".join(rng.choices(words + ["vile", "scum", "filth"] * 60 * bad, k=60))
    rows = [(i, text(i % 4 == 0), "en", f"s{i % 3}", 400) for i in range(160)]
    rows += [(500, rows[2][1], "en", "s2", 400), (501, None, "en", "bare", None), (502, "", None, "bare", 0), (503, f"{text(False)} {passage} {text(False)}", "en", "s2", 900)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], 1, int(r[0] % 4 == 0)) for r in rows[:160]], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in out}
    assert all(i % 4 for i in ids if i < 160)
    assert len(ids & {2, 500}) == 1
    # The heaviest source keeps every clean document; the mix takes only part of the others.
    assert ids >= {i for i in range(5, 160, 3) if i % 4}
    assert not any(passage in r.text for r in out) and 503 in ids
    assert {r.shard for r in out} == set(range(16))


def test_shards_are_even_gapless_runs_of_the_curve(docs, spark):
    rows = sharding.shard_by_curve(docs, ["lang", "source", "n_chars"], "doc_id", shards=7, run_rows=20).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == docs.count() and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_by_curve(docs.limit(0), ["lang"], "doc_id").count() == 0
    cells = spark.range(256).select(F.array((F.col("id") % 16).cast("int"), F.floor(F.col("id") / 16).cast("int")).alias("c"))
    path = [r.c for r in cells.orderBy(sharding.hilbert_index(F.col("c"), 2, 4)).collect()]
    assert all(abs(a[0] - b[0]) + abs(a[1] - b[1]) == 1 for a, b in zip(path, path[1:], strict=False))
