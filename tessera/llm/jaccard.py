"""Near-duplicate texts by an exact Jaccard join over word n-grams.

The texts and their n-grams form a sparse incidence matrix. Its product with its own
transpose holds every pair's number of shared n-grams. Only the part of the product that
can hold a link is computed: columns of one text and rows with too many of them are left
out, a pair needs a shared n-gram among each text's rarest, and its size-derived upper
bound must reach the threshold. What is left out provably holds no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.storage import stored
from tessera.llm.text import hash_words, mix, shingle_set, slices, text_bytes
from tessera.sources.tables import read_table

#: Rows of a table of texts' keys that may be broadcast, at about 40 bytes each.
BROADCAST_ROWS = 1_000_000


def sets_of(width: int, every: int):
    """Function over Arrow batches (``key``, ``text``): size and fingerprint of each n-gram set, and one in ``every`` n-grams, chosen by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            for i, j in slices(texts):
                words, at = hash_words(texts[i:j])
                sets = [shingle_set(words[a:b], width) for a, b in zip(at[:-1], at[1:], strict=True)]
                prints = [mix(s).sum(dtype=np.uint64).view(np.int64) for s in sets]
                kept = [s[s % np.uint64(every) == 0] for s in sets]
                ends = np.cumsum([0] + [len(s) for s in kept])
                grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept).view(np.int64)))
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([batch["key"][i:j], sizes, pa.array(prints, pa.int64()), grams], ["key", "n", "print", "grams"])

    return run


def ngram_sets(texts: DataFrame, width: int, every: int = 1) -> DataFrame:
    """``key``, ``n``, ``print`` and ``grams`` of each row's ``text``; a null or empty text has an empty set."""
    return texts.mapInArrow(sets_of(width, every), f"key {texts.schema['key'].dataType.simpleString()}, n bigint, print bigint, grams array<bigint>")


def mostly_unique(rows: DataFrame, percent: int) -> DataFrame:
    """Prints of sets in which the sampled n-grams found nowhere else already rule out any link.

    Such a text's set of ``n`` n-grams, ``u`` of them its own, overlaps no other by more than ``n - u``
    while each union has ``n`` at least, so a link needs ``100 * (n - u) >= percent * n``.
    """
    owners = rows.select("print", "n", F.explode("grams").alias("gram")).groupBy("gram").agg(F.min("print").alias("print"), F.max("print").alias("other"), F.min("n").alias("n"))
    alone = owners.filter("print = other").groupBy("print").agg(F.count("*").alias("own"), F.min("n").alias("n"))
    return alone.filter(f"100 * (n - own) < {percent} * n").select("print")


def profiles(sets: DataFrame, percent: int) -> DataFrame:
    """Each set's size ``n``, its n-grams that other sets share (``shared``), and the rarest of them (``first``).

    Two linked sets share an n-gram among the first ``n - ceil(percent% of n) + 1`` of
    each, in any common order; here the rarest come first, so those of one set only take
    places in it without needing a comparison.
    """
    grams = sets.select("node", "n", F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("texts"), F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("gram", "texts")
    rows = grams.join(counts, "gram").groupBy("node", "n").agg(F.array_sort(F.collect_set(F.struct("texts", "gram"))).alias("rare"))
    need = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("rare"))
    return rows.select("node", "n", F.col("rare.gram").alias("shared"), F.slice("rare.gram", 1, F.greatest(F.lit(0), need).cast("int")).alias("first"))


def possible(percent: int) -> str:
    """Whether two sets ``x`` and ``y`` can link if this n-gram is the rarest that they share.

    Then they share no more than those that are ``left`` from it on, in either set's order. Linked sets pass at least there.
    """
    return f"(100 + {percent}) * least(x.left, y.left) >= {percent} * (x.n + y.n)"


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose counted overlap reaches ``percent`` of their union."""
    side = lambda k: sets.select(F.col("node").alias(k), F.col("n").alias(f"n_{k}"), F.col("shared").alias(f"shared_{k}"))
    both = F.size(F.array_intersect("shared_a", "shared_b"))
    return pairs.distinct().join(side("a"), "a").join(side("b"), "b").filter(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of every set that links with another.

    First each text is compared with one text per rare n-gram, the one with the fewest
    n-grams of its own; that joins large families of near copies without pairing all their
    members. Then the pairs that share a rare n-gram and are still apart are compared, so
    that no link between components is lost.
    """
    sets = stored(profiles(sets, percent), "profiles")
    posts = sets.select("node", "n", F.size("shared").alias("m"), F.posexplode("first").alias("place", "gram"))
    posts = stored(posts.select("node", "n", (F.col("n") - F.col("m")).alias("own"), (F.col("m") - F.col("place")).alias("left"), "gram"), "posts")
    hubs = posts.groupBy("gram").agg(F.min(F.struct("own", "n", "left", "node")).alias("hub")).select("gram", "hub.*")
    stars = posts.alias("x").join(hubs.alias("y"), F.expr(f"x.gram = y.gram and x.node <> y.node and {possible(percent)}"))
    links = stored(verified(stars.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")), sets, percent), "links")
    found = stored(components(links), "components")

    posts = posts.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = posts.groupBy("gram", "component").agg(F.count("*").alias("c")).groupBy("gram").agg(F.count("*").alias("parts"), F.max(F.struct("c", "component"))["component"].alias("main")).filter("parts > 1").drop("parts")
    posts = stored(posts.join(largest, "gram"), "apart")
    apart = posts.filter("component <> main").alias("x").join(posts.alias("y"), F.expr(f"x.gram = y.gram and x.component <> y.component and (y.component = y.main or x.node < y.node) and {possible(percent)}"))
    more = verified(apart.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")), sets, percent)
    return components(links.unionByName(more))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` whose texts have nearly the same n-grams of ``width`` words.

    Two texts link when their sets' overlap is at least ``percent`` of their union. Words
    are runs of non-space characters, A-Z lower-cased; a text with fewer words than ``width``
    is one n-gram. Returns ``key`` (a struct of ``doc_id`` and the text's hash), ``n_shingles``
    and ``component``, equal for all rows that links connect. A text without words, null
    included, links with nothing and has a null component. Repeated rows give repeated rows.
    """
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text")
    rows = stored(ngram_sets(texts, width, every=max(1, 60 // max(1, 100 - percent))), "ngrams")
    classes = rows.filter("n > 0").groupBy("print").agg(F.min("n").alias("n"), F.min("key").alias("key"))
    able = classes.filter(f"n * (100 - {percent}) >= {percent}").join(mostly_unique(rows, percent), "print", "left_anti")
    able = stored(able.select("key"), "able")
    able = F.broadcast(able) if able.count() <= BROADCAST_ROWS else able
    whole = texts.alias("t").join(able.alias("s"), F.expr("t.key.text_hash = s.key.text_hash and t.key.doc_id <=> s.key.doc_id"), "left_semi")
    sets = stored(ngram_sets(whole, width).select(F.col("print").alias("node"), "n", "grams"), "sets")
    found = link_sets(sets, percent)
    return rows.join(found, rows["print"] == found["node"], "left").select("key", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("component", "print")).alias("component"))


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest ``doc_id``.

    Rows without words link with nothing and all stay. Among rows that repeat the kept
    ``doc_id`` and text, one stays.
    """
    found = near_duplicates(docs, width, percent).filter("component is not null")
    keys = found.groupBy("component", "key").agg(F.count("*").alias("copies"))
    kept = stored(keys.groupBy("component").agg(F.min(F.struct("key", "copies")).alias("k")).select("k.*"), "kept")
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    rows = docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    chosen = lambda k: rows.alias("r").join(k.alias("k"), F.expr("r.key.text_hash = k.key.text_hash and r.key.doc_id <=> k.key.doc_id"), "left_semi")
    once, repeated = chosen(kept.filter("copies = 1")), chosen(kept.filter("copies > 1")).dropDuplicates(["key"])
    wordless = rows.filter(~F.coalesce(F.col("row.text"), F.lit("")).rlike("[^\\x20\\x09-\\x0D]"))
    return once.unionByName(repeated).unionByName(wordless).select("row.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, named by their smallest id."""
    found = near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"), width=3, percent=90)
    found = found.select("key.doc_id", "n_shingles", "component")
    names = found.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(names, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
