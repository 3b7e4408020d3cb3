"""Text probabilities from a bigram model whose counts live in a log-frequency Bloom filter.

Counts of word pairs are kept to the nearest lower power of two. A pair seen ``2^j`` times is
entered in the filter under the levels 1 to j + 1, so its count is read back by asking for one
level after another until one is missing. The filter can overrate a pair, rarely, but never
underrates one. Word counts stay exact: the most frequent words are held by every worker as
two sorted arrays of bounded size, and the others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.text import hash_words, mix, slices, text_bytes
from tessera.sources.tables import read_table

#: Stands for the end of a text, before and after it; no word hashes to it but by chance.
END = np.uint64(0x9E3779B97F4A7C15)
#: Bits of the filter that an entry sets, and bits per entry in its size: about 1% false answers.
PROBES, BITS = 5, 10


def pairs_of(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) ^ mix(words))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens (words, then one end for each text), the token before each, and where texts start."""
    words, at = hash_words(texts)
    flat = np.insert(words, at[1:], END)
    return flat, np.concatenate([[END], flat[:-1]]).astype(np.uint64), at + np.arange(len(at))


def count_pieces(blocks: int):
    """Function over batches of texts: counted words and pairs, packed by ``block`` of their hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            for kind, i, j in ((k, i, j) for i, j in slices(texts, 10_000_000) for k in ("word", "pair")):
                parts = []
                for a, b in slices(texts[i:j]):
                    flat, before, _ = tokens(texts[i + a : i + b])
                    parts.append(np.unique(flat if kind == "word" else pairs_of(flat, before), return_counts=True))
                keys, counts = summed([k for k, _ in parts], [c.astype(np.uint32) for _, c in parts])
                cuts = np.searchsorted(keys, np.arange(1, blocks, dtype=np.uint64) * np.uint64(2**64 // blocks))
                pieces = [(b, k.tobytes(), c.astype("<u4").tobytes()) for b, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts), strict=True)) if len(k)]
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(pieces)), *(pa.array(x, t) for x, t in zip(zip(*pieces, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True))], ["kind", "block", "keys", "counts"])

    return run


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64) if len(first) else counts


def join_pieces(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return summed([np.frombuffer(k, "<u8") for k in group["keys"].to_pylist()], [np.frombuffer(c, "<u4") for c in group["counts"].to_pylist()])


def count_block(group: pa.Table) -> pa.Table:
    """Counts of one block: a row for each word, or one with the filter's segment for pairs."""
    keys, counts = join_pieces(group)
    if group["kind"][0].as_py() == "word":
        return pa.table({"block": pa.nulls(len(keys), pa.int32()), "bits": pa.nulls(len(keys), pa.binary()), "word": keys.view(np.int64), "count": counts.astype(np.int64)})
    none = pa.nulls(1, pa.int64())
    return pa.table({"block": group["block"][:1].combine_chunks(), "bits": pa.array([segment(keys, counts)]), "word": none, "count": none})


def levels(counts: np.ndarray) -> np.ndarray:
    """The levels of each count's entry: one, and one more for each time that it can be halved."""
    return np.log2(counts).astype(np.int64) + 1


def places(keys: np.ndarray, level: int, size: int, probe: int) -> np.ndarray:
    """Bit that an entry sets in a segment of ``size`` bits."""
    return (mix(keys + np.uint64(level * PROBES + probe)) % np.uint64(size)).astype(np.int64)


def segment(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter's segment for one block of pairs."""
    top = levels(counts)
    size = -(-BITS * max(1, int(top.sum())) // 8) * 8
    bits = np.zeros(size, bool)
    for level in range(1, int(top.max(initial=0)) + 1):
        for probe in range(PROBES):
            bits[places(keys[top >= level], level, size, probe)] = True
    return np.packbits(bits).tobytes()


class PairCounts:
    """The log-frequency filter: one segment of bits for each block of hashes."""

    def __init__(self, segments: dict[int, bytes], blocks: int) -> None:
        parts = [segments.get(b, b"\0") for b in range(blocks)]
        self.sizes = np.array([8 * len(p) for p in parts], np.uint64)
        self.starts = np.cumsum([0] + [8 * len(p) for p in parts[:-1]])
        self.bits = np.frombuffer(b"".join(parts), np.uint8)
        self.width = np.uint64(2**64 // blocks)
        self.last = blocks - 1

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """How many levels each pair has, so 2 to that power is at most twice its count; 0 for pairs never seen."""
        out = np.zeros(len(keys), np.uint8)
        block = np.minimum((keys // self.width).astype(np.int64), self.last)
        at, size, start, level = np.arange(len(keys)), self.sizes[block], self.starts[block], 0
        while len(at):
            level += 1
            for probe in range(PROBES):
                bit = start + (mix(keys + np.uint64(level * PROBES + probe)) % size).astype(np.int64)
                there = (self.bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
                at, keys, size, start = at[there], keys[there], size[there], start[there]
            out[at] = level
        return out


def filter_parts(segments: DataFrame, blocks: int, most: float) -> Iterator[PairCounts]:
    """The filter in parts of up to ``most`` bytes, but of one segment at least; the other parts' pairs look unseen."""
    part, size = {}, 0
    for block, bits in segments.toLocalIterator():
        if part and size + len(bits) > most:
            yield PairCounts(part, blocks)
            part, size = {}, 0
        part[block] = bytes(bits)
        size += len(bits)
    yield PairCounts(part, blocks)


def add_levels(pairs):
    """Function over batches (``row``, ``text``, ``levels``): notes what one part of the filter knows, a byte for each token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, noted = text_bytes(batch["text"]), batch["levels"].to_pylist()
            for i, j in slices(texts):
                flat, before, starts = tokens(texts[i:j])
                found = pairs.value.levels(pairs_of(flat, before)) + earlier_levels(noted[i:j], len(flat))
                cut = [found[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["row"][i:j], batch["text"][i:j], pa.array(cut, pa.binary())], ["row", "text", "levels"])

    return run


def earlier_levels(noted: list[bytes | None], size: int) -> np.ndarray:
    """Levels that earlier parts of the filter gave to ``size`` tokens; none if there were no such parts."""
    return np.frombuffer(b"".join(noted), np.uint8) if noted[0] is not None else np.zeros(size, np.uint8)


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The words above a count that no more than ``most`` of them reach."""
    step = F.floor(F.log2("count") * 16)
    left, cut = most, None
    for s, n in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        if n > left:
            break
        left, cut = left - n, s
    return words.filter(step >= cut) if cut is not None else words.limit(0)


def score_texts(model, weight: float):
    """Function over batches (``row``, ``text``, ``levels``): sums over frequent words, and each text's other words.

    Another word comes with what its count decides: its own probability, and that of the token after it. If both are such
    words and their pair is known, ``pair`` is set for both, and the counts must meet again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, heads, counts, total = model.value
        for batch in batches:
            texts, noted = text_bytes(batch["text"]), batch["levels"].to_pylist()
            for i, j in slices(texts):
                flat, before, starts = tokens(texts[i:j])
                at = np.minimum(np.searchsorted(heads, flat), len(heads) - 1)
                count = np.where(heads[at] == flat, counts[at], -1)
                ahead = np.concatenate([[0], count[:-1]])
                ahead[starts[:-1]] = counts[np.searchsorted(heads, END)]
                level = pairs.levels(pairs_of(flat, before)) + earlier_levels(noted[i:j], len(flat))
                seen = np.where(level > 0, 2.0 ** (level - 1.0), 0)
                plain, share = np.maximum(count + 1, 1) / total, np.where(ahead > 0, 1 - weight, 1.0)
                bonus = np.where(ahead > 0, weight * np.minimum(1, seen / np.maximum(ahead, 1)), 0)
                known = (count >= 0) & (ahead >= 0)
                sums = [np.add.reduceat(x, starts[:-1]) for x in (count > 0, np.where(count >= 0, np.log10(plain), 0), np.where(known, np.log10(share * plain + bonus), 0))]
                rare = np.flatnonzero(count < 0)
                lists = np.searchsorted(rare, starts)
                both = (count < 0) & (ahead < 0) & (seen > 0)
                # A word after such a word whose pair is unknown multiplies: the word before gives the share only.
                after = np.where(count < 0, 1.0, plain)[rare + 1]
                fields = [
                    pa.array(flat[rare].view(np.int64)), pa.array(share[rare], mask=both[rare]), pa.array(bonus[rare]), pa.array(after, mask=both[rare + 1]), pa.array(seen[rare + 1]),
                    pa.array(rare.astype(np.int32), mask=~(both[rare] | both[rare + 1])), pa.array(np.where(both, seen, 0)[rare]),
                ]
                words = pa.StructArray.from_arrays(fields, ["word", "share", "bonus", "after", "after_seen", "at", "pair"])
                yield pa.RecordBatch.from_arrays(
                    [batch["row"][i:j], pa.array(np.diff(starts)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), pa.ListArray.from_arrays(pa.array(lists, pa.int32()), words)],
                    ["row", "n_tokens", "n_known", "base", "score", "rare"],
                )

    return run


def score_corpus(docs: DataFrame, training: DataFrame, weight: float = 0.4, head_words: int = 250_000, max_filter_mb: float = 1_000) -> DataFrame:
    """Score the texts of ``docs`` (``row``, ``text``) with a model of the texts of ``training`` (``text``).

    Tokens are runs of non-space characters, A-Z lower-cased, then one end for each text. A
    token's probability is ``weight`` times the share of its pair among those with the same
    word before, plus the rest times its add-one probability. After a word that training lacks, the add-one probability counts alone.

    Returns ``row``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10, add-one probabilities alone) and ``score`` (log10, whole model), a
    row for each row of ``docs``. Null and empty texts hold the end only. Without training texts
    every probability is 1. The filter grows with the distinct pairs.
    The ``head_words`` most frequent words are looked up without a join; their number changes the speed only.
    Workers hold ``max_filter_mb`` of it at a time; a larger one takes a pass over the texts for each such part.
    """
    spark = docs.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = training.select("text").mapInArrow(count_pieces(blocks), "kind string, block int, keys binary, counts binary")
    counted = stored(pieces.groupBy("kind", "block").applyInArrow(count_block, "block int, bits binary, word bigint, count bigint"), "counts")
    words, segments = counted.filter("bits is null").select("word", "count"), counted.filter("bits is not null").select("block", "bits")
    seen, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total = seen + distinct + 1

    head = most_frequent(words, head_words).toPandas().sort_values("word", key=lambda w: w.astype("uint64"))
    heads, counts = head["word"].to_numpy(np.int64).view(np.uint64), head["count"].to_numpy(np.int64)
    if END not in heads:
        ends, at = words.filter(F.col("word") == int(END.view(np.int64))).first(), np.searchsorted(heads, END)
        heads, counts = np.insert(heads, at, END), np.insert(counts, at, ends["count"] if ends else 0)

    rows = docs.select(F.struct("row", F.monotonically_increasing_id().alias("id")).alias("row"), "text", F.lit(None).cast("binary").alias("levels"))
    parts = filter_parts(segments, blocks, max_filter_mb * 1e6)
    part = next(parts)
    while (following := next(parts, None)) is not None:
        rows = stored(rows.mapInArrow(add_levels(spark.sparkContext.broadcast(part)), rows.schema), "levels")
        part = following
    model = spark.sparkContext.broadcast((part, heads, counts, float(total)))

    kind = f"struct<row:{docs.schema['row'].dataType.simpleString()},id:bigint>"
    scored = rows.mapInArrow(score_texts(model, weight), f"row {kind}, n_tokens bigint, n_known bigint, base double, score double, rare array<struct<word:bigint,share:double,bonus:double,after:double,after_seen:double,at:int,pair:double>>")
    rest = scored.select("*", F.posexplode_outer("rare").alias("n", "r"))
    numbers = ["n_tokens", "n_known", "base", "score"]
    # Only a text's first row carries its sums, and texts without other words get keys of their own, to be spread over all tasks.
    rest = rest.select("row", *[F.when(F.coalesce("n", F.lit(0)) == 0, F.col(c)).alias(c) for c in numbers], "r.*").withColumn("key", F.coalesce("word", F.xxhash64("row.id")))
    tail = rest.join(words.select(F.col("word").alias("key"), "count"), "key", "left").withColumn("count", F.coalesce("count", F.lit(0)))

    plain = lambda count: (count + 1) / F.lit(float(total))
    following = lambda p, seen, ahead: F.log10(F.when(ahead > 0, (1 - weight) * p + weight * F.least(F.lit(1.0), seen / ahead)).otherwise(p))
    here = lambda x: F.coalesce(F.sum(F.when(F.col("word").isNotNull(), x)), F.lit(0))
    own = F.coalesce(F.log10(F.col("share") * plain(F.col("count")) + F.col("bonus")), F.lit(0.0))
    after = F.coalesce(following(F.col("after"), F.col("after_seen"), F.col("count")), F.lit(0.0))
    out = tail.groupBy("row").agg(
        *[F.max(c).alias(c) for c in numbers], here((F.col("count") > 0).cast("int")).alias("known"), here(F.log10(plain(F.col("count")))).alias("b"), here(own + after).alias("s"),
        F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "count", "pair")))).alias("met"),
    )
    pairs = F.transform("met", lambda m, k: F.when(m["pair"] > 0, following(plain(m["count"]), m["pair"], F.get("met", k - 1)["count"])).otherwise(0.0))
    out = out.withColumn("s", F.col("s") + F.aggregate(pairs, F.lit(0.0), lambda a, x: a + x))
    return out.select("row.row", "n_tokens", (F.col("n_known") + F.col("known")).alias("n_known"), F.lit(seen).cast("bigint").alias("train_tokens"), (F.col("base") + F.col("b")).alias("base_score"), (F.col("score") + F.col("s")).alias("score"))


def held_out(parts: int) -> F.Column:
    """Whether a document is kept from training: one of ``parts`` shares, dealt by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out(7).alias("held_out"))
    scores = score_corpus(docs.select(F.struct("doc_id", "held_out").alias("row"), "text"), docs.filter("not held_out"))
    return scores.select("row.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")
