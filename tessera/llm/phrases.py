"""Phrases whose words stand together more often than chance: growing phrases are found again in all texts at once by a trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.text import PAD, hash_at, mix, slices, text_bytes
from tessera.sources.tables import read_table

#: Bytes of a text as they count: A-Z in lower case, a space between words and a line feed between pieces.
PLAIN = bytes(range(256)).lower().translate(bytes.maketrans(b"\t.,;:!?\x0b\x0c\r", b" \n\n\n\n\n\n\n\n\n"))
#: Bytes that name a word within a phrase.
CODE = 3


def found_words(texts: list[bytes], lang: str) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts: the bytes that they lie in, their starts, lengths and hashes, and which of them begin a piece."""
    data = b"\n" + b"\n".join(texts).translate(PLAIN) + b"\n" + PAD
    flat = np.frombuffer(data, np.uint8)[: -len(PAD)]
    gap = (flat == 0x20) | (flat == 0x0A)
    edges = np.flatnonzero(np.diff(gap.view(np.int8)))
    starts, lengths = edges[::2] + 1, edges[1::2] - edges[::2]
    pieces = np.searchsorted(np.flatnonzero(flat == 0x0A), starts)
    salt = hash_at(lang.encode() + PAD, np.array([0]), np.array([len(lang.encode())]))
    return data, starts, lengths, mix(hash_at(data, starts, lengths) ^ salt), np.diff(pieces, prepend=-1) != 0


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of a batch by language, in runs of a few megabytes."""
    for lang in pc.unique(batch["lang"]).to_pylist():
        texts = text_bytes(batch.filter(pc.equal(batch["lang"], lang))["text"])
        for i, j in slices(texts):
            yield lang, texts[i:j]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each run of texts, with their hashes and counts."""
    for batch in batches:
        for lang, texts in by_language(batch):
            data, starts, lengths, hashes, _ = found_words(texts, lang)
            different, first, count = np.unique(hashes, return_index=True, return_counts=True)
            words = [data[a : a + n] for a, n in zip(starts[first].tolist(), lengths[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(different.view(np.int64)), pa.array(words, pa.binary()).cast(pa.string()), pa.array(count)], ["lang", "hash", "word", "n"])


def codes_of(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Each word's place among the sorted hashes of the frequent words, from 1; 0 for other words."""
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, at + 1, 0).astype(np.int32)


def write_codes(frequent):
    """Function over batches (``lang``, ``text``): the texts as codes, with a 0 where no phrase goes on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in by_language(batch):
                _, _, _, hashes, opens = found_words(texts, lang)
                codes = np.insert(codes_of(hashes, frequent.value), np.flatnonzero(opens), 0)
                rare = codes == 0
                codes = codes[~(rare & np.roll(rare, 1))]
                yield pa.RecordBatch.from_arrays([pa.array([codes.tobytes()], pa.binary())], ["codes"])

    return run


class DoubleArray:
    """A trie of byte strings of one length: the child of a state by a byte is at ``base[state] + byte`` if ``parent`` there says so."""

    def __init__(self, keys: np.ndarray) -> None:
        """``keys`` has a row of bytes for each string."""
        rng = np.random.default_rng(0)
        order = np.lexsort(keys.T[::-1])
        keys = keys[order]
        self.base, self.parent, self.claims = np.zeros(512, np.int32), np.full(512, -1, np.int32), np.zeros(512, np.int32)
        state = np.zeros(len(keys), np.int64)
        self.parent[0] = -2
        for level in range(keys.shape[1]):
            new = np.ones(len(keys), bool)
            new[1:] = (state[1:] != state[:-1]) | (keys[1:, level] != keys[:-1, level])
            edge = np.cumsum(new) - 1
            state = self.place(state[new], keys[new, level].astype(np.int64), rng)[edge]
        del self.claims

    def place(self, parents: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Find room for the children of each parent, large families first; the new states."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(first, append=len(parents))
        states = np.zeros(len(parents), np.int64)
        for least in (128, 64, 32, 16, 8, 4, 2, 1):
            left, misses = np.flatnonzero((sizes >= least) & (states[first] == 0)), 0
            while len(left):
                # Every family left tries a random place; it stays if all its children's places are free and no other family wants them.
                child = np.repeat(first[left] - np.cumsum(sizes[left]) + sizes[left], sizes[left]) + np.arange(sizes[left].sum())
                family = np.repeat(np.arange(len(left)), sizes[left])
                base = rng.integers(1, len(self.base) - 255, len(left))
                slots = base[family] + labels[child]
                self.claims[slots] = family
                fits = np.bincount(family, (self.parent[slots] != -1) | (self.claims[slots] != family), len(left)) == 0
                won = fits[family]
                self.parent[slots[won]] = parents[child[won]]
                states[child[won]] = slots[won]
                self.base[parents[first[left[fits]]]] = base[fits]
                misses = misses + 1 if fits.mean() < 0.2 else 0
                if misses == 8:
                    more, misses = len(self.base) // 2, 0
                    self.base, self.parent, self.claims = (np.append(a, np.full(more, x, np.int32)) for a, x in ((self.base, 0), (self.parent, -1), (self.claims, 0)))
                left = left[~fits]
        return states

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The next states; -1 where the trie has none."""
        slots = self.base[states] + labels
        return np.where(self.parent[slots] == states, slots, -1)


def accepted(codes: np.ndarray, trie: DoubleArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase of the trie begins, and its state. All places walk down the trie together, level by level."""
    at, states = np.flatnonzero(codes[: len(codes) - words + 1]), None
    states = np.zeros(len(at), np.int64)
    for word in range(words):
        for shift in (16, 8, 0):
            states = trie.step(states, codes[at + word] >> shift & 255)
            at, states = at[states >= 0], states[states >= 0]
    return at, states


def grow(trie, words: int):
    """Function over batches of codes: phrases one word longer than the trie's whose first and last words both are phrases of the trie, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["codes"].to_pylist():
                codes = np.frombuffer(data, np.int32)
                at, states = accepted(codes, trie.value, words)
                goes_on = np.flatnonzero(np.diff(at) == 1)
                # The two states name the longer phrase; each different one gets a number, and the numbers are counted.
                pairs = states[goes_on].astype(np.int64) << 32 | states[goes_on + 1]
                _, first, number = np.unique(pairs, return_index=True, return_inverse=True)
                places = at[goes_on[first]]
                phrase = codes[places[:, None] + np.arange(words + 1)].astype(">u4").view(np.uint8).reshape(len(places), words + 1, 4)[:, :, 1:]
                yield pa.RecordBatch.from_arrays([fixed(phrase), pa.array(np.bincount(number, minlength=len(places)).astype(np.int64))], ["phrase", "n"])

    return run


def fixed(rows: np.ndarray) -> pa.Array:
    """Rows of bytes as a binary column."""
    width = rows[0].size if len(rows) else 0
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * width), pa.py_buffer(np.ascontiguousarray(rows))])


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Words with their counts (``lang``, ``word``, ``code``, ``n``), and all phrases (``phrase``: its words' codes, ``n``) of one to ``max_words`` words seen often enough.

    A word that is not frequent has no code, but counts towards its language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(texts.mapInArrow(count_words, "lang string, hash long, word string, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")), "words")
    hashes = np.sort(collected(words.filter(F.col("n") >= min_count).select("hash"), most).to_numpy().view(np.uint64))
    frequent = spark.sparkContext.broadcast(hashes if len(hashes) else np.zeros(1, np.uint64))

    def add_code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = codes_of(batch["hash"].to_numpy().view(np.uint64), frequent.value)
            names = fixed(codes.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:])
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["word"], names, batch["n"]], ["lang", "word", "code", "n"])

    words = words.mapInArrow(add_code, "lang string, word string, code binary, n long")
    words = words.withColumn("code", F.when(F.col("n") >= min_count, F.col("code")))
    codes = stored(texts.mapInArrow(write_codes(frequent), "codes binary"), "codes")
    phrases = [words.filter("code is not null").select(F.col("code").alias("phrase"), "n")]
    keys = np.arange(1, len(hashes) + 1).astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:]
    for length in range(1, max_words):
        if not len(keys):
            break
        trie = spark.sparkContext.broadcast(DoubleArray(keys))
        longer = codes.mapInArrow(grow(trie, length), "phrase binary, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
        phrases.append(stored(longer.filter(F.col("n") >= min_count), f"phrases-{length + 1}"))
        found = collected(phrases[-1].select("phrase"), most)
        keys = np.frombuffer(b"".join(found.to_pylist()), np.uint8).reshape(len(found), CODE * (length + 1))
    out = phrases[0]
    for p in phrases[1:]:
        out = out.unionByName(p)
    return words, out


def collected(column: DataFrame, most: int) -> pa.ChunkedArray:
    """The only column of ``column``, which may have ``most`` rows."""
    rows = column.count()
    if rows > most:
        raise ValueError(f"{rows} frequent phrases of one length exceed the {most} that workers hold; raise min_count or max_phrases")
    return column.toArrow().column(0)


def score_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, cover_percent: int = 100, best: int = 2_000, max_phrases: int = 10_000_000) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    ``docs`` holds ``lang`` (null: ``und``) and ``text`` (null: empty). A-Z are lower-cased, texts are split at
    ``. , ; : ! ?`` and line ends into pieces, and those at spaces and tabs into words. A phrase has 2 to ``max_words`` words of a piece
    and ``min_count`` occurrences ``a``, overlapping ones included.

    With ``n`` words in the language and ``l`` and ``r`` occurrences of a phrase's two parts, a cut scores
    ``floor(1000 a n / (l r))``; the phrase takes its lowest score, on a tie that of the earliest cut. Phrases that lie in a longer one with at
    least ``cover_percent`` of their occurrences are left out. Returns the ``best`` of each language: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n``, ``score``; ties go to the larger ``a``, then to the phrase that comes first in byte order.

    Only phrases whose first and last words are frequent phrases themselves are counted, one length after another. Frequent phrases of one length are at
    most all words by ``min_count``; workers hold them as a trie, and ``max_phrases`` bounds it: beyond it the job stops with an error.
    """
    words, found = frequent_phrases(docs, min_count, max_words, max_phrases)
    found = stored(found.withColumn("words", (F.length("phrase") / CODE).cast("int")), "phrases")
    long = found.filter("words > 1")

    cuts = long.select("phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("phrase", "a", "k", F.expr(f"substring(phrase, 1, k * {CODE})").alias("first"), F.expr(f"substring(phrase, k * {CODE} + 1)").alias("rest"))
    counts = lambda name, n: found.select(F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(counts("first", "l"), "first").join(counts("rest", "r"), "rest")

    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    names = words.filter("code is not null").select("code", "lang", "word")
    score = F.expr("cast(1000 * cast(a as decimal(14,0)) * cast(total as decimal(16,0)) as decimal(38,0)) div cast(cast(l as decimal(18,0)) * cast(r as decimal(18,0)) as decimal(38,0))")

    inside = F.explode(F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(0, words - m), i -> struct(i, m))))"))
    covered = long.filter("words > 2").select("phrase", "n", inside.alias("s")).select(F.expr(f"substring(phrase, s.i * {CODE} + 1, s.m * {CODE})").alias("phrase"), F.col("n").alias("longer"))
    covered = covered.groupBy("phrase").agg(F.max("longer").alias("longer"))
    kept = long.join(covered, "phrase", "left").filter(F.coalesce(100 * F.col("longer") < cover_percent * F.col("n"), F.lit(True))).select("phrase", "words")

    spelled = kept.select("phrase", F.posexplode(F.expr(f"transform(sequence(0, words - 1), i -> substring(phrase, i * {CODE} + 1, {CODE}))")).alias("at", "code")).join(names, "code")
    spelled = spelled.groupBy("phrase", "lang").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("spelled"))
    scored = cuts.join(spelled, "phrase").join(F.broadcast(totals), "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "spelled").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
    order = [F.desc("cut.score"), F.desc("cut.a"), "spelled"]
    # Each language's best are first sought in many parts, so that no task sorts a whole language.
    parts = lowest.withColumn("part", F.pmod(F.xxhash64("spelled"), F.lit(64))).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = parts.filter(F.col("rank") <= best).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), F.col("spelled").alias("phrase"), "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language of the documents."""
    return score_phrases(read_table(spark, folder, "documents").select("lang", "text"))
