"""Byte-pair encoding and decoding of whole texts with a given vocabulary: many words are merged at once, round by round."""

from __future__ import annotations

import itertools
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_table

#: How byte-level vocabularies split a text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Letters and numbers that Unicode gained after version 16. Byte-level vocabularies' own library counts them as neither.
NEWER = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    r"\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    r"\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    r"\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    r"\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
HAS_NEWER = re.compile(f"[{NEWER}]")
#: A space where a word need not begin, because it stands inside white space or ends the text.
LOOSE_SPACE = re.compile(r"\s (?:\s|\Z)")
AFTER_WORD = re.compile(r"(?<=\S)(?= )")
NONE = np.iinfo(np.int64).max
#: Bytes, characters or tokens worked on at a time. Their arrays and words need some hundred times as much memory.
STRETCH = 500_000


class Vocabulary(NamedTuple):
    """Tokens as bytes, one after another, and the merges sorted by the pair that they join."""

    bytes: np.ndarray
    starts: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    joined: np.ndarray
    of_byte: np.ndarray
    special: dict[str, int]
    reach: int


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the file: printable ones for themselves, the others from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = itertools.count(0x100)
    return [chr(b if b in own else next(others)) for b in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level vocabulary from a ``tokenizers`` JSON file; other kinds are refused."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, split = stored["model"], stored["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"] and stored["normalizer"] is None
    if model["type"] != "BPE" or not plain or model.get("ignore_merges") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in stored["added_tokens"]):
        raise ValueError(f"{path} does not hold a plain byte-level vocabulary")
    letters = byte_letters()
    byte_of = {letter: b for b, letter in enumerate(letters)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ids = model["vocab"]
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(map(byte_of.__getitem__, token))
    for token, i in special.items():
        tokens[i] = token.encode()

    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right, joined = (np.array([ids[t] for t in side], np.int64) for side in ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
    rank = np.arange(len(merges))
    made = np.full(len(tokens), -1)
    made[joined[::-1]] = rank[::-1]
    if len(np.unique(joined)) < len(joined) or (np.maximum(made[left], made[right]) >= rank).any():
        raise ValueError(f"{path} merges tokens before it makes them, or makes one twice")
    pairs = left << 32 | right
    order = np.argsort(pairs)
    lengths = [len(t) for t in tokens]
    of_byte = np.array([ids[letter] for letter in letters])
    return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *lengths]), pairs[order], rank[order], joined[order], of_byte, special, max(lengths))


def merge_words(words: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after another, and where each word's begin (one entry more than words).

    All words' symbols lie in one array. Each round looks up the neighbouring pairs that are new and joins
    those of the lowest rank nearby; words without a pair to join leave. Nearby means
    closer than the longest token reaches: what lies farther off can't touch a pair before its turn. So a very long word takes
    few rounds, and a short one joins its pairs strictly by rank.
    """
    sizes = np.array([len(w) for w in words], np.int64)
    symbols = v.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), sizes)
    done_words, done_symbols = [], []
    rank, joined, changed = np.full(len(word), NONE), np.zeros(len(word), np.int64), np.ones(len(word), bool)
    while len(word):
        new = np.flatnonzero((changed[:-1] | changed[1:]) & (word[:-1] == word[1:]))
        pairs = symbols[new] << 32 | symbols[new + 1]
        at = np.minimum(np.searchsorted(v.pairs, pairs), len(v.pairs) - 1)
        rank[changed] = NONE
        rank[new] = np.where(v.pairs[at] == pairs, v.ranks[at], NONE)
        joined[new] = v.joined[at]

        # Lowest rank in each stretch of a word as long as a token can reach, and then in the stretches beside it too.
        first = np.flatnonzero(np.diff(word, prepend=-1))
        place = np.arange(len(word)) - np.repeat(first, np.diff(first, append=len(word)))
        begins = np.flatnonzero(place % v.reach == 0)
        low, owner = np.minimum.reduceat(rank, begins), word[begins]
        near = low.copy()
        same = owner[1:] == owner[:-1]
        near[1:][same] = np.minimum(near[1:], low[:-1])[same]
        near[:-1][same] = np.minimum(near[:-1], low[1:])[same]
        lowest = (rank < NONE) & (rank == np.repeat(near, np.diff(begins, append=len(word))))

        # Equal pairs that overlap, as in "aaa", join from the left, and only together.
        runs = np.flatnonzero(np.diff(rank, prepend=-1) != 0)
        lengths = np.diff(runs, append=len(rank))
        lowest &= np.repeat(np.logical_and.reduceat(lowest, runs), lengths)
        lowest &= (np.arange(len(rank)) - np.repeat(runs, lengths)) % 2 == 0

        keep = np.ones(len(word), bool)
        keep[1:] = ~lowest[:-1]
        symbols = np.where(lowest, joined, symbols)[keep]
        open_words = np.minimum.reduceat(rank, first) < NONE
        stays = np.repeat(open_words, np.diff(first, append=len(word)))[keep]
        word = word[keep]
        done_words.append(word[~stays])
        done_symbols.append(symbols[~stays])
        word, symbols = word[stays], symbols[stays]
        rank, joined, changed = (x[keep][stays] for x in (rank, joined, lowest))
    word = np.concatenate([*done_words, np.zeros(0, np.int64)])
    order = np.argsort(word, kind="stable")
    symbols = np.concatenate([*done_symbols, np.zeros(0, np.int64)])[order]
    return symbols, np.searchsorted(word[order], np.arange(len(words) + 1))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def runs(ends: np.ndarray, most: int = STRETCH) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold up to ``most`` in all, given where each row ends; a larger row has its own run."""
    i = 0
    while i < len(ends) - 1:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + most, "right")) - 1)
        yield i, j
        i = j


class Encoder:
    """Encodes texts piece by piece and remembers about ``most`` different pieces.

    A piece is what stands between two places where a word surely begins. A piece kept as text follows a space; one
    in a tuple stands as it is; a number is the id of a special token.
    """

    def __init__(self, vocabulary: Vocabulary, most: int = 500_000) -> None:
        self.v, self.most = vocabulary, most
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None
        self.word = regex.compile(WORD)
        self.old_word = regex.compile(WORD.replace(r"[^\s\p{L}\p{N}]", f"[{NEWER}[^\\s\\p{{L}}\\p{{N}}]]").replace(r" ?\p{L}", f" ?[\\p{{L}}--[{NEWER}]]").replace(r" ?\p{N}", f" ?[\\p{{N}}--[{NEWER}]]"), regex.V1)
        self.forget()

    def forget(self) -> None:
        self.numbers: dict = defaultdict(itertools.count().__next__)
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def pieces(self, text: str) -> list:
        """The pieces of a text, in order."""
        if self.special and any(s in text for s in self.v.special):
            parts = self.special.split(text)
            return [x for i, part in enumerate(parts) for x in ([self.v.special[part]] if i % 2 else self.pieces(part))]
        if LOOSE_SPACE.search(text):
            return [(piece,) for piece in AFTER_WORD.split(text)]
        first, *others = text.split(" ")
        return [(first,), *others] if first else others

    def learn(self, pieces: list) -> None:
        """Encode new pieces and store them behind the known ones."""
        texts = ["" if isinstance(p, int) else p[0] if isinstance(p, tuple) else " " + p for p in pieces]
        word = self.old_word if HAS_NEWER.search(" ".join(texts)) else self.word
        # A special token takes the place of one empty word.
        found = [word.findall(t) or [""] for t in texts]
        words = [w.encode() or b" " for w in itertools.chain.from_iterable(found)]
        ids, starts = merge_words(words, self.v)
        ends = starts[np.cumsum([len(f) for f in found])]
        for piece, end in zip(pieces, ends.tolist(), strict=True):
            if isinstance(piece, int):
                ids[end - 1] = piece
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])

    def stretches(self, text: str) -> Iterator[str]:
        """Parts of a long text that can be encoded apart: a word surely begins where they meet, or a special token ends them."""
        for part in self.special.split(text) if self.special else [text]:
            start = 0
            while len(part) - start > STRETCH and (cut := AFTER_WORD.search(part, start + STRETCH)):
                yield part[start : cut.start()]
                start = cut.start()
            yield part[start:]

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's begin (one entry more than texts)."""
        if max(len(self.numbers), len(self.ids) // 4) > self.most:
            self.forget()
        known, found = len(self.numbers), [self.pieces(t) if t else [] for t in texts]
        numbers = np.fromiter(map(self.numbers.__getitem__, itertools.chain.from_iterable(found)), np.int64)
        if len(self.numbers) > known:
            self.learn(list(itertools.islice(self.numbers, known, None)))
        sizes = np.diff(self.starts)[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, found)])]
        return self.ids[ranges(self.starts[numbers], sizes)], ends

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text; those of a text that stands alone are found stretch by stretch."""
        if len(texts) == 1:
            ids = np.concatenate([self.look_up([part])[0] for part in self.stretches(texts[0])])
            ends = np.array([0, len(ids)])
        else:
            ids, ends = self.look_up(texts)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of whole texts: ``row`` and ``ids`` for each row of ``docs`` (``row``: anything to be kept, ``text``).

    Special tokens that a text contains become their own ids. Null and empty texts have no ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            for i, j in runs(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])):
                part = [(t or b"").decode(errors="replace") for t in texts[i:j].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["row"][i:j], encoder.encode(part)], ["row", "ids"])

    return docs.select("row", "text").mapInArrow(run, T.StructType().add("row", docs.schema["row"].dataType).add("ids", T.ArrayType(T.IntegerType())))


def token_bytes(ids: np.ndarray, v: Vocabulary, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bytes of all tokens, one after another, and the place among them of each of ``ends``, which count tokens."""
    lengths = np.diff(v.starts)[ids]
    parts = [slice(k, k + STRETCH) for k in range(0, len(ids), STRETCH)]
    data = b"".join(v.bytes[ranges(v.starts[ids[part]], lengths[part])].tobytes() for part in parts)
    return data, np.concatenate([[0], np.cumsum(lengths)])[ends]


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``row`` and ``text`` for each row of ``row`` and ``ids``; no ids, or null, give an empty text, and broken characters U+FFFD."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            for i, j in runs(ends):
                data, begins = token_bytes(ids[ends[i] : ends[j]], vocabulary, ends[i : j + 1] - ends[i])
                texts = [data[a:b].decode(errors="replace") for a, b in itertools.pairwise(begins.tolist())]
                yield pa.RecordBatch.from_arrays([batch["row"][i:j], pa.array(texts, pa.string())], ["row", "text"])

    return encoded.select("row", "ids").mapInArrow(run, T.StructType().add("row", encoded.schema["row"].dataType).add("text", "string"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens every document has, with digests of its ids and of the text decoded from them.

    ``vocabulary`` is the path of a byte-level vocabulary; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    v = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode(read_table(spark, folder, "documents").select(F.struct("doc_id").alias("row"), "text"), v)
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
    facts = F.struct("row.doc_id", F.size("ids").cast("bigint").alias("n_tokens"), digest.alias("ids_sha256"))
    return decode(encoded.select(facts.alias("row"), "ids"), v).select("row.*", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
