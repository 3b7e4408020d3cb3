"""Benchmark decontamination with a generalised suffix automaton over the words of test items."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.storage import stored
from tessera.llm.text import text_bytes
from tessera.sources.tables import read_table

#: Letters, digits and all non-ASCII characters belong to words; A-Z are lower-cased; anything else separates.
SEPARATORS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")
SPAN = T.StructType().add("start", "long").add("end", "long")
FOUND = T.StructType().add("n_words", "long").add("spans", T.ArrayType(SPAN)).add("items", T.ArrayType(T.StringType())).add("clean", "string")


class Automaton(NamedTuple):
    """The automaton of one block of items, with what each state says about windows and short items."""

    words: dict[bytes, int]
    steps: list[dict[int, int]]
    link: list[int]
    length: list[int]
    window_of: list[int]
    owners: dict[int, list[str]]
    short: dict[int, list[str]]
    short_of: list[int]
    window: int


def build_automaton(items: Iterable[tuple[str | None, list[bytes]]], window: int) -> Automaton:
    """Insert each item's words; note which items own each window and where items shorter than a window end."""
    items = list(items)
    words: dict[bytes, int] = {}
    steps: list[dict[int, int]] = [{}]
    link, length = [-1], [0]

    def state(moves: dict[int, int], suffix: int, size: int) -> int:
        steps.append(moves)
        link.append(suffix)
        length.append(size)
        return len(steps) - 1

    def split(p: int, w: int, q: int) -> int:
        """The state of the longest string that reaches ``q`` from ``p``; ``q`` itself if that is its longest."""
        if length[q] == length[p] + 1:
            return q
        copy = state(dict(steps[q]), link[q], length[p] + 1)
        link[q] = copy
        while p >= 0 and steps[p].get(w) == q:
            steps[p][w] = copy
            p = link[p]
        return copy

    for _, text in items:
        last = 0
        for word in text:
            w = words.setdefault(word, len(words))
            if w in steps[last]:
                last = split(last, w, steps[last][w])
                continue
            new, p = state({}, 0, length[last] + 1), last
            while p >= 0 and w not in steps[p]:
                steps[p][w] = new
                p = link[p]
            if p >= 0:
                link[new] = split(p, w, steps[p][w])
            last = new

    window_of, short_of = [-1] * len(steps), [-1] * len(steps)
    by_length = sorted(range(1, len(steps)), key=length.__getitem__)
    for v in by_length:
        if length[v] >= window:
            window_of[v] = v if length[link[v]] < window else window_of[link[v]]
    owners: dict[int, dict[str | None, None]] = {}
    short: dict[int, dict[str | None, None]] = {}
    for name, text in items:
        v = 0
        for i, word in enumerate(text, 1):
            v = steps[v][words[word]]
            if i >= window:
                owners.setdefault(window_of[v], {})[name] = None
        if 0 < len(text) < window:
            short.setdefault(v, {})[name] = None
    for v in by_length:
        short_of[v] = v if v in short else short_of[link[v]] if link[v] > 0 else -1
    named = lambda x: {k: [n for n in v if n is not None] for k, v in x.items()}
    return Automaton(words, steps, link, length, window_of, named(owners), named(short), short_of, window)


def match(text: list[bytes], a: Automaton) -> tuple[list[list[int]], set[str]]:
    """Merged word spans of ``text`` that lie in item windows or whole short items, and the items they come from."""
    _, steps, link, length, window_of, owners, short, short_of, window = a
    spans: list[list[int]] = []
    names: set[str] = set()
    v = size = 0

    def hit(start: int, end: int) -> None:
        while spans and spans[-1][0] >= start:
            spans.pop()
        if spans and spans[-1][1] >= start:
            spans[-1][1] = end
        else:
            spans.append([start, end])

    for i, w in enumerate(map(a.words.get, text), 1):
        if w is None:
            v = size = 0
            continue
        while v and w not in steps[v]:
            v = link[v]
            size = length[v]
        v = steps[v].get(w, 0)
        size = size + 1 if v else 0
        s = short_of[v] if size >= length[v] else short_of[link[v]]
        while s > 0:
            hit(i - length[s], i)
            names.update(short[s])
            s = short_of[link[s]]
        if size >= window:
            hit(i - window, i)
            names.update(owners[window_of[v]])
    return spans, names


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Sorted spans with overlapping ones joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def without(text: bytes, spans: list[list[int]]) -> str:
    """``text`` without the words of ``spans``."""
    at = [m.span() for m in WORD.finditer(text.translate(SEPARATORS))]
    kept, begin = [], 0
    for start, end in spans:
        kept.append(text[begin : at[start][0]])
        begin = at[end - 1][1]
    return b"".join([*kept, text[begin:]]).decode(errors="replace")


def item_blocks(items: DataFrame, window: int, most: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Items as words, in blocks of about ``most`` words; a longer item is cut into pieces that share ``window - 1`` words."""
    block, size = [], 0
    for name, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = bytes(text or b"").translate(SEPARATORS).split()
        for start in range(0, max(1, len(words) - window + 1), most):
            piece = words[start : start + most + window - 1]
            if block and size + len(piece) > most:
                yield block
                block, size = [], 0
            block.append((name, piece))
            size += len(piece)
    yield block


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, block_words: int = 200_000, clean: bool = False) -> DataFrame:
    """Mark the words of ``docs.text`` that occur in test items.

    A hit is any word inside an occurrence of ``window`` consecutive words of an item, or of
    a whole item that is shorter. Returns ``row`` (all columns of ``docs``) and ``found``:
    ``n_words``, ``spans`` (word positions, end exclusive), ``items`` (ids as text) and, if
    ``clean`` is set, ``clean``: the text without the hit words, null where nothing was hit.

    A null or empty text has no words; an item without words matches nothing; an item with a
    null id marks words but is not listed; repeated rows are treated alike. The driver holds
    one automaton at a time, of ``block_words`` words; larger item sets take further passes.
    """
    schema = T.StructType().add("row", docs.schema).add("text", "binary").add("found", FOUND)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("text").cast("binary").alias("text"),
        F.lit(None).cast(FOUND).alias("found"),
    )
    blocks = item_blocks(items, window, block_words)
    block = next(blocks)
    while block is not None:
        automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(block, window))
        rows = rows.mapInArrow(marker(automaton, clean), schema)
        block = next(blocks, None)
        if block is not None:
            rows = stored(rows, "marked")
    return rows.select("row", "found")


def marker(automaton, clean: bool):
    """The function that marks Arrow batches with one automaton, adding to what earlier ones found."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, before in zip(text_bytes(batch["text"]), batch["found"].to_pylist(), strict=True):
                words = text.translate(SEPARATORS).split()
                spans, names = match(words, automaton.value)
                if before:
                    spans = merged(spans + [[s["start"], s["end"]] for s in before["spans"]])
                    names.update(before["items"])
                out.append({"n_words": len(words), "spans": [{"start": s, "end": e} for s, e in spans], "items": sorted(names), "clean": without(text, spans) if clean and spans else None})
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], pa.array(out, batch["found"].type)], ["row", "text", "found"])

    return mark


def hit_words(found: str = "found") -> F.Column:
    """Number of words in the spans of a ``found`` column."""
    return F.aggregate(F.col(f"{found}.spans"), F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the words that occur in test items.

    Documents with more than ``max_coverage`` of their words in items are dropped whole.
    Others lose the marked spans only, and ``n_chars``, if present, is counted again.
    Documents without hits, null and empty texts included, are returned unchanged.
    """
    found = find_items(docs, items, window, clean=True).filter(hit_words() <= max_coverage * F.col("found.n_words"))
    text = F.coalesce("found.clean", "row.text")
    new = {"text": text, "n_chars": F.when(F.col("found.clean").isNull(), F.col("row.n_chars")).otherwise(F.length(text))} if "n_chars" in docs.columns else {"text": text}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which of its items (as a digest)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id",
        "found.n_words",
        hit_words().alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )
