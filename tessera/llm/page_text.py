"""Main text of web pages, found by deducing the template that pages of the same host share.

An element's token is its path of tag names and classes; plain containers are numbered. How often
a token stands on each page of its host is its occurrence vector, and tokens with the same vector
form a class. Classes found on most pages are valid: their paths nest them into the host's template,
and each element holds a slot. Text that the pages repeat in a slot is the template's own and goes;
slots whose text varies stay, unless they stand beside the article. One slot, the same for the
whole host, carries the article. No name can rule out the elements around it, nor text inside an
``article`` element.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.url_filter import address
from tessera.sources.tables import read_table

PIECE = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)", re.S)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup, and that show no text.
RAW = frozenset("script style textarea noscript template iframe svg title".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an element of the same group ends when it is still open.
ENDS = {t: g for g in (frozenset({"p"}), frozenset({"li"}), frozenset({"dt", "dd"}), frozenset({"option"}), frozenset({"tr"}), frozenset({"td", "th"})) for t in g}
BESIDE = frozenset("nav footer aside button select dialog menu head".split()) | RAW
#: Containers that a template often uses without a class, so equal neighbours are told apart by number.
NUMBERED = frozenset("div section table".split())
#: Elements that can be part of the template inside an article; its headings and paragraphs are its own.
BOXES = NUMBERED | frozenset("ul ol dl".split())
#: Words in a class, id or role that mark something beside the article.
BESIDE_LABELS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
MAIN_LABELS = frozenset("article content entry main post story".split())


def elements(page: str) -> Iterator[tuple[str, tuple[str, ...], str]]:
    """("open", path, ""), ("text", path, text) and ("break", path, "") in page order; paths hold tokens like ``div.ad``."""
    stack: list[str] = []
    numbers: list[Counter] = [Counter()]
    at = 0
    while m := PIECE.match(page, at):
        at = m.end()
        closing, name, rest, text = m.groups()
        if text is not None:
            yield "text", tuple(stack), text
        elif name is None:
            continue
        elif name.lower() == "br":
            yield "text", tuple(stack), " "
        elif closing:
            name = name.lower()
            names = [t.partition(".")[0] for t in stack]
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name) :]
            if name not in INLINE:
                yield "break", tuple(stack), ""
        else:
            name = name.lower()
            if name not in INLINE:
                names = [t.partition(".")[0] for t in stack]
                ends = ENDS.get(name) or (ENDS["p"] if name not in VOID else frozenset())
                last = max((i for i, n in enumerate(names) if n in ends), default=-1)
                if last >= 0 and not any(n in ("table", "ul", "ol", "dl") for n in names[last + 1 :]):
                    del stack[last:]
                yield "break", tuple(stack), ""
            if name in VOID:
                continue
            labels = ".".join(sorted({w for found in LABELS.findall(rest) for w in "".join(found).lower().split()}))
            token = f"{name}.{labels}" if labels else name
            if name in NUMBERED:
                numbers[len(stack)][token] += 1
                if numbers[len(stack)][token] > 1:
                    token += f".#{numbers[len(stack)][token]}"
            stack.append(token)
            numbers[len(stack) :] = [Counter()]
            yield "open", tuple(stack), ""
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                stack.pop()


@lru_cache(10_000)
def words_of(token: str) -> set[str]:
    return set(re.split(r"[.\-_:]", token.partition(".")[2]))


@lru_cache(10_000)
def named_beside(token: str) -> bool:
    """Whether a name says that an element stands beside the article; it may also hold both."""
    name, *labels = token.split(".")
    # Articles often list their topics as classes, like "category-social", so only a whole class counts there.
    words = labels if name == "article" else words_of(token)
    return name in ("form", "header") or name not in ("html", "body", "main") and not BESIDE_LABELS.isdisjoint(words)


def beside(token: str) -> bool:
    """Whether an element stands beside the article: a menu, an advert, a form, comments and the like."""
    return token.partition(".")[0] in BESIDE or named_beside(token)


@lru_cache(10_000)
def fitness(path: tuple[str, ...]) -> float:
    """Weight of each character that an element holds when the article's slot is chosen; 0 if it can't be that.

    An element inside one that is named like a menu or an advert needs much more text than others.
    """
    if any(t.partition(".")[0] in BESIDE for t in path):
        return 0.0
    name = path[-1].partition(".")[0]
    fit = 64.0 if name == "article" else 32.0 if name == "main" else 16.0 if words_of(path[-1]) & MAIN_LABELS else 1.0
    if not any(map(named_beside, path)):
        return fit
    return fit / 16 if fit > 1 and not named_beside(path[-1]) else 1e-6


def block_of(path: tuple[str, ...]) -> tuple[str, ...]:
    """The innermost element of a path that is not part of a line."""
    depth = len(path)
    while depth and path[depth - 1].partition(".")[0] in INLINE:
        depth -= 1
    return path[:depth]


def slots_of(page: str) -> Iterator[tuple[tuple[str, ...], int, int, int, int]]:
    """Each element outside menus and the like: its path, how often it occurs, the characters that it holds, and checksums of all its text and of what no inner block holds."""
    seen, held, sums = Counter(), Counter(), Counter()
    for kind, path, text in elements(page):
        if kind == "open":
            seen[path] += 1
        elif kind == "text" and (text := text.strip()):
            held[path] += len(text)
            sums[path] = zlib.crc32(text.encode("utf-8", "replace"), sums[path])
    size, whole, own = Counter(), Counter(), Counter()
    for path, chars in held.items():
        mark = zlib.crc32(">".join(path).encode("utf-8", "replace"), sums[path])
        own[block_of(path)] += mark
        for k in range(len(path), 0, -1):
            size[path[:k]] += chars
            whole[path[:k]] += mark
            if beside(path[k - 1]):
                break
    return ((p, n, size[p], whole[p], own[p]) for p, n in seen.items() if fitness(p))


def main_text(page: str, slot: str | None, boxes: frozenset[str] = frozenset(), lines: frozenset[str] = frozenset()) -> str:
    """Text of the article at ``slot`` and of the other slots, without what stands beside it; one line for each block.

    ``boxes`` are elements whose whole text the host's pages repeat, ``lines`` those that repeat the text outside inner
    blocks. A page without the element at ``slot`` is read by its own best one.
    """
    parts = list(elements(page))
    within = tuple(slot.split(">")) if slot else ()
    if not within or not any(kind == "open" and path == within for kind, path, _ in parts):
        own = {p: (fitness(p) * size, len(p)) for p, n, size, _, _ in slots_of(page) if n == 1 and size}
        within = max(own, key=own.get, default=())

    def stays(path: tuple[str, ...]) -> bool:
        shared = next((k for k, (a, b) in enumerate(zip(path, within, strict=False)) if a != b), min(len(path), len(within)))
        inside = shared == len(within)
        own = inside and any(t.partition(".")[0] == "article" for t in within)
        for token in path[shared:]:
            name = token.partition(".")[0]
            if name in BESIDE or name == "form":
                return False
            if not own and named_beside(token) and not (inside and name == "header" and not words_of(token) & BESIDE_LABELS):
                return False
        if not inside and ">".join(block_of(path)) in lines:
            return False
        return not boxes or not any(">".join(path[: k + 1]) in boxes for k in range(shared, len(path)) if not inside or path[k].partition(".")[0] in BOXES)

    blocks, now, known = [], [], {}
    for kind, path, text in parts:
        if kind == "text":
            if path not in known:
                known[path] = stays(path)
            if known[path]:
                now.append(text)
        elif kind == "break" and now:
            blocks.append("".join(now))
            now = []
    found = (" ".join(html.unescape(b).split()) for b in [*blocks, "".join(now)])
    return "\n".join(line for line in found if line)


TOKENS = pa.schema([("host", pa.string()), ("page", pa.int64()), ("token", pa.string()), ("depth", pa.int32()), ("fitness", pa.float64()), ("times", pa.int64()), ("chars", pa.int64()), ("whole", pa.int64()), ("own", pa.int64())])


def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(h, zlib.crc32((page or "").encode("utf-8", "replace")), ">".join(p), len(p), fitness(p), *rest) for h, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True) for p, *rest in slots_of(page or "")]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), TOKENS.types, strict=True)], schema=TOKENS)


def deduce_slots(pages: DataFrame) -> DataFrame:
    """The template of each ``host``: ``slot``, the path of the element that holds the articles, and what its pages repeat, as ``boxes`` and ``lines`` of :func:`main_text`.

    Only classes on half of a host's pages are valid, so a template is no longer than two pages. Text is
    repeated if three pages or more have it, and only where the articles differ. Pages that are equal
    byte for byte count as often as they occur.
    """
    tokens = pages.mapInArrow(tokens_of, "host string, page bigint, token string, depth int, fitness double, times bigint, chars bigint, whole bigint, own bigint")
    same = lambda c: F.min(c) == F.max(c)
    # Two sums of 32-bit hashes stand for the occurrence vector; they are equal for equal vectors and can't overflow.
    mark = F.xxhash64("page", "times")
    vector = F.struct(F.sum(F.shiftrightunsigned(mark, 32)).alias("high"), F.sum(mark.bitwiseAND(F.lit(2**32 - 1))).alias("low"))
    found = stored(tokens.groupBy("host", "token", "depth", "fitness").agg(vector.alias("vector"), F.count("*").alias("pages"), F.sum("times").alias("times"), F.sum("chars").alias("chars"), same("whole").alias("same_whole"), (same("own") & (F.max("own") != 0)).alias("same_own")), "tokens")
    most = found.groupBy("host").agg(F.max("pages").alias("most"))
    valid = found.join(most, "host").filter("2 * pages >= most")
    # Tokens of a class stand on the same pages equally often, so "once on each page" holds for all or none.
    once, often = F.col("times") == F.col("pages"), F.col("pages") >= 3
    some = F.col("chars") > 0
    classes = valid.groupBy("host", "vector", "pages", "times").agg(
        F.max(F.when(some, F.struct((F.col("fitness") * F.col("chars")).alias("weight"), "depth", "token", "same_whole"))).alias("best"),
        F.collect_list(F.when(some & F.col("same_whole"), F.col("token"))).alias("boxes"),
        F.collect_list(F.when(some & F.col("same_own"), F.col("token"))).alias("lines"),
    )
    template = classes.groupBy("host").agg(
        F.max(F.when(once, F.col("best"))).alias("best"),
        F.flatten(F.collect_list(F.when(once & often, F.col("boxes")))).alias("boxes"),
        F.flatten(F.collect_list(F.when(often, F.col("lines")))).alias("lines"),
    )
    differ = lambda c: F.when(~F.col("best.same_whole"), F.col(c)).alias(c)
    return template.select("host", F.col("best.token").alias("slot"), differ("boxes"), differ("lines"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``row`` (all columns of ``pages``) and ``text``, the main text of ``html``, for every row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left
    out, and so are boxes and lines that the pages of a host repeat. The article's own headings and
    paragraphs stay, whether or not other pages repeat them, and so do elements of an ``article`` that are only
    named like an advert or a menu. Character
    references are decoded and white space within a block becomes one space. A null or empty
    page has an empty text; pages without a host form one group; repeated rows are treated alike.
    """
    host, _ = address("row.url")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")).select("row", host.alias("host"))
    slots = stored(deduce_slots(rows.select("host", F.col("row.html").alias("html"))), "slots")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch["row"].field("html"), batch["slot"], batch["boxes"], batch["lines"])
            texts = [main_text(page or "", slot, frozenset(boxes or ()), frozenset(lines or ())) for page, slot, boxes, lines in zip(*(c.to_pylist() for c in columns), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    found = rows.join(slots, "host", "left").select("row", "slot", "boxes", "lines")
    return found.mapInArrow(read, f"row {rows.schema['row'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages")).select("row.page_id", "row.url", "text", F.length("text").cast("bigint").alias("n_chars"))
