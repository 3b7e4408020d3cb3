"""Texts rearranged for training a model to fill in the middle: every byte of a batch is moved by a computed shift."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.text import slices, text_bytes
from tessera.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The marks of each form, in the order in which they stand.
MARKS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


def moved(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Place of each of ``size`` bytes after those from each start on have moved by its shift.

    ``starts`` ascend. The change of the shift is noted at each start; their running sum is every byte's own shift.
    """
    changes = np.zeros(size + 1, np.int32)
    np.add.at(changes, starts, np.diff(shifts, prepend=0).astype(np.int32))
    return np.cumsum(changes[:size], dtype=np.int32) + np.arange(size, dtype=np.int32)


def rearrange(texts: list[bytes], draws: np.ndarray, plain_percent: int, spm_percent: int) -> dict[str, np.ndarray | list]:
    """Cut and rearrange a batch of texts; ``draws`` has four random numbers for each text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([[0], ends[:-1]])
    points = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    first = np.searchsorted(points, starts)
    n = np.searchsorted(points, ends) - first
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    marked = np.array([any(m in t for m in MARKS["psm"]) for t in texts])
    plain = (n == 0) | marked | (draws[:, 2] % 100 >= 100 - plain_percent)
    spm = ~plain & (draws[:, 3] % 100 < spm_percent)

    a, b = (np.minimum(points[first + cuts[:, k]], ends) for k in (0, 1))
    sizes = ends - starts + 9 * ~plain
    begins = np.cumsum(sizes) - sizes
    prefix, suffix = a - starts, ends - b
    mark_1 = begins
    mark_2 = begins + 3 + np.where(spm, suffix, prefix)
    mark_3 = begins + 6 + prefix + suffix
    to = [np.where(spm, mark_2, mark_1) + 3, mark_3 + 3, np.where(spm, mark_1, mark_2) + 3]
    froms = np.stack([starts, a, b], axis=1)
    shifts = np.where(plain[:, None], (begins - starts)[:, None], np.stack(to, axis=1) - froms)

    out = np.empty(int(sizes.sum()), np.uint8)
    out[moved(froms.ravel(), shifts.ravel(), len(data))] = data
    for form, which in (("psm", ~plain & ~spm), ("spm", spm)):
        for mark, places in zip(MARKS[form], (mark_1, mark_2, mark_3), strict=True):
            out[places[which][:, None] + np.arange(3)] = np.frombuffer(mark, np.uint8)
    whole = out.tobytes()
    return {
        "n": n,
        "form": np.where(plain, "plain", np.where(spm, "spm", "psm")),
        "cuts": np.ma.array(np.stack([cuts[:, 0], cuts[:, 1] - cuts[:, 0]], axis=1), mask=np.stack([plain, plain], axis=1)),
        "output": [whole[i : i + k] for i, k in zip(begins.tolist(), sizes.tolist(), strict=True)],
    }


def put_back(outputs: list[bytes], forms: list[str]) -> list[bytes]:
    """The texts that :func:`rearrange` was given, from its outputs and their forms alone."""
    data = np.frombuffer(b"".join(outputs), np.uint8)
    froms, begins, at, place = [], [], 0, 0
    sizes = []
    for text, form in zip(outputs, forms, strict=True):
        if form == "plain":
            parts = [(0, len(text))]
        else:
            second, third = text.index(MARKS[form][1]), text.index(MIDDLE)
            one, two, middle = (3, second), (second + 3, third), (third + 3, len(text))
            parts = [one, middle, two] if form == "psm" else [two, middle, one]
        sizes.append(sum(end - start for start, end in parts))
        for start, end in parts:
            begins.append(place)
            froms.append(at + start)
            place += end - start
        at += len(text)
    begins = np.array(begins, np.int64)
    whole = data[moved(begins, np.array(froms, np.int64) - begins, place)].tobytes()
    ends = np.cumsum(sizes).tolist()
    return [whole[end - size : end] for end, size in zip(ends, sizes, strict=True)]


def draws(key: Column, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the seed and the key alone; a null key counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.transform(F.array(digest), lambda d: F.array(*[F.conv(F.substring(d, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]))[0]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Rearrange texts, so that a model that reads them in order learns to write a middle between two given ends.

    ``docs`` holds ``row`` (anything that is to be kept), ``key`` (decides the cuts together with
    ``seed``) and ``text``. Two random code points cut a text into prefix, middle and suffix. Most
    texts take the form ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle. ``spm_percent`` of them
    take ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle. ``plain_percent`` of all texts stay ``plain``, and so
    do empty texts and those that contain one of the three marks.

    Returns ``row``, ``n`` (code points), ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain) and
    ``output``, one row for each row of ``docs``. A null text counts as an empty one; rows of equal key and text get equal outputs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            numbers = batch["draws"].flatten().to_numpy().reshape(-1, 4)
            for i, j in slices(texts):
                r = rearrange(texts[i:j], numbers[i:j], plain_percent, spm_percent)
                cuts = [pa.array(r["cuts"][:, k].data, mask=r["cuts"].mask[:, k]) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([batch["row"][i:j], pa.array(r["n"]), pa.array(r["form"]), *cuts, pa.array(r["output"], pa.binary()).cast(pa.string())], [f.name for f in schema])

    schema = T.StructType().add("row", docs.schema["row"].dataType).add("n", "long").add("form", "string").add("prefix_chars", "long").add("middle_chars", "long").add("output", "string")
    return docs.select("row", "text", draws(F.col("key"), seed).alias("draws")).mapInArrow(run, schema)


def restore(rearranged: DataFrame) -> DataFrame:
    """The text behind each ``output``, read from it and its ``form`` alone; returns ``row`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, forms = text_bytes(batch["output"]), batch["form"].to_pylist()
            for i, j in slices(outputs):
                yield pa.RecordBatch.from_arrays([batch["row"][i:j], pa.array(put_back(outputs[i:j], forms[i:j]), pa.binary()).cast(pa.string())], ["row", "text"])

    return rearranged.select("row", "output", "form").mapInArrow(run, T.StructType().add("row", rearranged.schema["row"].dataType).add("text", "string"))


def sha256(text: str) -> Column:
    """Hex digest of a text in UTF-8."""
    return F.sha2(F.col(text).cast("binary"), 256)


def document_forms(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged, with digests of the result and of the text restored from it."""
    docs = read_table(spark, folder, "documents").select(F.struct("doc_id").alias("row"), F.col("doc_id").alias("key"), "text")
    facts = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
    done = fill_in_middle(docs).select("output", "form", F.struct("row.doc_id", "n", "form", "prefix_chars", "middle_chars", sha256("output").alias("output_sha256")).alias("row"))
    return restore(done).select(*[f"row.{c}" for c in facts], "row.output_sha256", sha256("text").alias("restored_sha256"))
