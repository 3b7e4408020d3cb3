"""Toxicity scores from a small bidirectional gated recurrent network over windows of words.

Each word enters as three numbers: how much more often toxic than clean texts hold the
word, and the mean and the highest of the same measure over its four-character pieces. The
network reads every window in both directions, weighs its words by attention and gives the
window a logit. A text counts as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import SEPARATORS
from tessera.llm.language_model import held_out
from tessera.llm.text import WHITE_SPACE, hash_at, join_texts, mix, slices, text_bytes, word_places
from tessera.sources.tables import read_table

WINDOW, STRIDE, HIDDEN, INPUTS = 24, 12, 8, 3
WORD_BITS, PIECE_BITS = 20, 18
#: Weight, in texts, of the belief that a word says nothing; and the shares of the sample that are held back in turn.
PRIOR, FOLDS = 5.0, 4


class Stream(NamedTuple):
    """Words of several texts in a row: table entries of each word and of its pieces, and where texts start."""

    words: np.ndarray
    pieces: np.ndarray
    piece_at: np.ndarray
    starts: np.ndarray


def read_words(texts: list[bytes]) -> Stream:
    data, begins = join_texts([t.translate(SEPARATORS) for t in texts])
    starts, lengths = word_places(data)
    words = (hash_at(data, starts, lengths) >> np.uint64(64 - WORD_BITS)).astype(np.int32)
    four = np.ndarray(len(data) - 7, "<u4", data, strides=(1,))
    solid = ~WHITE_SPACE[np.frombuffer(data, np.uint8)]
    inside = np.flatnonzero(solid[1 : len(four) + 1] & solid[2 : len(four) + 2])
    pieces = (mix(four[inside].astype(np.uint64)) >> np.uint64(64 - PIECE_BITS)).astype(np.int32)
    return Stream(words, pieces, np.searchsorted(inside, np.append(starts - 1, len(data))), np.searchsorted(starts, begins))


def spread(values: np.ndarray, at: np.ndarray, how: np.ufunc) -> np.ndarray:
    """``how`` over each run of ``values``; 0 for empty runs."""
    out, full = np.zeros(len(at) - 1, np.float32), np.flatnonzero(at[1:] > at[:-1])
    if len(full):
        out[full] = how.reduceat(values, at[full])
    return out


def inputs(s: Stream, word_table: np.ndarray, piece_table: np.ndarray) -> np.ndarray:
    """The three numbers of each word."""
    values = piece_table[s.pieces]
    mean = spread(values, s.piece_at, np.add) / np.maximum(1, np.diff(s.piece_at))
    return np.stack([word_table[s.words], mean, spread(values, s.piece_at, np.maximum)], 1).astype(np.float32)


def windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every overlapping window, and each text's first window; a text without words has one, empty."""
    count = np.maximum(1, -(-(np.diff(starts) - WINDOW + STRIDE) // STRIDE))
    first = np.cumsum(np.append(0, count))
    return np.repeat(starts[:-1], count) + STRIDE * (np.arange(first[-1]) - np.repeat(first[:-1], count)), first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_network(rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Random weights: for each direction from inputs, from the state and a bias; then attention and output."""
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    net = {f"{k}{d}": v for d in "fb" for k, v in (("w", draw(INPUTS, 3 * HIDDEN) / 2), ("u", draw(HIDDEN, 3 * HIDDEN)), ("c", np.zeros(3 * HIDDEN, np.float32)))}
    return net | {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.full(1, -2, np.float32)}


def recur(net: dict[str, np.ndarray], x: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
    """States after each word of the windows ``x`` (word, window, input), read forwards ("f") or backwards ("b")."""
    states = np.zeros((len(x), x.shape[1], HIDDEN), np.float32)
    h, u, k = np.zeros((x.shape[1], HIDDEN), np.float32), net["u" + side], HIDDEN
    for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
        a, g = x[t] @ net["w" + side] + net["c" + side], h @ u
        gates = sigmoid(a[:, : 2 * k] + g[:, : 2 * k])
        z, r = gates[:, :k], gates[:, k:]
        n = np.tanh(a[:, 2 * k :] + r * g[:, 2 * k :])
        if keep is not None:
            keep.append((t, h, z, r, n, g[:, 2 * k :]))
        h = n + z * (h - n)
        states[t] = h
    return states


def logits(net: dict[str, np.ndarray], x: np.ndarray, real: np.ndarray, keep: tuple[list, list] | None = None):
    """Logit of each window, and what the gradient needs. ``real``: which places hold a word."""
    f, b = keep or (None, None)
    states = np.concatenate([recur(net, x, "f", f), recur(net, x, "b", b)], 2)
    weight = np.exp(np.clip(states @ net["attend"], -20, 20)) * real
    weight /= np.maximum(weight.sum(0), 1e-9)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    return pooled @ net["out"] + net["bias"][0], states, weight, pooled


def gradients(net: dict[str, np.ndarray], x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss over the windows."""
    keep = ([], [])
    logit, states, weight, pooled = logits(net, x, real, keep)
    error = ((sigmoid(logit) - labels) / len(labels)).astype(np.float32)
    out = {k: np.zeros_like(v) for k, v in net.items()}
    out["out"], out["bias"] = error @ pooled, error.sum(keepdims=True)
    back = error[:, None] * net["out"]
    score = weight * np.einsum("tnh,nh->tn", states - pooled, back)
    out["attend"] = np.einsum("tn,tnh->h", score, states)
    toward = weight[:, :, None] * back + score[:, :, None] * net["attend"]
    for side, steps, cut in (("f", keep[0], slice(0, HIDDEN)), ("b", keep[1], slice(HIDDEN, None))):
        d = np.zeros_like(back[:, cut])
        for t, h, z, r, n, g in reversed(steps):
            d = d + toward[t][:, cut]
            dn = d * (1 - z) * (1 - n * n)
            da = np.concatenate([d * (h - n) * z * (1 - z), dn * g * r * (1 - r), dn], 1)
            dg = np.concatenate([da[:, : 2 * HIDDEN], dn * r], 1)
            out["w" + side] += x[t].T @ da
            out["c" + side] += da.sum(0)
            out["u" + side] += h.T @ dg
            d = d * z + dg @ net["u" + side].T
    return out


def gather(features: np.ndarray, first: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of the windows that begin at ``first``, up to their text's end."""
    at = first + np.arange(WINDOW)[:, None]
    real = at < ends
    return np.where(real[:, :, None], features[np.minimum(at, len(features) - 1)], 0) if len(features) else np.zeros((*at.shape, INPUTS), np.float32), real


def top_windows(net: dict[str, np.ndarray], features: np.ndarray, starts: np.ndarray, chunk: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Highest logit over each text's windows, and that window's first word."""
    first, at = windows(starts)
    ends = np.repeat(starts[1:], np.diff(at))
    every = np.concatenate([logits(net, *gather(features, first[i : i + chunk], ends[i : i + chunk]))[0] for i in range(0, len(first), chunk)])
    best = np.maximum.reduceat(every, at[:-1])
    where = np.flatnonzero(every == np.repeat(best, np.diff(at)))
    return best, first[where[np.searchsorted(where, at[:-1])]]


def evidence(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Log odds of toxic texts among those that hold an entry, against all texts. ``counts``: clean and toxic ones."""
    rate = texts[1] / max(1, texts.sum())
    rate = min(max(rate, 0.01), 0.99)
    return np.log((counts[1] + PRIOR * rate) / (counts[0] + PRIOR * (1 - rate)) * (1 - rate) / rate).astype(np.float32)


class Model(NamedTuple):
    net: dict[str, np.ndarray]
    word_table: np.ndarray
    piece_table: np.ndarray
    slope: float
    offset: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        s = read_words(texts)
        best, _ = top_windows(self.net, inputs(s, self.word_table, self.piece_table), s.starts)
        return sigmoid(self.slope * best.astype(np.float64) + self.offset)


def read_all(texts: list[bytes]) -> Stream:
    """The words of many texts, read a few megabytes at a time."""
    parts = [read_words(texts[i:j]) for i, j in slices(texts)]
    words, pieces = np.cumsum([0] + [len(p.words) for p in parts]), np.cumsum([0] + [len(p.pieces) for p in parts])
    ends = lambda name, before: np.concatenate([[0], *(getattr(p, name)[1:] + b for p, b in zip(parts, before, strict=False))])
    return Stream(np.concatenate([p.words for p in parts]), np.concatenate([p.pieces for p in parts]), ends("piece_at", pieces), ends("starts", words))


def train(texts: list[bytes], labels: np.ndarray, rounds: int = 6, seed: int = 7) -> Model:
    """Fit the tables, the network and the final scale to labelled texts.

    A text's own inputs come from tables of the other folds, so that rare words do not give
    its label away. In each round the network learns from every text's most toxic window.
    """
    rng = np.random.default_rng(seed)
    s, labels = read_all(texts), labels.astype(np.int64)
    fold = rng.integers(0, FOLDS, len(texts))
    tables, features = [], np.zeros((len(s.words), INPUTS), np.float32)
    group = fold * 2 + labels
    sizes = np.bincount(group, minlength=2 * FOLDS).reshape(FOLDS, 2)
    for entries, at, bits in ((s.words, s.starts, WORD_BITS), (s.pieces, s.piece_at[s.starts], PIECE_BITS)):
        counts = np.zeros((2 * FOLDS, 1 << bits), np.int32)
        for g, i, j in zip(group, at[:-1], at[1:], strict=True):
            counts[g, np.unique(entries[i:j])] += 1
        counts = counts.reshape(FOLDS, 2, -1)
        tables.append((counts.sum(0), counts))
    for k in range(FOLDS):
        others = inputs(s, *(evidence(whole - part[k], sizes.sum(0) - sizes[k]) for whole, part in tables))
        mine = np.repeat(fold == k, np.diff(s.starts))
        features[mine] = others[mine]

    net = new_network(rng)
    mean, spreads = {k: np.zeros_like(v) for k, v in net.items()}, {k: np.zeros_like(v) for k, v in net.items()}
    first, at = windows(s.starts)
    total = np.concatenate([[0], np.cumsum(features[:, 0] + features[:, 2])])
    rough = total[np.minimum(first + WINDOW, len(total) - 1)] - total[np.minimum(first, len(total) - 1)]
    chosen = np.array([first[a + np.argmax(rough[a:b])] for a, b in zip(at[:-1], at[1:], strict=True)])
    step = 0
    for _ in range(rounds):
        for _ in range(4):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), 128):
                pick = order[i : i + 128]
                grads = gradients(net, *gather(features, chosen[pick], s.starts[pick + 1]), labels[pick])
                step += 1
                for k, g in grads.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    spreads[k] = 0.99 * spreads[k] + 0.01 * g * g
                    net[k] = (net[k] - 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spreads[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        best, chosen = top_windows(net, features, s.starts)

    scale = np.array([1.0, 0.0])
    design = np.stack([best.astype(np.float64), np.ones(len(best))], 1)
    for _ in range(25):
        p = sigmoid(design @ scale)
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        scale = scale + np.linalg.solve(curve, design.T @ (labels - p) - 1e-2 * (scale - [1, 0]))
    return Model(net, *(evidence(whole, sizes.sum(0)) for whole, _ in tables), *map(float, scale))


def fit(docs: DataFrame, labels: DataFrame, most: int = 4_000) -> Model:
    """A model from at most ``most`` labelled texts, chosen by the hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic``; an id labelled both ways is toxic, and null ids
    and labels are left out. Without any labelled text every score is one half or less.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").toArrow()
    return train(text_bytes(rows["text"].combine_chunks()) or [b""], np.array(rows["toxic"].to_pylist() or [0]) > 0)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``score``, from 0 to 1, over all windows of the whole text.

    A null or empty text has one window without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            for i, j in slices(texts, 1_000_000):
                yield pa.RecordBatch.from_arrays([batch["row"][i:j], pa.array(shared.value.score(texts[i:j]))], ["row", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """``docs`` without the texts that score ``limit`` or more; the model learns from those of ``docs`` that have labels."""
    return score_toxicity(docs, fit(docs, labels)).filter(F.col("score") < limit).select("row.*")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out(4).alias("held_out"))
    model = fit(docs.filter("not held_out"), read_table(spark, folder, "labels").filter(~held_out(4)))
    scores = score_toxicity(docs, model)
    return scores.select("row.doc_id", "row.held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
