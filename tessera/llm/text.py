"""Words of many texts at once, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that end a word: space and the ASCII controls from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PAD = b" " * 8
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(texts: list[bytes], most: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``most`` bytes, so that a batch needs little memory; a longer text has its own run."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and size + len(t) > most:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


def join_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """All texts in one string, apart by a space and with room for eight-byte reads behind, and where each begins."""
    return b" " + b" ".join(texts) + b" " + PAD, np.cumsum([1] + [len(t) + 1 for t in texts])


def word_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of bytes other than ASCII white space."""
    edge = np.flatnonzero(np.diff(WHITE_SPACE[np.frombuffer(data, np.uint8)].view(np.int8)))
    return edge[::2] + 1, edge[1::2] - edge[::2]


def hash_at(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of the bytes at each place, read eight at a time; it depends on them alone, not on the process."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix(lengths.astype(np.uint64))
    todo, at, left = np.arange(len(starts)), starts, lengths
    while len(at):
        part = eight[at]
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        hashes[todo] = mix(hashes[todo] ^ part)
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return hashes


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and where each text's words start (one entry more than texts)."""
    data, begins = join_texts(texts)
    data = data.lower()
    starts, lengths = word_places(data)
    return hash_at(data, starts, lengths), np.searchsorted(starts, begins)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = mix(out ^ words[k : len(words) - width + 1 + k])
    return np.unique(out)
