"""Token ids, phrases and rearranged texts against brute force and exact round trips, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, fill_in_middle, phrases

ODD = [None, "", " ", "a", "\n\n \n x", "two  spaces   three ", "x\ty", "é漢字🙂 1234's!", "has <S> inside", "aaaa" * 900, "the end<|endoftext|> again", "\x00\x1c\x85\xa0", "꟎\U0001df1f՘"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, null ids and columns whose names clash with those of the operators."""
    rng = random.Random(5)
    parts = ["the", " ", "ing", "  ", "\n", "é", "漢", "12", "!", "'ll", "th", " of", "🙂", "\t", "Zz"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.choice([2, 30, 300]))) for _ in range(200)]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    rows += [rows[7], rows[7], (None, "no id at all", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, ids string").repartition(3).cache()


def kept(docs):
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"), "text")


def test_rearranged_texts_follow_their_draws_and_return(docs):
    done = fill_in_middle.fill_in_middle(kept(docs))
    back = {(r.row.doc_id, r.text) for r in fill_in_middle.restore(done).collect()}
    rows = done.collect()
    assert len(rows) == docs.count()
    assert back == {(r.row.doc_id, r.row.text or "") for r in rows}
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = r.row.text or ""
        digest = hashlib.sha256(f"1:{'' if r.row.doc_id is None else r.row.doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        assert r.n == len(text)
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == want


def test_token_ids_equal_the_librarys_and_decode_to_the_text(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary, library = byte_pairs.read_vocabulary(path), Tokenizer.from_file(path)
    encoded = byte_pairs.encode(kept(docs), vocabulary)
    rows = encoded.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.ids == library.encode(r.row.text or "", add_special_tokens=False).ids
    assert all(r.text == (r.row.text or "") for r in byte_pairs.decode(encoded, vocabulary).collect())


def test_long_texts_are_encoded_in_stretches(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary, library = byte_pairs.read_vocabulary(path), Tokenizer.from_file(path)
    rng = random.Random(4)
    parts = ["the", " ", " ", "ing", "  ", "\n", "é", "漢", "12", "'ll", " of", "\t", "<|endoftext|>"]
    texts = [t or "" for t in ODD] + ["".join(rng.choices(parts, k=200)) for _ in range(50)]
    monkeypatch.setattr(byte_pairs, "STRETCH", 7)
    for text in texts:
        ids = byte_pairs.Encoder(vocabulary, 20).encode([text])[0].as_py()
        assert ids == library.encode(text, add_special_tokens=False).ids
        data, ends = byte_pairs.token_bytes(np.array(ids, np.int32), vocabulary, np.array([0, len(ids)]))
        assert data.decode() == text
        assert ends.tolist() == [0, len(data)]


def test_memory_stays_small_for_a_long_text():
    encoder = byte_pairs.Encoder(byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(3000)]
    text = " ".join(rng.choices(words, k=600_000))
    tracemalloc.start()
    try:
        encoder.encode([text])
        assert tracemalloc.get_traced_memory()[1] < 10 * len(text)
    finally:
        tracemalloc.stop()


def test_half_a_character_decodes_to_a_replacement(spark):
    vocabulary = byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lone = int(vocabulary.of_byte[0xE6])
    rows = spark.createDataFrame([(1, [lone]), (2, []), (3, None)], "row int, ids array<int>")
    assert {r.row: r.text for r in byte_pairs.decode(rows, vocabulary).collect()} == {1: "�", 2: "", 3: ""}


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_random_long_words_join_strictly_by_rank():
    vocabulary = byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rank = {int(p): (int(r), int(j)) for p, r, j in zip(vocabulary.pairs, vocabulary.ranks, vocabulary.joined, strict=True)}
    rng = random.Random(9)
    words = ["".join(rng.choices(letters, k=k)).encode() for letters in ("ab", "aeinot", "=-") for k in (1, 2, 7, 700)]
    ids, starts = byte_pairs.merge_words(words, vocabulary)
    for word, a, b in zip(words, starts[:-1], starts[1:], strict=True):
        symbols = [int(vocabulary.of_byte[c]) for c in word]
        while (best := min(((*rank[x << 32 | y], i) for i, (x, y) in enumerate(zip(symbols, symbols[1:], strict=False)) if (x << 32 | y) in rank), key=lambda m: (m[0], m[2]), default=None)):
            symbols[best[2] : best[2] + 2] = [best[1]]
        assert ids[a:b].tolist() == symbols


def test_trie_holds_its_keys_and_nothing_else():
    keys = np.unique(np.random.default_rng(3).integers(0, 256, (5000, 6)) // [[128, 1, 200, 64, 1, 1]], axis=0).astype(np.uint8)
    trie = phrases.DoubleArray(keys)
    others = keys.copy()
    others[:, 5] ^= 1
    known = set(map(bytes, keys))
    for rows in (keys, others):
        states = np.zeros(len(rows), np.int64)
        for level in range(6):
            states = np.where(states >= 0, trie.step(np.maximum(states, 0), rows[:, level].astype(np.int64)), -1)
        assert [s >= 0 for s in states] == [bytes(r) in known for r in rows]


def brute_phrases(rows, least, longest, cover, best):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        good = [p for p, a in f.items() if len(p) > 1 and a >= least]
        hidden = {q[i : i + m] for q in good for m in range(2, len(q)) for i in range(len(q) - m + 1) if 100 * f[q] >= cover * f[q[i : i + m]]}
        scored = []
        for p in good:
            if p not in hidden:
                s, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-s, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, w.decode(), -a, l, r, totals[lang], -s) for i, (s, a, w, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "longest", "cover", "best"), [(3, 5, 100, 50), (2, 4, 60, 10_000), (500, 5, 100, 10)])
def test_phrases_equal_brute_force(spark, least, longest, cover, best):
    rng = random.Random(7)
    vocabulary = ["a", "A", "b", "é", "über", "x-y", "\x01", "z", "the", "q"]
    texts = ["".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\xa0"]) for w in rng.choices(vocabulary, [9, 3, 5, 2, 2, 1, 1, 1, 8, 1], k=rng.choice([1, 5, 60]))) for _ in range(120)]
    rows = [(rng.choice(["en", "de", None]), t) for t in [*texts, "a a a a a a", "", None, "...", "a " * 3000]]
    found = phrases.score_phrases(spark.createDataFrame(rows, "lang string, text string").repartition(3), least, longest, cover, best)
    assert sorted(map(tuple, found.collect())) == brute_phrases(rows, least, longest, cover, best)


def test_empty_tables(spark, docs):
    none = kept(docs).limit(0)
    vocabulary = byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert fill_in_middle.restore(fill_in_middle.fill_in_middle(none)).count() == 0
    assert byte_pairs.decode(byte_pairs.encode(none, vocabulary), vocabulary).count() == 0
    assert phrases.score_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
