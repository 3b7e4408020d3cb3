"""Page text, URL verdicts, neighbours, dialogue views and toxicity, on rows made up for these tests."""

import random

import numpy as np
import pytest

from tessera.llm import dialogue, neighbours, page_text, toxicity, url_filter


def test_page_text_keeps_the_article_only(spark):
    page = (
        '<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>'
        '<div class="cookie-notice">We use cookies</div><article><h1>Head {0}</h1><p>One &amp; <b>t</b>wo\n three<br>four<p>Same text<form><input>Mail</form>'
        '<aside>Beside</aside></article><section id="comments"><p>First!</p></section><footer>&copy; me</footer></body></html>'
    )
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(4)] + [(8, None, None), (9, "http://h.example/9", ""), (10, None, "plain &lt;text")]
    out = {r.row.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {**{i: f"Head {i}\nOne & two three four\nSame text" for i in range(4)}, 8: "", 9: "", 10: "plain <text"}


def test_page_text_without_an_article_element(spark):
    page = "<body><div class=menu>A lot of menu text, longer than the rest of it</div><div class=content><p>Body {0}</p><p>More</p></div><div class=footer>F</div></body>"
    rows = [(i, "http://k.example/", page.format(i)) for i in range(3)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted(r.text for r in found.collect()) == [f"Body {i}\nMore" for i in range(3)]


def test_page_text_keeps_all_varying_slots_and_drops_repeated_ones(spark):
    pages = {
        "http://lead.example/": ("<body><div class=motto>Best site</div><p>Welcome<p>Enjoy<div class=intro>Lead {0}</div><div class=content><p>Body {0}</p><p>More</p><div>Write to us</div></div><div>Made in 1999</div></body>", "Lead {0}\nBody {0}\nMore"),
        "http://body.example/": ("<body class=has-sidebar><div class=sidebar>Links {0}</div><div class=content><p>Body {0}</p></div></body>", "Body {0}"),
        "http://wrap.example/": ("<body><p>Hello<form id=all><div class=sidebar-layout><div class=sidebar>Links</div><div class=content><p>Long body {0}</p></div></div></form></body>", "Long body {0}"),
    }
    rows = [(u, page.format(i), text.format(i)) for u, (page, text) in pages.items() for i in range(4)]
    found = page_text.extract_text(spark.createDataFrame(rows, "url string, html string, want string")).collect()
    assert [r.text for r in found] == [r.row.want for r in found] and len(found) == 12


def test_names_remove_nothing_inside_an_article(spark):
    page = '<body><div class="widget">Links {0}</div><article class="post category-social tag-newsletter"><h1>Title {0}</h1><div class="widget">Box {0}</div><p class="social">Said {0}</p><form>Mail</form></article><div class="comments"><article class="comment">First {0}!</article></div></body>'
    rows = [(f"http://{h}.example/", page.format(i)) for h, n in (("one", 1), ("many", 5)) for i in range(n)]
    found = page_text.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.text for r in found) == sorted(f"Title {i}\nBox {i}\nSaid {i}" for i in (0, *range(5)))


def test_tokens_of_equal_occurrence_share_the_template(spark):
    page = "<body><div class=top>Same top</div>{1}<div class=content><p>Words {0}</p></div></body>"
    offer = "<div class=offer>Same offer</div>"
    rows = [("h", page.format(i, offer if i < 4 else "")) for i in range(6)] + [("h", None), ("g", ""), (None, "only text")]
    found = {r.host: r for r in page_text.deduce_slots(spark.createDataFrame(rows, "host string, html string")).collect()}
    assert set(found) == {"h"} and found["h"].slot == "body>div.content"
    assert sorted(found["h"].boxes) == ["body>div.offer", "body>div.top"]


def test_longest_rule_and_terms_decide(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    want = {
        "http://WWW.Example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://a.org/casino": ("a.org", "/casino", None, "block"),
        "http://a.org/casinos-bet-better": ("a.org", "/casinos-bet-better", None, "block"),
        "http://a.org/bet-better": ("a.org", "/bet-better", None, "allow"),
        "http://free-bets.org#top": ("free-bets.org", "", None, "block"),
        "free": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    out = url_filter.judge_urls(spark.createDataFrame([(u,) for u in want], "url string"), rules).collect()
    assert {r.row.url: (r.host, r.path, r.rule, r.verdict) for r in out} == want


def test_terms_are_found_in_plurals_compounds_and_other_languages(spark):
    block = ["http://pornhub.org", "http://casinos.org/", "http://blog.adult-x.example.net/en/1", "http://freebets.example/", "http://a.org/sportwetten", "http://a.org/%D0%BF%D0%BE%D1%80%D0%BD%D0%BE", "http://a.org/pillole-gratis-nuda"]
    allow = ["http://adult-education.org/", "http://essex.ac.uk/better", "http://a.org/specialist", "http://milford.org/free", "http://a.org/sex-education", "http://betterhomes.org/"]
    out = url_filter.judge_urls(spark.createDataFrame([(u,) for u in block + allow], "url string")).collect()
    assert {r.row.url for r in out if r.verdict == "block"} == set(block)


def test_two_soft_terms_always_block_and_ordinary_words_never_do(spark):
    want = {"http://x.org/free-dating-advice": "block", "http://uni.org/cheap-free-textbooks": "allow", "http://bbc.org/win-a-free-prize": "allow", "http://escort-ford.org/": "allow", "http://escort-ford.org/dating": "block", "http://x.org/free/free-free": "allow"}
    out = url_filter.judge_urls(spark.createDataFrame([(u,) for u in want], "url string")).collect()
    assert {r.row.url: r.verdict for r in out} == want


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 12)).astype(np.float32)
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [0.0] * 12), (402, [float("nan")] * 12), (None, [1.0] * 12), (403, [None] + [1.0] * 11)]
    frame = spark.createDataFrame(rows, "id long, vector array<float>").repartition(5)
    found = {}
    for r in neighbours.nearest(frame.filter("id % 20 = 0"), frame, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, pytest.approx(r.score)))
    exact = vectors.astype(np.float64)
    for q in range(0, 300, 20):
        scores = np.einsum("ij,j->i", exact, exact[q])
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert found.pop(q) == [(i, scores[i]) for i in order]
    assert not found


def test_repeated_vector_ids_take_one_rank(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [(1, [3.0, 1.0])] * 4 + [(2, [2.0, 5.0]), (2, [0.5, 0.0]), (3, [1.0, 1.0]), (4, [-1.0, 0.0])]
    frame = spark.createDataFrame(rows, "id long, vector array<double>").repartition(3)
    for most, want in ((2, [(1, 1, 3.0), (2, 2, 2.0)]), (9, [(1, 1, 3.0), (2, 2, 2.0), (3, 3, 1.0), (4, 4, -1.0)])):
        found = neighbours.nearest(frame.filter("id = 0"), frame, most).orderBy("rank").collect()
        assert [(r.rank, r.vec_id, r.score) for r in found] == want


def test_neighbour_search_sends_no_vectors_through_the_driver(spark):
    rng = np.random.default_rng(4)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(200, 4)))], "id long, vector array<double>")
    found = neighbours.nearest(frame.filter("id % 20 = 0"), frame, 3)
    assert len(found.collect()) == 30
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_every_speaker_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (None, 1, None, "alone"), (2, None, "system", "x")]
    views = {(r.conv_id, r.speaker): r for r in dialogue.rotate_speakers(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(views) == {(1, "ann"), (1, "bob"), (None, "unknown"), (2, None)}
    ann = views[1, "ann"]
    assert ann.text == "<|system|>\nBe kind<|end|>\n<|assistant|>\nHi < |end|><|end|>\n<|user name=bob|>\n<|end|>\n<|assistant|>\nBye<|end|>\n"
    assert [ann.text[m.start : m.end] for m in ann.masks] == ["Hi < |end|><|end|>", "Bye<|end|>"]


def test_parts_of_a_long_conversation_share_opening_and_speakers(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yes"), (1, 3, "system", "Later"), (1, 4, "bob", "Bye"), (2, 0, "system", "x"), (2, 1, "ann", "y")]
    found = dialogue.rotate_speakers(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), part_turns=2).collect()
    views = {(r.conv_id, r.part, r.speaker): r for r in found}
    assert set(views) == {(1, p, s) for p in range(3) for s in ("ann", "bob")} | {(2, 0, "ann")} and len(found) == 7
    assert views[1, 2, "bob"].text == "<|system|>\nBe kind<|end|>\n<|assistant|>\nBye<|end|>\n"
    assert [views[1, 2, "bob"].text[m.start : m.end] for m in views[1, 2, "bob"].masks] == ["Bye<|end|>"]
    assert views[1, 0, "ann"].text.count("Be kind") == 1 and not views[1, 2, "ann"].masks and views[1, 2, "ann"].n_turns == 1


def test_turn_without_a_number_ends_its_conversation(spark):
    """Both conversations are made up for this test."""
    rows = [(1, 0, "ann", "hi"), (1, 1, "bob", "yes?"), (1, None, "ann", "bye"), (1, 2, "ann", "so"), (2, None, "ann", "alone"), (None, None, "bob", "nowhere")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = dialogue.rotate_speakers(turns).collect()
    assert sorted((r.conv_id or 0, r.speaker, r.n_turns) for r in found) == [(0, "bob", 1), (1, "ann", 4), (1, "bob", 4), (2, "ann", 1)]
    assert all(r.text.endswith("bye<|end|>\n") for r in found if r.conv_id == 1)
    parts = {(r.part, r.speaker): r for r in dialogue.rotate_speakers(turns, part_turns=2).collect() if r.conv_id == 1}
    assert set(parts) == {(p, s) for p in (0, 1) for s in ("ann", "bob")} and parts[1, "bob"].n_turns == 2


def test_network_gradient_and_held_out_accuracy(spark):
    rng = np.random.default_rng(0)
    net = toxicity.new_network(rng)
    x, real, labels = rng.normal(size=(6, 5, toxicity.INPUTS)).astype(np.float32), np.ones((6, 5), bool), np.array([0, 1, 1, 0, 1])
    loss = lambda: float(np.mean(np.logaddexp(0, (1 - 2 * labels) * toxicity.logits(net, x, real)[0].astype(np.float64))))
    grads = toxicity.gradients(net, x, real, labels)
    for name in net:
        flat, step = net[name].reshape(-1), 1e-2
        flat[0] += step
        up = loss()
        flat[0] -= 2 * step
        assert grads[name].reshape(-1)[0] == pytest.approx((up - loss()) / (2 * step), abs=2e-3)
        flat[0] += step

    words, draw = [f"word{i}" for i in range(300)], random.Random(2)
    rows = []
    for i in range(600):
        text = draw.choices(words, k=60)
        if i % 4 == 0:
            text[draw.randrange(60)] = draw.choice(["vile", "Foul!", "nasty"])
        rows.append((i, " ".join(text), i % 4 == 0))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows[:400]] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {r.row.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()}
    right = sum((scores[i] >= 0.3) == t for i, _, t in rows[400:])
    assert right >= 190 and len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
