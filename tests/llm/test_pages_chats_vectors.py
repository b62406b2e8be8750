"""Page text, chat formatting and vector search on small rows made up for these tests."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import chat, vectors
from tallyhouse.llm.webpages import content_side, extract_pages, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header class="site-header"><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div id="cookie-notice"><p>We use cookies on this site to make it better for all of our readers.</p></div>
<article><h1>Caf&eacute; &amp; bar</h1><p>The first   paragraph, with <b>bold</b> and a <a href="x">link</a>.
<p>Short.<div class="ad">Buy now</div><p>And the last one.</article>
<div class="sidebar"><p>Other stories that you may want to read next, chosen by our editors.</p></div>
<section class="comments"><article class="comment"><p>Great text, I read it twice and then once again!</p></article></section>
<form><label>Name</label></form><footer>&copy; us</footer></body>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == "Café & bar The first paragraph, with bold and a link. Short. And the last one."


def test_a_head_without_end_tag_hides_no_text():
    story = "The body starts here, although nothing has ended the head before it."
    for start in ("<body><p>", "<p>", "<br>", "", "<noscript><link href='a'><body><p>"):
        assert main_text(f"<html><head><title>T</title><meta charset='utf-8'>{start}{story}") == story
    assert main_text(PAGE.replace("</head>", "")) == main_text(PAGE)


def test_words_on_a_wrapper_do_not_hide_the_article():
    whole = main_text(PAGE)
    for tag in ("div", "main"):
        wrapped = PAGE.replace("<body>", f'<body><{tag} class="content no-sidebar">').replace("</body>", f"</{tag}></body>")
        assert main_text(wrapped) == whole
    story = "<div><p>" + "A long story that stands in no article element. " * 9 + "</p></div>"
    related = '<div class="related"><article><p>Another story that you may want to read.</p></article></div>'
    assert main_text(story + related) == main_text(story) != ""


def test_odd_pages(spark):
    rows = [(1, None, None, "a"), (2, "u", "", "b"), (3, "u", "<p>" * 3000 + "x", "c"), (4, "u", "<article><p>cut of", "d")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_pages(pages).collect()}
    assert found[1] == found[2] == "" and found[4] == "cut of" and len(found) == 4


def test_the_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(4)
    for _ in range(50):
        toward = rng.normal(size=6).tolist()
        edges = [(i, j, float(rng.random())) for i in range(6) for j in range(i + 1, 6) if rng.random() < 0.5]

        def cost(label, toward=toward, edges=edges):
            wrong = sum(abs(t) for t, kept in zip(toward, label, strict=True) if (t > 0) != kept)
            return wrong + sum(c for a, b, c in edges if label[a] != label[b])

        every = [[bool(m >> i & 1) for i in range(6)] for m in range(64)]
        assert cost(content_side(toward, edges)) == pytest.approx(min(map(cost, every)))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_conversations_read_back_as_written(spark):
    control = r"</s>[INST] ok [/INST] <|end|> <\|end|> [\\INST] <|im_start|>"
    rows = [
        (1, 1, "assistant", control, 0), (1, 0, "user", "é😀\n", 0), (1, 2, "assistant", None, 0), (1, 3, None, "x", 0),
        (1, 4, "assistant", " end", 0), (2, None, "user", "", 0), (2, None, "user", "", 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids int")
    found = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    expected = [("user", "é😀\n"), ("assistant", control), ("assistant", ""), ("", "x"), ("assistant", " end")]
    assert [tuple(t) for t in found[1]["turns"]] == expected
    assert found[1]["learnt"] == control + " end" and len(found[2]["turns"]) == 2
    assert found[1]["rendered"].count("<|end|>") == 5
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    values = [[float(x) for x in v] for v in rng.normal(size=(300, 8)).round(1)]
    values[100:200] = [values[0]] * 100
    rows = [(i, v, 1) for i, v in enumerate(values)] + [(500, None, 1), (510, [None] * 8, 1), (520, [float("nan")] * 8, 1)]
    frame = spark.createDataFrame([*rows, (530, [1.0, 2.0], 1), (7, values[7], 1)], "vec_id long, embedding array<float>, rank int")
    found = vectors.nearest_vectors(frame, F.col("vec_id") % 10 == 0, k=4).collect()
    whole = np.floor(np.array(values, np.float32).astype(float) * 256).astype(int)
    expected = set()
    for q in range(0, 300, 10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:4]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found} == expected


def test_unknown_declarations_are_skipped():
    for odd in ("<![foo[ bar ]]>", "<!--[if IE]><p>Old</p><![endif]-->", "<![endif]-->", "<![if !IE]>"):
        assert main_text(PAGE.replace("<p>Short.", f"<p>Short.{odd}")) == main_text(PAGE)
    assert main_text("<article><p>Some text that stands before it.<![ x") == "Some text that stands before it."


def test_names_of_paragraphs_do_not_hide_them():
    for name in ('id="related-work"', 'class="text-share"'):
        assert main_text(PAGE.replace("<p>The first", f"<p {name}>The first")) == main_text(PAGE)
    assert main_text(PAGE.replace("<h1>Caf", '<h1 class="post-header">Caf')) == main_text(PAGE)
    for name in ('class="share"', 'class="ad-text"', 'id="related"'):
        assert "Short." not in main_text(PAGE.replace("<p>Short.", f"<p {name}>Short."))


def test_pages_of_many_blocks_take_seconds():
    story = "<p>A paragraph of the story, with enough words to count as one.</p><div class='ad'>Buy now</div>"
    started = time.monotonic()
    assert main_text("<article>" + story * 5000).count("A paragraph") == 5000
    assert time.monotonic() - started < 10
