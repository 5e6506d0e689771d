"""Main text of made-up web pages, with and without marks of where it stands."""

import time
from html import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.llm.main_text import extract_main_text, main_text

# Made-up running text and page parts.
STORY = "The river rose in the night and by the morning it was over the road, so that none of the people in the village could leave for the town that day."
OTHER = "It was not until the third week of the month that the water fell and the first of the carts came up from the valley with bread and salt and oil."
COMMENT = "I was there at the time and it was not like this at all, the water was never that high and the road was open for most of the day, as my aunt can tell."
MENU = "<ul>" + "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "World", "Sport")) + "</ul>"


def test_article_among_frames():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no</p>";</script>
    <body class="has-sidebar"><header><p>{OTHER}</header><nav>{MENU}</nav><div class="ad"><p>{OTHER}</div>
    <article><header><h1>The  flood &amp; after</h1></header><p>{STORY}<br>Short&nbsp;end.<p class=lead>Yes &lt;b&gt; no.
    <div class="share-buttons">Tell your friends</div><p><a href=x>More of this and that</a></p><!-- <p>gone</p> -->
    <h2>Later</h2><b><p>{OTHER}</b></article><aside><article><p>{STORY}</article></aside>
    <section id="comments"><article><p>{COMMENT}</article></section><form><p>{COMMENT}<input></form><footer>(c) us</footer>"""
    assert main_text(page).split("\n") == ["The flood & after", f"{STORY} Short end.", "Yes <b> no.", "Later", OTHER]


def test_page_without_marks():
    page = f"""<table><tr><td>{MENU}<td><h1>Flood</h1><div>{STORY}</div><div>Then it rained.</div><div>{OTHER}</div>
    <tr><td><a href=1>One</a> | <a href=2>Two</a><td>All rights reserved</table>"""
    assert main_text(page).split("\n") == ["Flood", STORY, "Then it rained.", OTHER]
    russian = "Река поднялась ночью и к утру залила дорогу, так что никто из жителей деревни не мог уехать в город в этот день. " * 2
    assert main_text(f"{MENU}<div>{russian}</div>") == russian.strip()
    assert main_text(f"<form><main><p>{STORY}</main></form>") == STORY
    assert main_text("just text") == "just text"


@pytest.mark.parametrize("piece", ["<!--", "<p", "<a b=\"", "<", "</", "<script>", "<div>", "<p><b>", "&", "</div>", "<li><a>x", "<![x"])
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    main_text(f"<p>{STORY}</p>{piece * 100_000}")
    assert time.process_time() - start < 20


@given(st.lists(st.sampled_from(["<", ">", "/", "p", "=", '"', "'", "!", "--", "[", "&#", "x", ";", " ", "<p>", "</a>", "script", "\n"])))
def test_any_text_is_read(parts):
    main_text("".join(parts))


@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cc"]), min_size=1).filter(str.strip), min_size=1, max_size=8))
def test_paragraphs_come_back(paragraphs):
    page = "<article>" + "".join(f"<p>{escape(p)}</p>" for p in paragraphs) + "</article>"
    assert main_text(page) == "\n".join(" ".join(p.split()) for p in paragraphs)


def test_pages_table(spark):
    # Made-up odd rows: no page, an empty one, a repeated one, and one longer than a slice of text.
    pages = [(1, None), (2, ""), (3, f"<p>{STORY}"), (3, f"<p>{STORY}"), (None, "<p>é🙂"), (5, f"<p>{STORY}</p>" * 20_000)]
    table = spark.createDataFrame(pages, "page_id long, html string").withColumn("text", F.lit("clash"))
    rows = extract_main_text(table).collect()
    expected = [(1, ""), (2, ""), (3, STORY), (3, STORY), (None, "é🙂"), (5, "\n".join([STORY] * 20_000))]
    assert sorted(map(tuple, rows), key=str) == sorted([(k, t, len(t)) for k, t in expected], key=str)
    assert extract_main_text(table.limit(0)).isEmpty()
