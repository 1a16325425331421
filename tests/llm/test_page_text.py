"""Main text of hand-made pages and of the generated ones."""

from __future__ import annotations

import re
from html import unescape

from panelcast.llm.page_text import extract_main_text, main_text

# A page made up for the test: every part but the article must go.
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head><body>
<header class="site-header"><a href="/">Home</a> The daily paper of the town and the people who live in it, since it was first printed here.</header>
<nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
<div id="cookie-notice">We use cookies on this site and by reading on you agree to all of the terms that are set out in our policy.</div>
<article><header><h1>Bridge &amp; road</h1></header>
<p>The bridge was closed for the whole of the week, and the people of the town had to take the long road around the hill to get to work.
<p>It&#39;s open&nbsp;again.<br>At   last.</p>
<div class="ad-slot">Buy this now, it is the best of all the things that you could have in the house this year.</div>
<blockquote>Short quote</blockquote><script>var a = "<p>no</p>";</script>
<section class="comments"><p>I think that this is the best of all the bridges that were built in the time of the old king, by far.</p></section>
</article><aside>Also read: the story of the hill and of the people who live on it, told by one of them.</aside>
<form><label>Name</label><input></form><footer>&copy; The paper</footer></body></html>"""


def test_article_of_a_page():
    assert main_text(PAGE).split("\n") == [
        "Bridge & road",
        "The bridge was closed for the whole of the week, and the people of the town had to take the long road around the hill to get to work.",
        "It's open again. At last.", "Short quote"]


def test_page_without_article_element():
    prose = "The road to the hill was long and it was late in the day when they came to the house of the old man who had built it. " * 3
    page = (f"<body><div><a href=x>Home</a> <a href=y>Contact</a></div><div><h2>A walk</h2><div>{prose}</div><div>{prose}</div>"
            "<div>The end</div></div><div><a href=z>Imprint</a></div></body>")
    assert main_text(page).split("\n") == ["A walk", prose.strip(), prose.strip(), "The end"]


def test_odd_pages(spark):
    pages = [None, "", "plain < text & more", "<article><p>cut off in the mid", "<p", "<article>" + "<p>word</p>" * 20_000, "<!-- a", "\0"]
    frame = spark.createDataFrame([(i, None, html, 1) for i, html in enumerate(pages)], "page_id long, url string, html string, text int")
    found = {r.page_id: r for r in extract_main_text(frame).collect()}
    assert len(found) == len(pages) and found[0].text == found[1].text == ""
    assert found[3].text == "cut off in the mid"
    assert found[5].text == "\n".join(["word"] * 20_000) and found[5].n_chars == 5 * 20_000 - 1
    assert extract_main_text(frame.limit(0)).count() == 0


def test_generated_pages_keep_the_whole_article(spark, sf01):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    for row in extract_main_text(spark.read.parquet(f"{sf01}/pages.parquet")).collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", pages[row.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert row.text == "\n".join(b for b in blocks if b)


def test_sections_named_for_their_subject_stay():
    # Names made up for the test: subjects that share a word with parts of a page, and such parts.
    page = """<article><h2 id="related-work">Related work</h2><p>This is how it was done by all of them before the war and after it.</p>
    <section id="search-algorithms"><p>A search of the whole tree is as slow as it can be, and so it was not used for this.</p></section>
    <p>It takes <math><mi>n</mi><mo>+</mo><mn>1</mn><annotation>n+1</annotation></math> steps.</p>
    <div class="related-posts"><p>More of what the people of this town have to say about the war, for all who want it.</p></div></article>"""
    text = main_text(page)
    assert text.startswith("Related work\n") and "search of the whole tree" in text and "It takes n+1 steps." in text
    assert "More of what" not in text


def test_pages_in_other_languages_without_an_article_element():
    # Sentences made up for the test.
    for prose in ("Questa pagina racconta come le montagne cambiano colore quando arriva finalmente la neve. ",
                  "Эта страница рассказывает, как меняются горы, когда наконец приходит долгая и снежная зима. "):
        page = f"<body><div><a href=a>Uno</a> <a href=b>Due</a></div><div>{prose * 4}</div><div>{prose * 3}</div></body>"
        assert main_text(page) == (prose * 4).strip() + "\n" + (prose * 3).strip()
