import random
import time
from itertools import product

import pytest

from curato.llm import page_text

# Made-up pages.
PARTS = {
    "nav": "<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>",
    "ad": '<div class="ad">Buy this. It is a very good thing to buy.</div>',
    "notice": '<div id="cookie-notice"><p>We use cookies to keep you here.</p></div>',
    "form": "<form action=/s><p>Search the archive</p><input name=q><button>Go</button></form>",
    "comments": '<section class="comments"><article><p>First! I liked reading this text.</p></article></section>',
    "footer": "<footer>&copy; site &middot; All rights reserved.</footer>"}


def page(body, middle=""):
    return (f'<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>'
            f'<header><p>Site name</p></header>{PARTS["nav"]}<!-- ad -->{PARTS["ad"]}{body}{PARTS["notice"]}{PARTS["footer"]}')


def test_article_is_kept_and_the_rest_dropped():
    article = (f'<article class="post"><h1>A  &lt;title&gt;</h1><p><b>Lead\n text<br>goes on<p>Short.</p>{PARTS["ad"]}{PARTS["form"]}'
               f'<ul><li>one<li>two &amp; three</ul><p>Last <a href=/x>linked words</a></p>{PARTS["comments"]}</article>')
    assert page_text.main_text(page(article)) == "\n".join(
        ["A <title>", "Lead text goes on", "Short.", "one", "two & three", "Last linked words"])


def test_names_inside_an_article_do_not_outweigh_prose():
    long = "This part of the paper goes on for quite a while, as parts of papers about such matters do. " * 4
    parts = [f'<section id="{name}"><h2 id="{name}">{name}</h2><p>{long}</p><p>{long}</p></section>'
             for name in ("discussion", "related-work", "methods")]
    expected = "\n".join("\n".join((name, long.strip(), long.strip())) for name in ("discussion", "related-work", "methods"))
    for start, end in (("<article>", "</article>"), ('<main class="content has-sidebar">', "</main>")):
        body = start + parts[0] + parts[1] + PARTS["ad"] + parts[2] + PARTS["comments"] + end
        assert page_text.main_text(page(body)) == expected
    short = '<main class="content has-sidebar"><h1 id="share-prices">Shares</h1><p>They fell.</p></main>'
    assert page_text.main_text(page(short)) == "Shares\nThey fell."


def test_pages_without_telling_markup_are_judged_by_looks():
    long = "This is a sentence of the story that goes on for quite a while, as sentences in stories do. " * 3
    body = (f"<div><div><a href=/1>Home</a></div><div><a href=/2>Sport</a></div></div>"
            f"<div><div>{long}</div><div>Yes.</div><div>{long}</div></div>")
    assert page_text.main_text(f"<body>{body}").splitlines() == [long.strip(), "Yes.", long.strip()]


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(14)
    for _ in range(300):
        n = rng.randrange(1, 9)
        lean = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(a, b): rng.uniform(0, 2) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}

        def cost(labels):
            return sum(abs(u) for u, s in zip(lean, labels) if (u >= 0) != s) + sum(
                w for (a, b), w in edges.items() if labels[a] != labels[b])
        best = min(cost(labels) for labels in product((False, True), repeat=n))
        assert abs(cost(page_text.minimum_cut(lean, edges)) - best) < 1e-9


def test_every_row_gets_a_text(spark):
    article = "<article><p>Kept text.</p></article>"
    pages = [None, "", "plain words", "<", "<p", page(article), page(article * 3000), "<div>" * 5000 + "deep"]
    frame = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(pages)],
                                  "page_id long, url string, html string, text string")
    rows = {r["page_id"]: r["text"] for r in page_text.extract_main_text(frame).collect()}
    assert len(rows) == len(pages) and rows[0] == rows[1] == ""
    assert rows[5] == "Kept text." and rows[6] == "\n".join(["Kept text."] * 3000)
    assert page_text.extract_main_text(frame.limit(0)).collect() == []


PROSE = "A long sentence of the article that says something, and then goes on to say more about it. " * 3


@pytest.mark.parametrize("html", [
    "<![ foo <p>{}</p>", "<p>{}</p><![ foo", "<p>{}</p><![x[", "<!--[if IE]>old<![endif]--><p>{}</p><![endif]-->",
    '<div class="page has-header"><div id="content"><p>{}</p></div></div>', '<div class="form-page withSidebar"><p>{}</p></div>',
    '<body><form id="aspnetForm" action="x"><div><p>{}</p></div></form></body>'])
def test_broken_markup_and_misleading_wrappers(html):
    assert page_text.main_text(html.format(PROSE)) == PROSE.strip()


def test_long_pages_take_seconds():
    html = "".join(f"<p>Some words here {i}{'.' if i % 3 else ''}</p>" for i in range(50000))
    began = time.process_time()
    page_text.main_text(html)
    page_text.main_text("<b><i>x" * 8000)
    assert time.process_time() - began < 60
