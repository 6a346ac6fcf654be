"""Main text of hand-made pages."""

import time

import pytest

from cinemetry.llm.html_text import extract_pages, main_text

LONG = "The text of the article is long enough to be decided on its own, and it has the words that the rule looks for."

RUSSIAN = "Старый дом стоял на берегу реки, и вечером в его окнах горел свет, который видели с другой стороны."

# Pages and texts are made up for the test.
PAGES = {
    "": "",
    "plain words": "plain words",
    "<p>Short.</p>": "Short.",
    f"<body class='has-sidebar'><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{LONG}</p><p>Yes.</p></article>"
    f"<footer>{LONG}</footer></body>": f"Title {LONG} Yes.",
    f"<div class=ad>{LONG}</div><div><h2>Head &amp; tail</h2><p>{LONG}<br>A  <b>bo</b>ld\n\tend&nbsp;.</p></div>":
        f"Head & tail {LONG} A bold end .",
    f"<main><p>{LONG}</p><ul><li><a href=x>More</a></li><li><a href=y>Links</a></li></ul></main>"
    f"<section id='reader-comments'><p>{LONG}</p></section>": LONG,
    f"<script>var t='<p>{LONG}</p>'</script><style>p{{}}</style><!-- <p>no</p> --><p>{LONG}": LONG,
    f"<article><header><h1>Title</h1></header><p>{LONG}</p><form><label>{LONG}</label></form></article>"
    f"<aside><p>{LONG}</p></aside><p>Late note</p>": f"Title {LONG}",
    "<article><h1>Only</h1><p>Few.</p><p>Words.</p></article><div>Elsewhere</div>": "Only Few. Words.",
    f"<article><p>{LONG}</p><p>cut &am": f"{LONG} cut &am",
    f"<article><p>{LONG}</p><p>1 < 2 &lt; 3</p><p": f"{LONG} 1 < 2 < 3",
    f"<main class='with-sidebar'><p>{LONG}</p></main>": LONG,
    f"<div class='layout has-sidebar'><article class='share-card'><p>{LONG}</p></article><aside>{LONG}</aside></div>": LONG,
    f"<form><div><p>{LONG}</p><p>{LONG}</p></div><div class=footer>{LONG}</div></form>": f"{LONG} {LONG}",
    f"<main><div class='no-sidebar'><p>{LONG}</p></div></main>": LONG,
    f"<div class='no-comments'><article><p>{LONG}</p></article></div><footer>Imprint</footer>": LONG,
    f"<article><p>{LONG}</p></article><div id=comments><article><p>{LONG}</p><p>{LONG}</p></article></div>": LONG,
    f"<div class=cookies>{LONG}</div><article><p>Short.</p></article>": "Short.",
    f"<article><a name=part2><p>{LONG}</p><a id='x'/><p>{LONG}</p></article>": f"{LONG} {LONG}",
    f"<article><p><a href=x>Open link</p><p>{LONG}</p><p><a href=y>Another<p>{LONG}</article>": f"{LONG} {LONG}",
    f"<div><p>{LONG}</p><a href=x><h2>Card</h2><p>{LONG}</p></a></div>": LONG,
    f"<article><svg class='x' viewBox='0 0 1 1'/><p>{LONG}</p><svg><text>no</text></svg></article>": LONG,
    f"<article><h1>Title</h1><p><a href=x>By the author</a></p><p>{LONG}</p></article>": f"Title {LONG}",
    f"<article><p>{LONG}</p><p><b>One.</b></p><p>End.</p><p><a href=x>More</a></p></article>": f"{LONG} One. End.",
    "<nav><a href=/>Home</a></nav>": "",
    f"<div><a href=/>Главная</a></div><div><h1>Дом</h1><p>{RUSSIAN}</p></div>": f"Дом {RUSSIAN}",
    "<div><a href=/>Главная</a></div><p>Старый дом.</p>": "Старый дом.",
    f"<p>{LONG}</p><p class='advertisement'>{LONG}</p><p>{LONG}</p>": f"{LONG} {LONG}",
    f"<table><tr><td class='ad'><p>{LONG}</p></td><td>{LONG}</td></tr></table>": LONG,
    f"<p class='cookie-notice'>{LONG}<p>{LONG}</p><p>{LONG}</p>": f"{LONG} {LONG}",
    f"<article><p>{LONG}</p></article><article class='related'><p>{LONG}</p></article>": LONG,
    f"<article class='post has-comments'><p>{LONG}</p></article>": LONG,
}


@pytest.mark.parametrize("page", PAGES)
def test_main_text(page):
    assert main_text(page) == PAGES[page]


def test_pages_table(spark):
    rows = [(1, "u", "<p>é😀</p>", "x"), (1, "u", "<p>é😀</p>", "x"), (None, None, None, None), (2, "v", "<p>" + "a b " * 50_000, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_pages(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(str, map(tuple, got.collect())))[:3] == ["(1, 'u', 'é😀', 2)", "(1, 'u', 'é😀', 2)", f"(2, 'v', '{('a b ' * 50_000).strip()}', 199999)"]
    assert extract_pages(pages.limit(0)).collect() == []


def test_deeply_nested_containers():
    start = time.process_time()
    assert main_text("<div class=menu>x" * 4000 + f"<p>{LONG}</p>") == main_text("<div class=menu>x" * 40 + f"<p>{LONG}</p>").replace(
        "x " * 40, "x " * 4000)
    assert time.process_time() - start < 10
