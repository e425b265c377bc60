"""Main text of made-up web pages: layouts, furniture, broken markup and very long pages."""

import re
import time

import pytest

from depradar.llm import html

STORY = "<p>The story goes on and on, with many words in it.</p>"
TEXT = "The story goes on and on, with many words in it."


@pytest.mark.parametrize("page, want", [
    (f'<body class="home has-sidebar"><article>{STORY}</article></body>', TEXT),
    (f'<article class="post comments-open">{STORY}</article>', TEXT),
    (f'<body class="menu"><div class="no-ads">{STORY}</div></body>', TEXT),
    (f'<article><svg class="i"/>{STORY}<svg><path d=""/></article>', TEXT),
    (f"<article><h1>Head</h1>{STORY}<footer>by me</footer></article>", f"Head\n{TEXT}"),
    (f'<div class="topbar"><a href="/">Home</a></div><div>{STORY * 4}</div><article>Teaser</article><div class="legal">Rights</div>', "\n".join([TEXT] * 4)),
    (f'<article>{STORY}<ol class="comment-list"><li>{"first! " * 90}</ol></article>', TEXT),
    (f'<div class="widget">{STORY}</div>', TEXT),
    ("<article><p>Hello <button>Share</button>big <span class=ad>Buy</span> world</p></article>", "Hello big world"),
    ("<p>a < b &lt; c &amp;amp; <b>d</b>\n e<br>f<!-- g > --> <i title='>'>h</i>", "a < b < c &amp; d e f h"),
    ("<article><p>one<p>two<ul><li>x<li>y</ul>three<table><tr><td>1<td>2</table>", "one\ntwo\nx\ny\nthree\n1\n2"),
    ("<article>one</section></b></article><script>var a = '<p>no</p>'</script>", "one"),
    ("plain", "plain"), ("", ""), (None, ""), ("<p>kept</p><a href='never closed", "kept"),
])
def test_single_pages(page, want):
    assert html.extract(page) == want


@pytest.mark.parametrize("piece", ["<a ", '<a "', "<div>", "<p>", "<b>", "<!--", "<", "<script>", "</p>", "<ul><li>x", "<div>x", "<p><b>", "&lt", "<td>y"])
def test_time_grows_with_the_page(piece):
    begin = time.process_time()
    html.main_places([html.text_blocks("<p>start" + piece * (1_000_000 // len(piece)))])
    assert time.process_time() - begin < 30


def _news(n: int, story: str) -> str:
    return (
        "<body><div class='top'><p>News of the day, every day</p></div>"
        f"<div class='text'><h2>Head {n}</h2>{story}</div><div class='end'><p>Printed on paper that was used before</p></div></body>"
    )


def test_text_that_all_pages_share_is_template():
    pages = [_news(n, f"<p>Event {n} took place.</p>" * n) for n in range(1, 6)]
    wrappers = html.infer_wrappers_of([html.text_blocks(p) for p in pages])
    assert len(wrappers) == 1
    new = _news(9, "<p>Something else took place.</p>" * 9)
    assert html.extract(new, wrappers) == "\n".join(["Head 9", *["Something else took place."] * 9])
    assert "News of the day" in html.extract(new)


def test_copies_of_one_page_are_not_template():
    wrappers = html.infer_wrappers_of([html.text_blocks(_news(1, STORY))] * 8)
    assert TEXT in html.extract(_news(1, STORY), wrappers)


def test_layouts_of_one_host_have_wrappers_of_their_own():
    framed = "<body><article><p>Framed text</p></article></body>"
    pages = [html.text_blocks(p) for p in [*(_news(n, f"<p>Event {n}.</p>") for n in range(4)), framed]]
    wrappers = html.infer_wrappers_of(pages)
    assert len(wrappers) == 2
    assert html.extract(framed, wrappers) == "Framed text"
    assert html.extract(_news(7, "<p>Event 7.</p>"), wrappers) == "Head 7\nEvent 7."


def test_expressions_have_repeated_and_optional_groups_and_match_their_pages():
    pages = [[1, 2, 2], [1, 2, 3], [1, 3], [1, 4, 5, 4, 5, 4, 5]]
    parts = html.fold(pages[0])
    for page in pages[1:]:
        parts = html.align(parts, html.fold(page))
    places = [1, 2, 3, 4, 5]
    found = html.expression(parts, places)
    for page in pages:
        assert re.fullmatch(found, "".join(html._symbol(places.index(p)) for p in page))
    assert {(p.places, p.repeated, p.optional) for p in parts} >= {((1,), False, False), ((2,), True, True), ((4, 5), True, True)}


def test_wrappers_find_the_article(spark):
    def page(n, extra=""):
        body = "".join(f"<p>Text {i} &amp; <b>more</b>\n here.<br></p>" for i in range(n))
        return (
            f"<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li><a>x</a></li><li>y</li></ul></nav><article><h1>Head {n}</h1>"
            f"{body}<div class='ad'>Buy</div>{extra}</article><div id=comments><p>me too</p></div><aside>s</aside><form><p>q</p></form><footer>&copy;</footer></body></html>"
        )

    rows = [(i, "http://a.example.com/x", page(i, "<blockquote>Quote</blockquote>" if i % 2 else "")) for i in range(1, 5)]
    rows += [(9, None, None), (10, "http://b.example.com", ""), (11, "nonsense", "plain <b>text"), (12, "http://a.example.com/y", "<p>open <article><p>one<p>two")]
    rows += [(13, None, page(2)), (13, None, page(2)), (None, "http://a.example.com/x", page(1)), (14, "http://c.example.com", "<article>" + "<p>long " * 200_000)]
    pages = spark.createDataFrame([(*r, "mine", "mine") for r in rows], "page_id long, url string, html string, text string, host string").repartition(3)
    found = html.main_text(spark, pages)
    assert found.columns == ["page_id", "url", "text"]
    got = sorted(((r.page_id, r.text) for r in found.collect()), key=str)
    article = {i: "\n".join([f"Head {i}", *[f"Text {k} & more here." for k in range(i)]]) for i in range(1, 5)}
    want = [(i, article[i] + ("\nQuote" if i % 2 else "")) for i in range(1, 5)]
    want += [(9, ""), (10, ""), (11, "plain text"), (12, "one\ntwo"), (13, article[2]), (13, article[2]), (None, article[1]), (14, "\n".join(["long"] * 200_000))]
    assert got == sorted(want, key=str)
    assert html.main_text(spark, pages.limit(0)).count() == 0


def test_wrappers_are_inferred_from_all_pages_of_a_host(spark):
    # Three pages of a rare layout, which only together show what is template, among hundreds of others.
    rare = [(i, "http://news.example.com/old", _news(i, f"<p>Event {i}.</p>")) for i in range(3)]
    rows = rare + [(i, "http://news.example.com/new", f"<article><p>Framed {i}</p></article>") for i in range(3, 400)]
    found = html.main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))
    want = {i: f"Head {i}\nEvent {i}." if i < 3 else f"Framed {i}" for i in range(400)}
    assert {r.page_id: r.text for r in found.collect()} == want


def test_pages_of_more_than_a_wrapper_can_hold_are_judged_without_one(monkeypatch):
    monkeypatch.setattr(html, "MAX_PARTS", 3)
    pages = [html.text_blocks(f"<article><h1>{n}</h1><p>a<h2>b</h2><p>c<h3>d</h3></article>") for n in range(4)]
    assert html.infer_wrappers_of(pages) == []
    assert html.extract("<article><h1>1</h1><p>a<h2>b</h2><p>c</article>") == "1\na\nb\nc"
