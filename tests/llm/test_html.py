"""Main text of built pages: parts beside the article, template text of a site, broken markup and odd rows."""

from __future__ import annotations

import pytest

from tripmart.llm.html_extraction import extract_text, page_blocks


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>a\n  b<br>c</p><p>d", "a b c d"),
    ("<article><h1>T</h1><p><b>bold<br><p>x &lt;y&gt; &copy; &eacute;&#233;</article>", "T bold x <y> © éé"),
    ("<nav><p>menu</p></nav><header>site</header><main><header><h1>title</h1></header>text<aside>side</aside></main><footer>end</footer>", "title text"),
    ('<div class="ad">buy</div><div class="cookie-notice">ok?</div><div class="shadow">kept</div><form>name</form><section id="comments"><p>reader</p></section>', "kept"),
    ("<script>var t='</p><p>no</p>';</script><style>p{}</style><title>no</title><!-- no --><p>yes</p>", "yes"),
    ("<ul><li>one<li>two</ul>a<i>b</i>c &nbsp; d", "one two abc d"),
    ("<p>cut off &am", "cut off &am"),
    ('<div class="content has-sidebar"><article>story</article></div>', "story"),
    ('<div class="layout sidebar-right"><h2>more</h2><main>story</main></div><div class="sidebar-right">side</div>', "more story"),
    ('<div class="no-comments"><article>story</article></div><div class="comment-list"><article>reader</article></div>', "story"),
    ('<article>a<div class="share-price">b</div><p class="related-work">c</p><div class="share-buttons">no</div><span class="ads">no</span> d</article>', "a b c d"),
    ('<article>story<article class="comment">reader</article></article><article class="comments">reader</article>', "story"),
    ('<div class="page-header">site</div><div class="page-header wide"><article>story</article></div><span class="old-menu">no</span>x', "story x"),
])
def test_blocks(html, text):
    assert " ".join(t for _, t in page_blocks(html)) == text


def test_template_text_of_a_site_is_removed(spark):
    page = '<div class="top">All rights belong to us</div><div class="body"><h1>Same title</h1><p>Story {0}</p></div><div class="x">Call {1}</div>'
    rows = [(i, f"https://A.example/{i}", page.format(i, i % 2), "h", 1) for i in range(30)]
    rows += [(100, "https://b.example/", page.format(1, 1), "h", 1), (101, None, None, None, None), (102, "nonsense", "", "", 0), (0, *rows[0][1:])]
    rows += [(200 + i, "https://c.example/", "<p>only this</p>", "", 0) for i in range(20)]
    got = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string, host string, text int")).collect()
    text = {r["page_id"]: r["text"] for r in got}
    assert len(got) == len(rows)
    assert all(text[i] == f"Same title Story {i}" for i in range(30))
    assert text[100] == "All rights belong to us Same title Story 1 Call 1"
    assert (text[101], text[102], text[205]) == ("", "", "only this")


@pytest.mark.parametrize("n", [2, 3, 7])
def test_template_text_of_a_small_site_is_removed(spark, n):
    page = '<div class="top">All rights belong to us</div><div class="body"><p>{0}</p></div>'
    rows = [(i, "https://a.example/", page.format(f"Story {i}")) for i in range(n)] + [(n, "https://a.example/", page.format(""))]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Story {i}" for i in range(n)} | {n: ""}


def test_article_at_two_addresses_stays(spark):
    article = "<article><h1>Title</h1><p>{}</p></article><div class='x'><p>{}</p></div>".format(" ".join(f"w{i}" for i in range(80)), "{}")
    rows = [(i, f"https://a.example/{i}", article.format(f"line {i}")) for i in range(2)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r["text"].startswith("Title w0 w1 ") and r["text"].endswith(f" w79 line {r['page_id']}") for r in got)


def test_title_given_twice_stays(spark):
    rows = [(i, "https://a.example/", f"<div class='t'><p>Title {i}</p><p>Title {i}</p></div>") for i in range(30)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Title {i} Title {i}" for i in range(30)}


def test_very_long_page(spark):
    rows = [(1, "https://a.example/", "<nav>menu</nav><article>" + "<p>word word</p>" * 100_000 + "</article>")]
    assert extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).first()["text"] == " ".join(["word word"] * 100_000)


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
