"""Articles taken from pages of several made-up sites."""

from __future__ import annotations

from scadalake.llm.html_tree import parse
from scadalake.llm.html_wrappers import Wrapper, extract_articles, infer_wrappers
from tests.llm.samples import prose

SCHEMA = "page_id long, url string, html string, wrapper string"


def articles(spark, rows):
    pages = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    result = extract_articles(pages, infer_wrappers(pages).cache())
    assert result.columns == ["page_id", "url", "wrapper", "text"]
    return {row.page_id: row.text for row in result.collect()}


def test_site_with_an_article_element(spark):
    def page(k):
        return (
            f"<!DOCTYPE html><html><head><title>t{k}</title><style>p{{}}</style><script>var a='</p>';</script></head><body>"
            f"<header>Site</header><nav><ul>{'<li><a href=x>go</a></li>' * (k + 1)}</ul></nav><!-- <p>no</p> --><div class='ad'>Buy {k}</div>"
            f"<article><h1>Title &amp; {k}</h1><p>First\n  line<p><b>Second</b> <i>line</i> &lt;{k}&gt;"
            f"{'<ul><li>point</ul>' if k % 2 else ''}<p>{prose(k, 30)}<div class='comments'><p>me too</div></article>"
            f"<aside>more</aside><form><input>name</form><footer>&copy; {k}</footer>"
        )

    found = articles(spark, [(k, f"http://A.example/{k}", page(k)) for k in range(6)])
    for k, text in found.items():
        points = ["point"] if k % 2 else []
        assert text.split("\n") == [f"Title & {k}", "First line", f"Second line <{k}>", *points, prose(k, 30)]


def test_site_without_an_article_element(spark):
    def page(k):
        return (
            f"<body><div id=top>Welcome to our site</div><div class='sidebar'>{prose(k + 90, 20)}</div>"
            f"<div class=content><h2>Head {k}</h2><p>{prose(k, 80)}</p><p>{prose(k + 20, 60)}</p></div><div class=footer>All rights</div></body>"
        )

    found = articles(spark, [(k, "https://b.example/", page(k)) for k in range(5)])
    assert found == {k: f"Head {k}\n{prose(k, 80)}\n{prose(k + 20, 60)}" for k in range(5)}


def test_headline_and_lead_beside_the_body_stay(spark):
    layouts = {
        "main": "<main><h1>{0}</h1><article><p>{1}</article></main>",
        "post": "<div class=post><h1>{0}</h1><p>Lead {0}</p><div class=text><p>{1}</div></div>",
        "beside": "<div class=page><header><h1>{0}</h1></header><article><p>{1}</article></div>",
    }
    rows = [(10 * at + k, f"http://{site}.example/", f"<header>Site</header><nav>go</nav>{page.format(f'Title {k}', prose(k, 90))}<footer>end</footer>")
            for at, (site, page) in enumerate(layouts.items()) for k in range(4)]
    leads = ["", "Lead Title {}\n", ""]
    assert articles(spark, rows) == {10 * at + k: f"Title {k}\n{lead.format(k)}{prose(k, 90)}" for at, lead in enumerate(leads) for k in range(4)}


def test_sections_with_ids_stay_and_wrappers_keep_their_size(spark):
    def page(k):
        return (
            f"<body><div id=site-nav>Menu {k}</div><article><h1 id='title-{k}'>Title {k}</h1><h2 id='related-work'>Related work</h2>"
            f"<section id='search-algorithms'><p>{prose(k, 40)}</section><h2 id='social-impact-{prose(k, 2)}'>Impact</h2><div id=search class=section>{prose(k + 50, 30)}</div>"
            f"<div id='comments'>me too {k}</div></article><div id='footer'>end {k}</div>"
        )

    pages = [page(k) for k in range(40)]
    found = articles(spark, [(k, "https://e.example/", page) for k, page in enumerate(pages)])
    assert found == {k: f"Title {k}\nRelated work\n{prose(k, 40)}\nImpact\n{prose(k + 50, 30)}" for k in range(40)}
    few, many = Wrapper.of(parse(pages[0])), Wrapper.of(parse(pages[0]))
    for at, own in enumerate(pages[1:]):
        many.align(Wrapper.of(parse(own)))
        if at < 3:
            few.align(Wrapper.of(parse(own)))
    assert few.expression() == many.expression()


def test_odd_pages(spark):
    rows = [
        (1, None, None),
        (2, "no url", ""),
        (3, "http://c.example", "plain text only"),
        (4, "http://c.example", "<p>a</p></div></p>< b <p>c"),
        (5, None, "<article>" + "<div>" * 5_000 + "deep"),
        (6, "http://d.example", "<article><p>same</p></article>"),
        (6, "http://d.example", "<article><p>same</p></article>"),
    ]
    assert articles(spark, rows) == {1: "", 2: "", 3: "plain text only", 4: "a\n< b\nc", 5: "deep", 6: "same"}
    assert articles(spark, []) == {}


def test_wrapper_widens_into_optional_and_repeated_groups():
    pages = [
        "<article><h1>a</h1><p>x<p>y</article><footer>same</footer>",
        "<article><h1>b</h1><p>z<ul><li>1</ul><p>w</article><footer>same</footer>",
        "<article><h1>c</h1><p>z</article><hr><footer>same</footer>",
    ]
    wrapper = Wrapper.of(parse(pages[0]))
    for page in pages[1:]:
        wrapper.align(Wrapper.of(parse(page)))
    assert wrapper.expression() == "<html><article><h1>(.*)</h1>((<p>(.*)</p>)+(<ul><li>text</li></ul>)?)+</article>(<hr></hr>)?<footer>text</footer></html>"
    assert Wrapper.from_row(wrapper.to_row()) == wrapper
