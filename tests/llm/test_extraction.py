"""Tests for main text extraction. All pages, URLs and user comments here are synthetic."""

import html
import re
import time

import pytest

from staywatch.llm.extraction import extract_main_text, learn_content_paths
from staywatch.llm.markup import ParsedPage
from staywatch.session import create_small_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)

SCHEMA = "url string, html string"
ARTICLE_TEXT = random_text(0, 40)

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just text, 1 < 2": "just text, 1 < 2",
    "<nav>menu</nav><article> </article><footer>small print</footer>": "",
    "<p>a&amp;b &lt;p&gt; &#233;&#x65E5;&nbsp;\n x<br>y</p><P>in<i>line</i> <a href='/'>link</a>": (
        "a&b <p> é日 x y\n\ninline link"
    ),
    '<title>t</title><style>p{}</style><script>a="</p>"</SCRIPT><!-- <p>no --><p title="a>b">yes<b': "yes",
    "<article><h1>Head</h1><p><b>one<br><p>two<ul><li>three<li>four</ul>five</i></div></article>": (
        "Head\n\none\n\ntwo\n\nthree\n\nfour\n\nfive"
    ),
    "<article><table><tr><td>a<td>b<tr><td>c</table><p>a<p>a</article>": "a\n\nb\n\nc\n\na\n\na",
    f"""<body class="sidebar"><header><h1>Site</h1></header><div id="cookieNotice">{ARTICLE_TEXT}</div>
    <div class="page has-sidebar"><article><header><h1>Head</h1></header><div class="text"><p>{ARTICLE_TEXT}</p>
    <div class="ad-300">buy</div><p>more<span class="ad">buy</span> text</p><p hidden>secret</p><aside>also</aside>
    <div><a href="/1">other story</a> | <a href="/2">one more story</a></div><form>sign up</form></div>
    <section class="comments"><article>{ARTICLE_TEXT} {ARTICLE_TEXT}</article></section></article>
    <div role="complementary">{ARTICLE_TEXT}</div></div>""": f"Head\n\n{ARTICLE_TEXT}\n\nmore text",
    f"<body><div><h1>Head</h1><div><p>{ARTICLE_TEXT}</div></div><div>unmarked</div>": f"Head\n\n{ARTICLE_TEXT}",
    f"""<body><div class="c1">{ARTICLE_TEXT[:60]}</div><div class="c2"><h1>Head</h1><div class="c3"><p>{ARTICLE_TEXT}<p>end
    <ul><li><a href="/1">next story</a></ul></div><div class="c4">{f"<div>{ARTICLE_TEXT[:99]}</div>" * 4}</div></div>""": (
        f"Head\n\n{ARTICLE_TEXT}\n\nend"
    ),
    f'<div class="col-8 comments-open">{ARTICLE_TEXT}</div><div class="col-4">{ARTICLE_TEXT[:99]}</div>': ARTICLE_TEXT,
    f"<form><nav>menu</nav><div><h1>Head</h1><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div><footer>small print</footer></form>": (
        f"Head\n\n{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}"
    ),
    f"""<body><a href="#top">skip</a><div class="content-sidebar-wrap"><article><h1>Head</h1><p>{ARTICLE_TEXT} {ARTICLE_TEXT}
    </article><div class="sidebar">{ARTICLE_TEXT}</div></div>""": f"Head\n\n{ARTICLE_TEXT} {ARTICLE_TEXT}",
    f"<article>short</article><form><h1>Sign up</h1><p>{ARTICLE_TEXT} {ARTICLE_TEXT}</form>": "short",
    f'<div class="cookie-wrapper"><h1>Cookies</h1><p>{ARTICLE_TEXT} {ARTICLE_TEXT}</div>': "",
    f"<aside><form><h1>Sign up</h1><p>{ARTICLE_TEXT} {ARTICLE_TEXT}</form></aside>": "",
    f"<form><main><p>{ARTICLE_TEXT}</p></main>sign up</form>": ARTICLE_TEXT,
    f"<div><section>{ARTICLE_TEXT}</section><section>{ARTICLE_TEXT}</section></div><div>unmarked</div>": f"{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}",
    f"{'<div>' * 20_000}{random_text(1, 100_000)}": random_text(1, 100_000),
}


def test_extracts_main_text_from_single_pages(spark):
    pages_df = with_conflicting_columns(
        create_small_df(
            spark, [(None, markup) for markup in SINGLE_PAGE_CASES] * 2, SCHEMA
        ),
        "text",
    )
    rows = extract_main_text(pages_df).collect()
    assert [row.text for row in rows] == [SINGLE_PAGE_CASES[row.html] for row in rows]
    assert len(rows) == 2 * len(SINGLE_PAGE_CASES)
    assert_conflicting_columns_preserved(rows)


def test_host_content_path_takes_precedence_when_comments_are_longer_than_article(
    spark,
):
    def make_page(post_id, article, comments):
        return f'<body><div class="post-{post_id} entry"><p>{article}</div><div class="talk"><p>{comments}</div>'

    comment_heavy_page = make_page(99, "short", ARTICLE_TEXT)
    rows = [
        (f"http://Blog.test/{post_id}", make_page(post_id, ARTICLE_TEXT, "first!"))
        for post_id in range(6)
    ]
    rows += [
        ("http://blog.test/odd", comment_heavy_page),
        ("http://lone.test/", comment_heavy_page),
    ]
    rows += [
        ("http://blog.test/empty", make_page(7, "", "")),
        ("http://blog.test/other", "<main>own layout</main>"),
    ]
    pages_df = create_small_df(spark, rows, SCHEMA)
    assert [tuple(row) for row in learn_content_paths(pages_df).collect()] == [
        ("blog.test", ["body>div.entry.post-#"])
    ]
    text_by_url = {row.url: row.text for row in extract_main_text(pages_df).collect()}
    assert [text_by_url[url] for url, _ in rows] == [
        *[ARTICLE_TEXT] * 6,
        "short",
        ARTICLE_TEXT,
        "",
        "own layout",
    ]


def test_extracts_articles_from_sample_pages(spark, sample_corpus):
    rows = extract_main_text(
        spark.read.parquet(f"{sample_corpus}/pages.parquet")
    ).collect()
    for row in rows:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        ]
        assert row.text == "\n\n".join(filter(None, blocks))


@pytest.mark.parametrize(
    "unit",
    ["<a ", '<a b="', "<!--", "<script>", "<b></p></i>", "<p><b>", "<", "<a b='>"],
)
def test_parses_pathological_html_in_linear_time(unit):
    start = time.process_time()
    ParsedPage(unit * 50_000)
    assert time.process_time() - start < 5
