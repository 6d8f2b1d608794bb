"""Tests for HTML main text extraction. All pages, articles and user comments are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_documents_df
from tests.support.compare import assert_same_rows, collect_rows
from tripflow.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    find_consensus_paths,
)

SCHEMA = "page_id long, url string, html string"
FIRST = "The river rose by two metres overnight."
SECOND = "By noon the lower town had been cleared of people."
BODY = f"<h1>Flood</h1><p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"Flood\n{FIRST}\n{SECOND}"
USER_COMMENTS_HTML = (
    "<p>I was there and can say that it was all much worse than they write here.</p>"
    * 6
)
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)


@pytest.mark.parametrize(
    "html",
    [
        f'<title>T</title><script>var a="</p>";</script><nav>{MENU_HTML}</nav><div class=ad>Buy</div>'
        f"<article>{BODY}</article><footer>c</footer>",
        f'<div id="top">{MENU_HTML}</div><div class="c1 has-sidebar">{BODY}<div class="sidebarLeft">{USER_COMMENTS_HTML}</div></div>',
        f'<main><article>{BODY}<section id="comments"><article>{USER_COMMENTS_HTML}</article></section></article>'
        f"<aside>{USER_COMMENTS_HTML}</aside></main>",
        f'<form id="all"><header><h1>Site</h1></header><div class="post comments-open">{BODY}<form>Sign up</form>',
        "<article><header><h1>Flood</h1><p>By staff</p></header>"
        f"<section><p>{FIRST}</section><section><p>{SECOND}</section></article>",
        f'<div role="dialog">{USER_COMMENTS_HTML}</div><h1>Flood</h1><div><p>{FIRST}<p hidden>x<p>{SECOND}<button>Share</button>',
        f"<table><tr><td>{MENU_HTML}<td>{BODY}<!-- <p>old</p> --></table>",
        '<div class="page"><h1>Flood</h1><p style="display: none">x</p>'
        f'<div class="a"><p>{FIRST}</p></div><div class="a"><p>{SECOND}</p></div></div>',
        BODY.replace("<h1>", '<h1 class="post-header">'),
        f'<header><h1>Site</h1></header><article class="post comments-open">{BODY.replace("h1", "h2")}</article>',
        f'<form id="all">{MENU_HTML}<div>{BODY.replace("h1", "h2")}</div></form>',
        f'<article><h2 id="social-impact">Flood</h2><p><a id="ad-hoc">{FIRST}</a><section id="discussion"><p>{SECOND}',
        f'<article>{BODY}<section id="discussion">{USER_COMMENTS_HTML}<form>Your reply</form></section></article>',
        f"<article><section><header><h2>Flood</h2>Monday</header><p>{FIRST}</p><p>{SECOND}</p></section></article>",
        f'<h1>Flood</h1><div class="intro"><p>{FIRST}</p></div><div class="rest"><p>{SECOND}</p></div>',
        f'<article>{BODY}<span class="cookie-notice">We use cookies.</span></article>',
        f'<div class="x">{BODY}</div><div class="comments"><h2>Replies</h2>{USER_COMMENTS_HTML}</div>',
        f"<article>{MENU_HTML}{BODY}</article>",
        f'<div class="x1"><p>We use cookies.</p></div><div class="x2">{BODY.replace("h1", "h2")}</div>',
        f'<div class="post">{BODY}</div><div class="content">Loading</div>',
    ],
)
def test_removes_boilerplate(html):
    assert extract_page_text(html)[0] == TEXT


def test_preserves_citation_links_and_split_article_sections():
    citations_html = '<ul><li><a href="//a.example">Water levels</a><li><a href="//b.example">Town report</a></ul>'
    assert (
        extract_page_text(f"{MENU_HTML}<article>{BODY}{citations_html}</article>")[0]
        == f"{TEXT}\nWater levels\nTown report"
    )
    short_html = f"<p>{FIRST}</p>"
    long_html = f"<p>{SECOND}</p>" * 9
    split_html = f'<h1>Flood</h1><p>By staff</p><div class="u">{short_html}</div><div class="v">{long_html}</div><div>Thanks.</div>'
    assert extract_page_text(split_html)[0] == "\n".join(
        ["Flood", FIRST, *[SECOND] * 9]
    )
    split_html = (
        f'<div class="intro">{long_html}</div><div class="rest">{short_html}</div>'
    )
    assert extract_page_text(split_html)[0] == "\n".join([*[SECOND] * 9, FIRST])


def test_multi_template_host_consensus_matches_reference_vote(spark):
    templates = [
        f'<div class="content">{BODY}</div><div class="q"><p>Thanks.</p></div>',
        f'<article>{BODY}</article><div class="content">Loading</div>',
        f'<article>{BODY}</article><div class="content"><p>{SECOND} {SECOND}</p></div>',
        f'<div class="content">{BODY}</div><div class="q">{USER_COMMENTS_HTML}</div>',
    ]
    template_counts = {
        "a": [6, 4, 0, 0],
        "b": [9, 1, 1, 2],
        "c": [1, 5, 2, 0],
        "d": [0, 1, 0, 0],
    }
    pages = [
        (host, html)
        for host in template_counts
        for html, count in zip(templates, template_counts[host])
        for _ in range(count)
    ]
    paths_by_host = {}
    for host in template_counts:
        votes = Counter(
            extract_page_text(html)[1] for page_host, html in pages if page_host == host
        )
        eligible_paths = (
            path for path in votes if votes[path] >= max(2, votes.total() / 5)
        )
        paths_by_host[host] = sorted(
            eligible_paths, key=lambda path: (-votes[path], path)
        )
    pages_df = create_documents_df(
        spark,
        [
            (page_id, f"//{host}/{page_id}", html)
            for page_id, (host, html) in enumerate(pages)
        ],
        SCHEMA,
    )
    assert dict(collect_rows(find_consensus_paths(pages_df))) == {
        host: paths for host, paths in paths_by_host.items() if paths
    }
    expected = [
        (page_id, TEXT, *extract_page_text(html, paths_by_host[host])[1:])
        for page_id, (host, html) in enumerate(pages)
    ]
    assert_same_rows(extract_main_text(pages_df).drop("url"), expected)


def test_handles_entities_whitespace_and_unclosed_tags():
    html = '<article><p> a &amp;amp;\n\t<b>b&#233;<br><p>1 < 2 &lt;i&gt; <a href="x>y">li</a>nk'
    assert (
        extract_page_text(html + "<ul><li>one<li>two</ul><div")[0]
        == "a &amp; bé\n1 < 2 <i> link\none\ntwo"
    )


@given(
    st.lists(
        st.sampled_from(
            "< > / ! - = \" ' & #1 ; x p div td tr li h1 a script svg article class=ad".split()
            + [" "]
        ),
        max_size=60,
    )
)
@settings(deadline=None, max_examples=500)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_page_text("".join(fragments))[0]
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


@pytest.mark.parametrize(
    "broken", ["<div>", "<a x='", "<script ", "<!--", "</b>", "<b>", "&#9", "<p></div>"]
)
def test_long_malformed_markup_parses_in_linear_time(broken):
    assert extract_page_text(f"<p>kept</p>{broken * 50_000}")[0].startswith("kept")


def test_host_consensus_overrides_page_heuristic(spark):
    def make_page(page_id: int, comments_html: str) -> str:
        return f'<div class="x7 item-{page_id}">{BODY}</div><div class="q">{comments_html}</div>'

    rows = [
        (n, f"https://News.example:80/{n}", make_page(n, "<p>Thanks.</p>"))
        for n in range(8)
    ]
    rows += [
        (8, "http://user@news.example/8", make_page(8, USER_COMMENTS_HTML)),
        (9, "//news.example/other", f"<article>{BODY}</article>"),
    ]
    rows += [(10, "https://alone.example/", make_page(10, USER_COMMENTS_HTML))]
    actual = {
        row.page_id: row
        for row in extract_main_text(create_documents_df(spark, rows, SCHEMA)).collect()
    }
    assert [(actual[n].text, actual[n].by_consensus) for n in range(10)] == [
        (TEXT, True)
    ] * 9 + [(TEXT, False)]
    assert actual[8].path == "body>div.item-8.x7"
    assert "much worse" in actual[10].text
    assert not actual[10].by_consensus


def test_consensus_preserves_class_digits_that_distinguish_containers(spark):
    rows = [
        (
            n,
            f"//h/{n}",
            f'<div class="c1">Notice</div><div class="c2">{BODY}</div><div class="c3">{comments_html}</div>',
        )
        for n, comments_html in enumerate(
            ["", "Thanks.", "<p>So sad.</p>", "", "", USER_COMMENTS_HTML]
        )
    ]
    result_df = extract_main_text(create_documents_df(spark, rows, SCHEMA)).select(
        "text", "path"
    )
    assert collect_rows(result_df) == [(TEXT, "body>div.c2")] * 6


def test_handles_nulls_duplicates_ties_long_pages_and_empty_input(spark):
    tied_html = (
        '<article class="b"><p>bb</p></article><article class="a"><p>aa</p></article>'
    )
    long_html = f"<p>{FIRST}</p>" * 40_000
    rows = [
        (1, None, BODY),
        (None, "junk", None),
        (2, "//h", ""),
        (3, "//h", "<nav>x</nav>"),
        (4, "//l", long_html),
        *[(5, "//t", tied_html)] * 2,
    ]
    expected_texts = [TEXT, "", "", "", "\n".join([FIRST] * 40_000), "aa", "aa"]
    result_df = extract_main_text(create_documents_df(spark, rows, SCHEMA)).select(
        "page_id", "url", "text"
    )
    assert_same_rows(
        result_df,
        [(page_id, url, text) for (page_id, url, _), text in zip(rows, expected_texts)],
    )
    assert collect_rows(extract_main_text(create_documents_df(spark, [], SCHEMA))) == []
