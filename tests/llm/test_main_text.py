"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)
from tests.support import rows
from threatflow.llm.main_text import extract_main_text, select_host_paths
from threatflow.llm.page_layout import Page

ARTICLE_HTML = (
    "<h1>Title</h1><p>The first paragraph of the story.</p><p>And its second one.</p>"
)
ARTICLE_TEXT = "Title\nThe first paragraph of the story.\nAnd its second one."
NAV_LINKS_HTML = "".join(f"<li><a href='/{n}'>Another story</a>" for n in range(4))
COMMENTS_HTML = (
    "<p>Somebody had much more to say about this than the author ever did.</p>" * 5
)
HTML_FRAGMENTS = "<div> </div> <p </p> <li> <td> <a </a> <nav> <!-- > ' = x &".split()
H2_ARTICLE_HTML = ARTICLE_HTML.replace("h1", "h2")
SECTION_IDS = {
    "div": "side-effects related-work binary-search",
    "section": "side-effects related-work binary-search discussion informed-consent",
}

EXPECTED_TEXT_BY_PAGE = {
    f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>c": ARTICLE_TEXT,
    f"<div class='cookieNotice'>Accept</div><div class=post>{ARTICLE_HTML}</div><div id=sidebar>x": ARTICLE_TEXT,
    f"<main><article>{ARTICLE_HTML}<section class=comments>{COMMENTS_HTML}</section></article></main>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<div class='ad-slot'>Buy</div><form>Mail <button>Go</button></form>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<ul>{NAV_LINKS_HTML}</ul><aside>More</aside><p hidden>x<p style='display:none'>": ARTICLE_TEXT,
    f"<form><div class='has-sidebar'>{ARTICLE_HTML}</div><div role=navigation>Home</div></form>": ARTICLE_TEXT,
    f"<div class='sidebar-layout'><main>{ARTICLE_HTML}</main></div>": ARTICLE_TEXT,
    f"<div><div>We use cookies.</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML[:150]}</div></div>": ARTICLE_TEXT,
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Some words on the side</table>": ARTICLE_TEXT,
    "<div><div><h1>Title</h1></div><div><div class=entry>"
    + ARTICLE_HTML[14:]: ARTICLE_TEXT,
    f"<article><h2>Title</h2><div class=content>{ARTICLE_HTML[14:]}</div></article>Imprint": ARTICLE_TEXT,
    f"<nav>Never closed<article>{ARTICLE_HTML}</article>": ARTICLE_TEXT,
    f"<title><p>t</title><script>'</p>'</SCRIPT><style>p{{}}</style><!-- <p>c -->{ARTICLE_HTML}": ARTICLE_TEXT,
    "<article><header><h1>Kept</h1></header><p>a<span class=ad>b</span> c": "Kept\na c",
    "<p>a &amp;lt; b&#33;&nbsp;\n\t un<b>brok<i>en</b> <a href=/>c</a>": "a &lt; b! unbroken c",
    "<p><b>one<br><p>two<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>": "one\ntwo\na\nb\nc\nd",
    "<p title='a > b'>same</p><p>same</p><p>1 < 2": "same\nsame\n1 < 2",
    f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>Only boilerplate</footer>": "",
    f"<div id=content><header><h1>Site</h1>Our motto</header><div>{ARTICLE_HTML}</div></div>": ARTICLE_TEXT,
    "<h2 id=related>a</h2><pre><i class=comment>b</i></pre><h3 class=comments-title>c": "a\nb",
    f"&#{'0' * 5_000}65;&#{'9' * 5_000};": "A\N{REPLACEMENT CHARACTER}",
    f"<article class='post comments-open'>{ARTICLE_HTML}</article>": ARTICLE_TEXT,
    f"<div class='post topic-social-media share-enabled'>{ARTICLE_HTML}</div>Imprint": ARTICLE_TEXT,
    f"<div class=content-sidebar-wrap><div>{H2_ARTICLE_HTML}</div><div class=sidebar>x</div></div>": ARTICLE_TEXT,
    f"<div class=content-sidebar-wrap><article>{H2_ARTICLE_HTML}</article></div><p>Imprint": ARTICLE_TEXT,
    f"<div class=nav-closed><div class=ads-enabled>{H2_ARTICLE_HTML}</div></div>": ARTICLE_TEXT,
    f"<div>{ARTICLE_HTML}</div><div class=sidebar-content>About us and our long history.</div>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<section><article>{COMMENTS_HTML}</article><article>Me too</article>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<div class=acme-comments>{COMMENTS_HTML}</div><div id=acme-ad-2>Buy": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<div class=acme-share>Tell <a href=/>your friends</a></div>": ARTICLE_TEXT,
    f"<article><h1>Title</h1><article>{ARTICLE_HTML[14:]}</article></article>": ARTICLE_TEXT,
    **{
        f"<article>{ARTICLE_HTML}<{tag} id={name}><h2>More</h2><p>Kept.</{tag}>": f"{ARTICLE_TEXT}\nMore\nKept."
        for tag, names in SECTION_IDS.items()
        for name in names.split()
    },
    "<p>closed at <span class=share-price>42 dollars</span> today": "closed at 42 dollars today",
    "<p>a <em class=related>b</em> <span class=cookie-name>c</span>": "a b c",
    "plain text": "plain text",
    "<p>cut off <a href='": "cut off",
    "": "",
}


def extract_single_page_text(html):
    page = Page(html)
    return page.text(page.container())


def test_extracts_main_text_from_single_pages():
    assert {
        html: extract_single_page_text(html) for html in EXPECTED_TEXT_BY_PAGE
    } == EXPECTED_TEXT_BY_PAGE


def test_extracts_full_article_split_across_containers():
    parts = (
        f"<div class=part>{COMMENTS_HTML}</div><div class=part><p>The end.</p></div>"
    )
    text = extract_single_page_text(
        f"<div class=a1>Site</div><div class=a2><h1>Title</h1>{parts}</div>"
    )
    assert text.startswith("Title\nSomebody") and text.endswith("did.\nThe end.")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_single_page_text(" ".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_fully_parses_deeply_nested_and_adversarial_pages():
    size = 30_000
    for prefix in (
        "<div>" * size,
        "<b>" * size + "</i>" * size,
        "<a " + "b= " * size + ">",
    ):
        page = Page(f"{prefix}last")
        assert page.text(page.container(["no such path"])) == "last"


def make_templated_page(page_id, article, comments):
    return (
        f"<div class=w><div class='k{page_id} x'><p>{article}</p></div></div>"
        f"<div class=v><div class=q><p>{comments}</p></div></div>"
    )


def test_host_paths_select_article_over_longer_comments(spark):
    long_text = "many words " * 20
    comment_heavy_html = make_templated_page(99, "Short.", "talk " * 99)
    pages = [
        (n, f"https://a.test/{n}", make_templated_page(n, long_text, "Nice."))
        for n in range(5)
    ]
    pages += [
        (n, "https://a.test/other", f"<article>{ARTICLE_HTML}</article>")
        for n in (5, 6)
    ]
    pages += [
        (7, "HTTP://me@A.test:80/", comment_heavy_html),
        (8, "https://b.test/", comment_heavy_html),
    ]
    pages = table(spark, "pages", pages)
    assert rows(select_host_paths(pages)) == [
        ("a.test", ["body>div.w>div.k#", "body>article"])
    ]
    texts = [text for _, text in rows(extract_main_text(pages), "page_id", "text")]
    assert texts == [long_text.strip()] * 5 + [ARTICLE_TEXT] * 2 + [
        "Short.",
        ("talk " * 99).strip(),
    ]


def test_host_path_overrides_ambiguous_but_not_definite_boilerplate_class():
    for classes, expected in (
        ("box comments-open", "Short."),
        ("box comments", "About us."),
    ):
        html = f"<div class='{classes}'>Short.</div><div>About us.</div>"
        page = Page(html, ["body>div.box"])
        assert page.text(page.container(["body>div.box"])) == expected
        assert extract_single_page_text(html) == "About us."


def test_paths_distinguish_distant_ancestors_and_ties_select_first_match():
    def make_nested_html(class_name, text):
        return f"<div class={class_name}>{'<div>' * 9}{text}{'</div>' * 10}"

    host_paths = Page(make_nested_html("b", "Story")).container().paths()
    page = Page(make_nested_html("a", "First") + make_nested_html("b", "Other"))
    assert page.text(page.container(host_paths)) == "Other"
    tied_page = Page("<div class='box a'>First</div><div class='box b'>Other</div>")
    assert tied_page.text(tied_page.container(["body>div.box"])) == "First"


def test_host_path_selection_matches_python_reference(spark):
    rng = random.Random(1)
    pages = []
    votes_by_host = defaultdict(Counter)
    for page_id in range(300):
        host, class_name = (
            f"h{rng.randrange(12)}.test",
            rng.choices("abcdef", [9, 5, 2, 2, 1, 1])[0],
        )
        pages.append(
            (
                page_id,
                f"//{host}/",
                f"<div class={class_name}>{ARTICLE_HTML}</div><p>Imprint",
            )
        )
        votes_by_host[host][class_name] += 1
    expected = {
        host: [
            path
            for class_name, count in sorted(
                votes.items(), key=lambda item: (-item[1], item[0])
            )
            if count >= max(2, 0.1 * votes.total())
            for path in (f"body>div[{class_name}]", f"body>div.{class_name}")
        ]
        for host, votes in votes_by_host.items()
    }
    assert dict(rows(select_host_paths(table(spark, "pages", pages)))) == expected
    assert (
        rows(extract_main_text(table(spark, "pages", pages)), "text")
        == [(ARTICLE_TEXT,)] * 300
    )


def make_two_column_page(page_id, article, sidebar, classes):
    article_class, sidebar_class = classes
    return (
        f"<div class='row page-{1_000 + page_id}'><div class='{sidebar_class}'><p>{sidebar}</p></div>"
        f"<div class='{article_class}'><p>{article}</p></div></div>"
    )


def test_host_paths_distinguish_columns_by_numeric_suffix_or_secondary_class(spark):
    layouts = {"grid.test": ("col-8", "col-4"), "boxes.test": ("box wide", "box slim")}
    articles = [("many words " * 20).strip()] * 4 + ["Short.", ""]
    sidebar = "About us and our long history."
    pages = [
        (
            page_id,
            f"https://{host}/",
            make_two_column_page(page_id, article, sidebar, classes),
        )
        for host, classes in layouts.items()
        for page_id, article in enumerate(articles)
    ]
    extracted = extract_main_text(table(spark, "pages", pages))
    assert rows(extracted, "page_id", "text") == sorted([*enumerate(articles)] * 2)


def test_empty_article_falls_back_only_to_other_host_paths():
    page = Page(
        "<div class=a></div><div class=b>Second template</div><div class=c>About us</div>"
    )
    assert page.text(page.container(["body>div.a"])) == ""
    assert page.text(page.container(["body>div.a", "body>div.b"])) == "Second template"


@pytest.mark.parametrize("url", [None, "https://a.test/"])
def test_handles_edge_cases_duplicates_conflicting_columns_and_empty_input(spark, url):
    long_html = "<p>\N{PILE OF POO}" * 100_000
    records = [
        (None, url, None),
        (1, url, ""),
        (2, url, ARTICLE_HTML),
        (2, url, ARTICLE_HTML),
        (3, url, long_html),
    ]
    pages = add_conflicting_columns(table(spark, "pages", records), "text", "n_chars")
    extracted = extract_main_text(pages)
    expected_lengths = [
        (None, 0),
        (1, 0),
        (2, len(ARTICLE_TEXT)),
        (2, len(ARTICLE_TEXT)),
        (3, 199_999),
    ]
    assert rows(extracted, "page_id", "n_chars") == expected_lengths
    assert_conflicting_columns_preserved(extracted)
    assert extract_main_text(pages.limit(0)).isEmpty()
