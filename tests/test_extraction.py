"""Tests for HTML asset extraction. All pages are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import html
import random
from html.entities import html5

from pyspark.sql.functions import col

from tests.support import T, make_df, rows, sha256_hex, view
from threatflow.functions import markup
from threatflow.operators import dimensions, extraction

WHITESPACE = "\t\n\f\r "
RAW_TEXT_TAGS = ("style", "title", "textarea", "iframe", "xmp", "noembed", "noframes")

EXPECTED_ASSETS_BY_PAGE = {
    '<IMG SRC="a.png"><Script Src=b.js></sCRIPT>': ["a.png", "b.js"],
    "<img src=a.png/><img/src='b.png'/><img alt='x'src=c>": ["a.png/", "b.png", "c"],
    '<img alt="a > b"\n src = " a.png\n">': ["a.png"],
    '<img data-src="lazy" alt=" src=decoy " src="a" src="second">': ["a"],
    '<img src src="second"><img src=""><img><img src=" ">': [],
    '<img src="it\'s"><img src=\'say "x"\'><img src=a"b>': ["it's", 'say "x"', 'a"b'],
    '<img src="a?x=1&amp;y=2&copy=3&amp;amp;">': ["a?x=1&y=2&copy=3&amp;"],
    '<img src="&#32;a&#x20;">': ["a"],
    "<!-- <img src=a> --><!--><img src=b><!-- --!><img src=c><!-- <img src=d>": [
        "b",
        "c",
    ],
    "<style>/* <img src=a> */</style ><img src=b><style><img src=c>": ["b"],
    '<a title="<img src=a>"><imgx src=b><scripts>c</scripts>1 < 2 <<img src=d>': ["d"],
    "<script> write('<img src=a>&amp;') </script>": ["write('<img src=a>&amp;')"],
    "<script src=a>body</script><script src=''>kept</script><script> </script>": [
        "a",
        "kept",
    ],
    "<script src=a /><img src=hidden></script>": ["a"],
    "<script>a</scripty>b</script\n><script>never closed <img src=a>": [
        "a</scripty>b",
        "never closed <img src=a>",
    ],
    "<script><!--<script>a</script>--></script><img src=b>": [
        "<!--<script>a</script>-->",
        "b",
    ],
    "<script>\xa0wide\xa0</script>": ["\xa0wide\xa0"],
    '<img src=a><img alt="never closed><img src=b>': ["a"],
    "<img src=a": [],
    "<script>a\r\nb\rc\n\rd</script><img src='e\r\nf&#13;g'>": [
        "a\nb\nc\n\nd",
        "e\nf\rg",
    ],
    "<noscript><img src=a></noscript><titles><img src=b><title/><img src=c>": [
        "a",
        "b",
    ],
    "<img src=a><plaintext></plaintext><img src=b>": ["a"],
    **{
        f"<{name}>{decoy}</{name.upper()} ><script src=x></script>": ["x"]
        for name in RAW_TEXT_TAGS
        for decoy in (
            "<!--",
            "<style>",
            '<a b="',
            "<img src=a>",
            "<script>",
            f"</{name}s><!--",
        )
    },
    '{"not": "html"}': [],
    "": [],
    None: [],
}


def extract_asset_refs(spark, pages):
    records = (
        {"page": page_index, "html": page} for page_index, page in enumerate(pages)
    )
    assets_df = extraction.extract_assets(
        make_df(spark, {"page": "int", "html": "string"}, records)
    )
    refs = [[] for _ in pages]
    for page_index, ref in rows(assets_df, "page", "asset_ref"):
        refs[page_index].append(ref)
    return refs


def test_extraction_follows_html5_tokenization_rules(spark):
    assert dict(
        zip(EXPECTED_ASSETS_BY_PAGE, extract_asset_refs(spark, EXPECTED_ASSETS_BY_PAGE))
    ) == {p: sorted(r) for p, r in EXPECTED_ASSETS_BY_PAGE.items()}


def skip_characters(page, position, characters, inside=True):
    while position < len(page) and (page[position] in characters) == inside:
        position += 1
    return position


def is_tag_start(page, position, prefix):
    end = position + len(prefix)
    return page[position:end].lower() == prefix and page[end : end + 1] in list(
        WHITESPACE + "/>"
    )


def read_attributes(page, position):
    attributes = {}
    while (position := skip_characters(page, position, WHITESPACE + "/")) < len(
        page
    ) and page[position] != ">":
        end = skip_characters(page, position + 1, WHITESPACE + "/>=", inside=False)
        name = page[position:end].lower()
        value = ""
        position = skip_characters(page, end, WHITESPACE)
        if page[position : position + 1] == "=":
            start = skip_characters(page, position + 1, WHITESPACE)
            quoted = page[start : start + 1] in ("'", '"')
            end = skip_characters(
                page,
                start + quoted,
                page[start] if quoted else WHITESPACE + ">",
                inside=False,
            )
            value = page[start + quoted : end]
            position = end + quoted
        attributes.setdefault(name, value)
    return attributes, position


def find_raw_text_end(page, start, tag_name):
    escape_depth = 0
    for position in range(start, len(page)):
        if is_tag_start(page, position, f"</{tag_name}"):
            if escape_depth < 2:
                return position
            escape_depth = 1
        elif (
            tag_name == "script"
            and escape_depth == 0
            and page.startswith("<!--", position)
        ):
            escape_depth = 1
        elif escape_depth == 1 and is_tag_start(page, position, "<script"):
            escape_depth = 2
        elif page.startswith("-->", position):
            escape_depth = 0
    return len(page)


def reference_scan_assets(page):
    """Return a page's sorted asset refs, scanning character by character. Entities are not decoded."""
    refs, position = [], 0
    while (position := skip_characters(page, position, "<", inside=False) + 1) < len(
        page
    ):
        is_end_tag = page[position] == "/"
        if page.startswith("!--", position):
            comment_ends = (
                page.find("-->", position + 1),
                page.find("--!>", position + 3),
            )
            position = min((end for end in comment_ends if end >= 0), default=len(page))
        elif page[position + is_end_tag : position + is_end_tag + 1].isalpha():
            end = skip_characters(
                page, position + is_end_tag, WHITESPACE + "/>", inside=False
            )
            tag_name, body = page[position:end].lower(), ""
            attributes, position = read_attributes(page, end)
            if position >= len(page) or tag_name == "plaintext":
                break
            if tag_name in ("script", *RAW_TEXT_TAGS):
                end = find_raw_text_end(page, position + 1, tag_name)
                body, position = page[position + 1 : end], end
            if tag_name in ("img", "script"):
                refs.append(
                    attributes.get("src", "").strip(WHITESPACE)
                    or body.strip(WHITESPACE)
                )
        elif page[position] in "!?/":
            position = skip_characters(page, position, ">", inside=False)
    return sorted(filter(None, refs))


def test_extraction_matches_reference_scanner_on_fuzzed_html(spark):
    fragments = [
        *(
            "<img",
            "<IMG ",
            "<img src=",
            "<script",
            "<script>",
            "</script",
            "</SCRIPT>",
            "<style>",
        ),
        *(
            "</style>",
            "<a ",
            "</a",
            "<!--",
            "-->",
            "--!>",
            "<!",
            "<?",
            "</",
            " src",
            " SRC=",
            "=",
        ),
        *("<", ">", ">", ">", '"', "'", " ", "\n", "/", "-", "x", "y.png"),
        *("<title>", "</title>"),
    ]
    rng = random.Random(1)
    pages = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(25_000)
    ]
    expected = [reference_scan_assets(page) for page in pages]
    assert sum(map(len, expected)) > 5_000
    for page, actual_refs, expected_refs in zip(
        pages, extract_asset_refs(spark, pages), expected
    ):
        assert actual_refs == expected_refs, page


def test_decodes_all_named_entities_and_numeric_edge_cases(spark):
    expected = {f"a&{name}/b": f"a{text}/b" for name, text in html5.items()}
    for code_point in (
        0,
        9,
        65,
        0x80,
        0x81,
        0x9F,
        0xE9,
        0xD800,
        0xFEFF,
        0x1F600,
        0x110000,
        10**30,
    ):
        for encoded in (
            f"&#{code_point};",
            f"&#00{code_point}z",
            f"&#X{code_point:x};",
        ):
            expected[encoded] = html.unescape(encoded)
    for literal in (
        "&",
        "&&;",
        "&#",
        "&#;",
        "&#x;",
        "&nosuch;",
        "&ampx",
        "&amp=",
        "&notit;",
    ):
        expected[literal] = literal
    df = make_df(spark, {"value": "string"}, ({"value": value} for value in expected))
    assert (
        dict(rows(df.select("value", markup.decode_entities(col("value"))))) == expected
    )


def test_large_adversarial_pages_are_fully_scanned(spark):
    size = 200_000
    fillers = [
        "<p>" * size,
        "<" * size + " ",
        "<a " + "b=c " * size + ">",
        "<a b" + " " * size + ">",
        "<!--" + "-" * size + ">",
        "<style>" + "</" * size + "</style>",
        "<title>" + "<title><!--</titl" * size + "</title>",
        "<xmp></xmp>" * size,
    ]
    body = "<!--" + "<script></script>" * size
    pages = [f"{filler}<img src=last>" for filler in fillers] + [f"<script>{body}"]
    assert extract_asset_refs(spark, pages) == [["last"]] * len(fillers) + [[body]]


def test_relative_urls_are_resolved_against_normalized_domain(dataset):
    page = "".join(
        f"<img src='{src}'>" for src in ("/a", "b/../c", "//h.test/d", "data:,e", "1:f")
    )
    data = dataset(
        raw_domains_views=[view(d, T, html=page) for d in ("http://S.test/p", "", None)]
    )
    actual = rows(
        extraction.asset_sightings(data.views()), "domain", "asset_ref", "asset_id"
    )
    absolute = ["data:,e", "https://h.test/d"]
    relative = ["https://s.test/1:f", "https://s.test/a", "https://s.test/b/../c"]
    assert actual == [
        (domain, url, sha256_hex(url))
        for domain, urls in (
            (None, absolute),
            ("", absolute),
            ("s.test", absolute + relative),
        )
        for url in urls
    ]


def test_assets_are_deduplicated_across_domains_except_relative_urls(dataset):
    page = """<img src="/logo.png"><img src="https://pics.test/banner.jpg">
        <script src="https://cdn.test/lib.js"></script><script>form.send(elsewhere)</script>"""
    viewed_domains = ("b.test", "a.test", "a.test")
    data = dataset(
        raw_domains_views=[view(domain, T, html=page) for domain in viewed_domains]
    )
    both_domains = ["a.test", "b.test"]
    deduped_df = dimensions.dedupe_assets(data.tallies())
    assert rows(deduped_df, "asset_ref", "is_inline", "domains", "sightings") == [
        ("form.send(elsewhere)", True, both_domains, 3),
        ("https://a.test/logo.png", None, ["a.test"], 2),
        ("https://b.test/logo.png", None, ["b.test"], 1),
        ("https://cdn.test/lib.js", False, both_domains, 3),
        ("https://pics.test/banner.jpg", None, both_domains, 3),
    ]
