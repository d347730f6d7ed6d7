"""Test main-text extraction on synthetic sites, and the suffix array against brute force."""

import random
from collections import defaultdict

import pytest

from casetrail.llm.html_blocks import FURNITURE, extract_blocks
from casetrail.llm.html_extraction import extract_main_text
from casetrail.llm.suffix_array import find_covered_positions
from tests.llm.support import prose, add_clashing_columns
from tests.support import assert_same_rows


def extract(spark, rows):
    pages = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(3)
    return extract_main_text(add_clashing_columns(pages)).select("page_id", "text")


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;lt; b&nbsp;\n c&#33;<P>d<b>e</b> <br>f", ["a &lt; b c!", "de f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ('<p title="1 > 0">1 < 2 <img alt=it\'s> ok</p></div></p>', ["1 < 2 ok"]),
        ("<nav>m</nav><div class='top-ad'>b</div><form>f</form>a<footer>z", ["a"]),
        ("<div hidden>h</div><p style='display: none'>i<p>a<button>go</button>", ["a"]),
        (
            "x<article><header>by<h1>T</h1></header>a<div id=comments>c</div></article>y",
            ["T", "a"],
        ),
        (
            "<div id=comments><article>long comment</article></div><main>a</main>x",
            ["a"],
        ),
        ("<body class=nav><div class='post has-sidebar'>a</div><div>x</div>", ["a"]),
        ("<ul><li><a href=/>Home</a><li>see <a href=/>this</a></ul>", ["see this"]),
        ("a<script>never closed", ["a"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000 + "<a " * 50_000, ["deep"]),
    ],
    ids=range(11),
)
def test_parses_markup_leniently(page, expected):
    assert [
        block.text for block in extract_blocks(page) if block.role != FURNITURE
    ] == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<article><pre>x = 1 <span class='token comment'># why</span></pre>",
            ["x = 1 # why"],
        ),
        (
            "<main><h2 id=related-work>Related work</h2>a<h2 class=related>b",
            ["Related work", "a"],
        ),
        (
            "<article><h2><span id=Binary_search>Binary search</span></h2>a",
            ["Binary search", "a"],
        ),
        (
            "<form>x<aside><article>teaser</article></aside><article>a</article>y</form>",
            ["a"],
        ),
        (
            "<div class='page-with-sidebar layout-nav-left'><article>a</article>x</div>",
            ["a"],
        ),
    ],
    ids=[
        "coloured code",
        "heading id",
        "anchor in a heading",
        "page in a form",
        "layout class",
    ],
)
def test_article_text_is_not_classified_as_boilerplate(page, expected):
    assert [
        block.text for block in extract_blocks(page) if block.role != FURNITURE
    ] == expected


def test_covered_positions_match_brute_force(spark, scattered):
    rng = random.Random(0)
    lengths = {token: 1 + token % 4 for token in range(-3, 9)} | {9: 20}
    streams = [rng.choices(list(lengths), k=rng.randrange(14)) for _ in range(40)] + [
        [10] * 40
    ]
    lengths[10] = 5
    substring_index = defaultdict(set)
    for page, tokens in enumerate(streams):
        for end in range(len(tokens) + 1):
            for start in range(end):
                substring_index[tuple(tokens[start:end])].add((page, start))
    expected = defaultdict(set)
    for tokens, occurrences in substring_index.items():
        if (
            sum(map(lengths.get, tokens)) >= 7
            and len({page for page, _ in occurrences}) > 1
        ):
            for page, start in occurrences:
                expected[page].update(range(start, start + len(tokens)))

    rows = [
        (page, tokens, [*map(lengths.get, tokens)])
        for page, tokens in enumerate(streams)
    ]
    tokens_df = spark.createDataFrame(
        rows, "page bigint, tokens array<bigint>, lengths array<int>"
    )
    assert_same_rows(
        find_covered_positions(tokens_df, 7),
        [(p, sorted(positions)) for p, positions in expected.items()],
    )


def test_detects_boilerplate_by_repetition_without_semantic_markup(spark, scattered):
    legal_notice, quote = prose(-1, 20), prose(-2, 20)
    articles = [
        [prose(n, 10), prose(n + 100), *[quote] * (n % 8 == 0)] for n in range(10, 40)
    ]
    articles[5] = articles[4]

    def render_nested_page(n: int, body: str) -> str:
        menu = "".join(f"<li>{item}" for item in ("Start", "News of the day", "Help"))
        return "".join(
            f"<div>{part}</div>"
            for part in (menu, prose(500 + n % 3, 10), body, legal_notice)
        )

    bodies = [
        "".join(f"<p>{paragraph}</p>" for paragraph in article) for article in articles
    ]
    rows = [
        (n, f"http://nested.test/{n}", render_nested_page(n, body))
        for n, body in enumerate(bodies)
    ]
    rows += [
        (n, f"http://FLAT.test/{n}", f"{body}<p>{legal_notice}")
        for n, body in enumerate(bodies)
    ]
    expected = [(n, "\n\n".join(article)) for n, article in enumerate(articles)] * 2
    other_host_page = (99, "http://other.test/", f"<p>{legal_notice}")
    assert_same_rows(
        extract(spark, [*rows, other_host_page]), [*expected, (99, legal_notice)]
    )


def test_removes_site_wide_notice_inside_article_element(spark):
    notice = prose(-1, 20)
    quote = prose(-2, 20)
    story = prose(-3)
    cases = [
        *[("large", [prose(n), notice], [prose(n)]) for n in range(10, 20)],
        *[
            ("large", [notice, prose(n), quote], [prose(n), quote])
            for n in range(20, 30)
        ],
        *[("small", [prose(n), notice], [prose(n), notice]) for n in range(30, 33)],
        *[
            ("copies", [story, f"Print {n}."], [story, f"Print {n}."])
            for n in range(12)
        ],
    ]
    rows = [
        (n, f"http://{host}.test/{n}", f"<article><p>{'<p>'.join(blocks)}</article>")
        for n, (host, blocks, _) in enumerate(cases)
    ]
    expected = [
        (n, "\n\n".join(expected_blocks))
        for n, (_, _, expected_blocks) in enumerate(cases)
    ]
    assert_same_rows(extract(spark, rows), expected)


def test_preserves_text_of_duplicate_and_edge_case_pages(spark):
    text = prose(1)
    paragraphs = [prose(n, 20) for n in range(5000)]
    cases = [
        ((1, None, None), ""),
        ((2, "nowhere", ""), ""),
        ((3, "http://a.test/", "<nav>only a menu</nav>"), ""),
        ((None, None, "plain\ttext"), "plain text"),
        *[((n, "http://b.test/", f"<p>{text}"), text) for n in (4, 4, 5)],
        *[
            ((n, "http://c.test/", f"<aside>{n}</aside><article>{text}"), text)
            for n in (6, 7)
        ],
        ((8, "http://d.test/", "<p>".join(paragraphs)), "\n\n".join(paragraphs)),
    ]
    actual = extract(spark, [page for page, _ in cases])
    assert_same_rows(actual, [(page[0], expected) for page, expected in cases])


def test_empty_input_returns_no_rows(spark):
    assert extract(spark, []).collect() == []
