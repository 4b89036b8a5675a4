"""Test main-text extraction on synthetic HTML pages with known article text."""

import re
from html import unescape
from itertools import product
from random import Random

import pytest

from casecurve.llm.alignment import find_lcs_positions
from casecurve.llm.html_extraction import extract_main_text
from casecurve.llm.html_lines import page_lines
from casecurve.llm.page_differencing import difference
from casecurve.llm.queries import page_texts, read_table
from tests.llm.support import LONG_TEXT, generate_text, with_clashing_columns
from tests.support import assert_rows_equal, make_df

LEGAL_BOILERPLATE = "All rights reserved. " * 40
LAYOUTS = {
    "bare": f"<p>Home</p><p>News and views</p>{{article}}<p>{LEGAL_BOILERPLATE}</p>",
    "semantic": (
        "<header><h1>The Site</h1></header><nav><a href=/>Home</a></nav><main><article>{article}</article>"
        "<section id=comments><article><p>{other}</article></section></main>"
        "<aside>{other}</aside><footer>Legal</footer>"
    ),
    "named": (
        "<div class=cookieBanner>We use cookies</div><div class='page with-sidebar'><div class=post>{article}"
        "<div class=ad-slot>{other}</div></div><div class=sidebar>Popular</div></div><form><p>Sign up</form>"
    ),
    "unnamed": (
        f"<div class=x1><div class=x2><h1>The Site</h1>{LEGAL_BOILERPLATE}</div>"
        "<div class=x3>{article}<div class=x4>Tell a friend</div></div>"
        "<div class=x5><div class=x6><b>A reader</b><p>{other}</div><div class=x6><p>{other}!</div></div></div>"
    ),
    "table": (
        "<table><tr><td colspan=2>Welcome<tr><td><a href=/a>Home</a><br><a href=/b>{other}</a><td>{article}"
        f"<tr><td><b>A reader:</b> {{other}}<tr><td>{LEGAL_BOILERPLATE}</table>"
    ),
    "classless": "<div>Menu</div><div>{article}</div><div><h3>Popular</h3>{other}</div><div><div>{other}</div></div>",
    "nested": (
        "<form><div class=a>{article}<div class=b><p>Advertisement<p>{other}</div>"
        "<div class=c><h3>Your views</h3><div class=d>{other}</div></div></div></form>"
    ),
}


def blocks(seed):
    return [
        " ".join(generate_text(seed * 10 + n, 6 if n == 0 else 20 * n).split())
        for n in range(4)
    ]


def render_page(layout, article, seed):
    markup = f"<h1>{article[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in article[1:]
    )
    return LAYOUTS[layout].format(article=markup, other=generate_text(seed + 5_000, 50))


def extract_page_text(html, neighbours=()):
    return difference(page_lines(html), map(page_lines, neighbours))[0]


def make_pages_df(rows):
    return make_df("page_id bigint, url string, html string", rows)


def test_alignment_is_a_longest_common_subsequence():
    rng = Random(1)
    for _ in range(500):
        left, right = (rng.choices("aabbcdef", k=rng.randrange(25)) for _ in range(2))
        dp = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, j in product(range(len(left)), range(len(right))):
            dp[i + 1][j + 1] = max(
                dp[i][j + 1], dp[i + 1][j], dp[i][j] + (left[i] == right[j])
            )
        positions, remaining = find_lcs_positions(left, right), iter(right)
        assert positions == sorted(set(positions))
        assert all(left[position] in remaining for position in positions)
        assert len(positions) == dp[-1][-1]


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p>a &amp;lt; b&#x21; &eacute;\n\t c&nbsp;d</p>", ["a &lt; b! é c d"]),
        (
            "<p>un<b>broken</b> <i>word</i><br>next<ul><li>one<li>two</ul>",
            ["unbroken word", "next", "one", "two"],
        ),
        (
            "<title>T</title><script>s='</p>'</script><style>p{}</style><!-- <p>x -->shown",
            ["shown"],
        ),
        (
            "<p hidden>a<p style='display: none'>b<p title='>'>c<select><option>d</select>",
            ["c"],
        ),
        ("</div></p>1 < 2<![odd]><div/>end", ["1 < 2", "end"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            f"<p title='&#{'9' * 5_000};'>&#{'9' * 5_000};&#{'0' * 5_000}65;",
            ["\ufffdA"],
        ),
        (
            "<script src='x'/>a<svg/>b<A HREF=/>c</A><SCRIPT>1</scripts></ScRiPt >d<!-->e",
            ["abcde"],
        ),
        (
            "<div><textarea></div>draft</textarea>shown<script>never closed<p>",
            ["shown"],
        ),
    ],
    ids=[
        "references",
        "blocks",
        "scripts",
        "hidden",
        "broken",
        "deep",
        "long numbers",
        "closing",
        "raw text",
    ],
)
def test_page_lines_returns_visible_text(html, lines):
    assert [line.text for line in page_lines(html)] == lines


@pytest.mark.parametrize(
    "opening", ["<a ", "<a b='", '<a b="c" ', "</a ", "<!--", "<![", "<?"]
)
def test_unclosed_markup_is_parsed_in_a_single_pass(opening):
    assert [line.text for line in page_lines("<p>shown" + opening * 200_000)] == [
        "shown"
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("n_neighbours", [1, 4])
def test_extracts_only_article_text(layout, n_neighbours):
    page, *neighbours = (
        render_page(layout, blocks(seed), seed) for seed in range(n_neighbours + 1)
    )
    assert extract_page_text(page, neighbours).split("\n") == blocks(0)


def test_removing_unmarked_boilerplate_requires_differencing():
    page, neighbour = (
        page_lines(render_page("bare", blocks(seed), seed)) for seed in range(2)
    )
    assert LEGAL_BOILERPLATE.strip() in difference(page, [])[0]
    assert difference(page, [neighbour]) == ("\n".join(blocks(0)), 1, 3, 0)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_preserves_article_when_neighbours_duplicate_or_overlap_it(layout):
    article = blocks(0)
    neighbour_articles = [
        article,
        [*article[:3], "An edited ending."],
        [*blocks(1), article[2]],
        blocks(2),
    ]
    neighbours = [
        render_page(layout, other, seed)
        for seed, other in enumerate(neighbour_articles)
    ]
    assert (
        extract_page_text(render_page(layout, article, 0), neighbours).split("\n")
        == article
    )


@pytest.mark.parametrize(
    "layout", ["<nav>{0}</nav><div>{1}</div>", "<div>{0}</div><article>{1}</article>"]
)
def test_duplicate_article_with_different_menu_is_not_boilerplate(layout):
    page, duplicate = (
        layout.format(menu, "<h1>Title</h1><p>The text that both pages have.")
        for menu in ("Home", "Start")
    )
    assert (
        extract_page_text(page, [duplicate]) == "Title\nThe text that both pages have."
    )


def test_preserves_article_lists_tables_and_sections():
    html = (
        "<nav>Menu</nav><article><header><h1>Title</h1></header><section><h2>Part</h2><ul><li><a href=/>Link</a></ul>"
        "</section><div class=note><blockquote>Quote</blockquote></div><table><tr><td>Cell</table>"
        "<footer>Tags</article>"
    )
    assert extract_page_text(html) == "Title\nPart\nLink\nQuote\nCell"


def test_selects_nearest_neighbours_by_path_across_partition_boundaries(
    many_small_tasks,
):
    # Each line appears on a few consecutive pages, so any wrong or missing neighbour changes the result.
    page_counts = {
        "hot.example": 60,
        "pair.example": 2,
        "lone.example": 1,
        "small.example": 9,
    }
    rows, expected = [], []
    for host, n_pages in page_counts.items():
        pages = [
            "".join(f"<p>line {k}" for k in range(n - 3, n + 4)) + f"<p>own {n}"
            for n in range(n_pages)
        ]
        for n, html in enumerate(pages):
            row = (
                Random(len(rows)).getrandbits(40),
                f"{['http', 'HTTPS'][n % 2]}://{host}/a/{n:03}?from={n_pages - n}",
            )
            neighbours = [*pages[max(n - 2, 0) : n], *pages[n + 1 : n + 3]]
            rows.append((*row, html))
            expected.append(
                (*row, *difference(page_lines(html), map(page_lines, neighbours)))
            )
    assert_rows_equal(
        extract_main_text(make_pages_df(Random(1).sample(rows, len(rows)))), expected
    )


def test_edge_case_rows(many_small_tasks):
    long_html = "".join(f"<p>{line}" for line in LONG_TEXT.splitlines())
    rows = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, "http://a.example/3", "<nav>Only a menu</nav>", ""),
        (4, None, "<nav>Menu</nav><p>No address", "No address"),
        (5, "no url", "<p>No address<p>either", "No address\neither"),
        (None, None, None, ""),
        *[(6, "http://b.example/", "<p>Fetched many times", "Fetched many times")] * 30,
        (
            7,
            "http://c.example/",
            long_html,
            "\n".join(line.strip() for line in LONG_TEXT.splitlines()),
        ),
    ]
    texts_df = extract_main_text(
        with_clashing_columns(make_pages_df([row[:3] for row in rows]))
    )
    assert_rows_equal(
        texts_df.select("page_id", "url", "text"),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )


def test_empty_table():
    assert extract_main_text(make_pages_df([])).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, larger_sample):
    expected = []
    for page_id, url, html in read_table(
        spark, larger_sample.location, "pages"
    ).collect():
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        text = "\n".join(
            " ".join(unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(
        page_texts(spark, larger_sample.location).select(
            "page_id", "url", "text", "n_chars"
        ),
        expected,
    )
