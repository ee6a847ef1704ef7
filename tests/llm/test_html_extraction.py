"""Tests for HTML parsing, line alignment and template diffing. All sites and pages are synthetic."""

import html
import random
import re
from collections import Counter

import pytest

from tests.builders import make_df
from tests.llm import corpora
from tests.llm.corpora import collect_by_id, generate_prose
from waymark.llm import queries
from waymark.llm.html_extraction import longest_common_subsequence, extract_main_text
from waymark.llm.html_lines import extract_text_lines
from waymark.llm.tables import PAGES


def run_extraction(spark, rows, **options):
    return extract_main_text(
        corpora.with_conflicting_columns(make_df(spark, PAGES.schema, rows)), **options
    )


def make_non_semantic_page(site: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from article content."""
    lines = [
        f"Welcome to {site}",
        "We use cookies.",
        *paragraphs,
        "Read on",
        f"(c) {site}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p>a \n <b>b</b>c<p>d<br>e", ["a bc", "d", "e"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x41; &am</p>", ["<b> &amp; éA &am"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            '<p title="a>b">a<span hidden>b</span><i style="display: none">c</i></p>',
            ["a"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        ("</div></p>a < b<![endif]--><![x]>", ["a < b"]),
        ("<p>fish &chips", ["fish &chips"]),
        pytest.param("<p>cut off" + "<a " * 50_000, ["cut off"], id="endless tag"),
        pytest.param("<p>cut off" + "<!--" * 50_000, ["cut off"], id="endless comment"),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"], id="long references"
        ),
        pytest.param("<b>x<br>" * 50_000, ["x"] * 50_000, id="inline tags left open"),
    ],
)
def test_extracts_text_lines(markup, lines):
    assert [line.text for line in extract_text_lines(markup)] == lines


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(4)
    for max_length in [14] * 400 + [200] * 20:
        first, second = (
            rng.choices("abcde", k=rng.randint(0, max_length)) for _ in range(2)
        )
        row = [0] * (len(second) + 1)
        for a in first:
            prev_row, row = row, [0]
            for j, b in enumerate(second):
                row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[j]))
        indices, remaining = longest_common_subsequence(first, second), iter(second)
        assert len(indices) == row[-1] and indices == sorted(set(indices))
        assert all(first[i] in remaining for i in indices)


def test_lcs_of_long_list_and_its_reverse_has_length_one():
    lines = [f"item {i}" for i in range(30_000)]
    assert len(longest_common_subsequence(lines, lines[::-1])) == 1


def test_diffing_detects_section_templates_regardless_of_partitioning(spark):
    sites = ["big.test/news"] * 60 + ["big.test/shop"] * 30 + ["small.test/a"] * 2
    rows = [
        (
            i,
            f"{('http', 'https')[i % 2]}://{site}/{i}#top",
            make_non_semantic_page(site, generate_prose(i)),
        )
        for i, site in enumerate(sites)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    actual = collect_by_id(run_extraction(session, rows, use_markup=False), "page_id")
    assert {i: row.text for i, row in actual.items()} == {
        i: generate_prose(i) for i in range(len(sites))
    }
    assert all(sites[row.partner_id] == sites[i] for i, row in actual.items())
    assert {row.n_shared_lines for row in actual.values()} == {4}
    assert collect_by_id(run_extraction(spark, rows), "page_id") == actual


def test_duplicates_and_near_duplicates_are_skipped_as_diff_partners(spark):
    article = [generate_prose(1), generate_prose(2), generate_prose(3)]
    bodies = [
        article,
        article,
        [*article, "Updated."],
        [generate_prose(4)],
        [generate_prose(5)],
        [generate_prose(6)],
    ]
    paths = ["m", "m?from=feed", "m?v=2", "k", "l", "n"]
    rows = [
        (i, f"http://site.test/{path}", make_non_semantic_page("site", *body))
        for i, (path, body) in enumerate(zip(paths, bodies))
    ]
    actual = collect_by_id(run_extraction(spark, rows), "page_id")
    assert [actual[i].text for i in range(6)] == ["\n".join(body) for body in bodies]


def make_session_with_partitions(spark, n_partitions: int):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    return session


def test_many_near_duplicates_keep_article_text_regardless_of_partitioning(spark):
    bodies = [
        [generate_prose(1), "A subheading", generate_prose(2), f"Served in {i} ms"]
        for i in range(50)
    ]
    bodies += [[generate_prose(3)], [generate_prose(4)]]
    paths = [*(f"story?sid={i}" for i in range(50)), "about", "stuff"]
    rows = [
        (i, f"http://site.test/{path}", make_non_semantic_page("site", *body))
        for i, (path, body) in enumerate(zip(paths, bodies))
    ]
    actual = collect_by_id(
        run_extraction(make_session_with_partitions(spark, 20), rows), "page_id"
    )
    assert [actual[i].text for i in range(52)] == ["\n".join(body) for body in bodies]
    assert {(actual[i].partner_id, actual[i].n_shared_lines) for i in range(50)} == {
        (51, 4)
    }
    assert (
        collect_by_id(
            run_extraction(
                make_session_with_partitions(spark, 1), rows, use_markup=False
            ),
            "page_id",
        )
        == actual
    )


def test_distinguishes_near_duplicates_from_short_articles_in_large_template(spark):
    def make_semantic_page(seed: int, i: int) -> str:
        return (
            f"<article><h1>Title {seed}</h1><p>{generate_prose(seed)}</p><h2>Part {seed}</h2><ul><li>Item "
            f"{seed}</ul><blockquote>Quote {seed}</blockquote></article><div>Served in {i} ms</div>"
        )

    verses = [generate_prose(i, 4) for i in range(20)]
    boilerplate = [generate_prose(i) for i in range(90, 94)]
    article_text = f"Title 1\n{generate_prose(1)}\nPart 1\nItem 1\nQuote 1"
    cases = [
        ("marked.test/z", make_semantic_page(2, 99), None),
        ("poem.test/z", make_non_semantic_page("p", "Z"), "Z"),
    ]
    for i in range(10):
        poem = [*verses, f"Served in {i} ms"]
        cases += [
            (f"marked.test/a?{i}", make_semantic_page(1, i), article_text),
            (f"poem.test/a?{i}", make_non_semantic_page("p", *poem), "\n".join(poem)),
            (
                f"alone.test/a?{i}",
                f"<p>{generate_prose(1)}<p>Visit {i}",
                f"{generate_prose(1)}\nVisit {i}",
            ),
            (
                f"large.test/{i}",
                make_non_semantic_page("l", generate_prose(i, 50), *boilerplate),
                generate_prose(i, 50),
            ),
        ]
    rows = [(i, url, page) for i, (url, page, _) in enumerate(cases)]
    actual = collect_by_id(run_extraction(spark, rows), "page_id")
    assert [actual[i].text for i in range(1, len(cases))] == [
        text for *_, text in cases[1:]
    ]


@pytest.mark.parametrize("n_ranges", [1, 20])
def test_exact_duplicates_find_diff_partner_at_any_distance(spark, n_ranges):
    sites = {
        "first.test": ({"z": generate_prose(2)}, generate_prose(1)),
        "middle.test": (
            {"a": generate_prose(3), "z": generate_prose(4)},
            generate_prose(1),
        ),
        "last.test": ({"a": generate_prose(5)}, generate_prose(1)),
        "short.test": ({"z": "Sold out"}, "In stock"),
    }
    rows, expected = [], []
    for site, (other_pages, article) in sites.items():
        partner_id = len(rows)
        for path, text in other_pages.items():
            rows.append(
                (len(rows), f"http://{site}/{path}", make_non_semantic_page(site, text))
            )
        page = make_non_semantic_page(site, article)
        duplicates = [
            (len(rows) + i, f"http://{site}/m?utm={i}", page) for i in range(30)
        ]
        duplicates += [duplicates[15]] * 10
        rows += duplicates
        expected += [(page_id, article, partner_id, 4) for page_id, *_ in duplicates]
    actual_df = (
        run_extraction(make_session_with_partitions(spark, n_ranges), rows)
        .filter("url LIKE '%utm%'")
        .drop("url")
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_markup_removes_dynamic_boilerplate_and_keeps_shared_article_text(spark):
    def make_page(i: int) -> str:
        return (
            f"<form><header>Site {i}</header><nav><a href='/{i}'>Menu {i}</a></nav>"
            f"<div class='has-sidebar'><article class='comments-open'><header><h1>Title {i}</h1>"
            f"</header><p>{generate_prose(i)}</p><div class='ad-slot'>Buy {i}</div><p>A common quote.</p>"
            f"<p class='x1'>Tell your friends</p><ul><li>Point {i}</li></ul></article>"
            f"<section id='comments'><article><p>{generate_prose(i + 10, 400)}</p></article></section>"
            f"<aside>More {i}</aside><div>Served in {i} ms</div></div></form>"
        )

    actual = collect_by_id(
        run_extraction(spark, [(i, f"//x.test/{i}", make_page(i)) for i in range(3)]),
        "page_id",
    )
    for i, row in actual.items():
        assert row.text == f"Title {i}\n{generate_prose(i)}\nA common quote.\nPoint {i}"


def test_recipe_pages_keep_shared_subheadings_and_list_items(spark):
    def make_page(i: int) -> str:
        return (
            f"<article><h1>Soup {i}</h1><p>{generate_prose(i)}</p><h2>Ingredients</h2><ul><li>Salt"
            f"<li>{i} leeks</ul><blockquote><p>Taste as you go.</blockquote>"
            f"<ul class=x1><li>Print</ul><ul><li><a href=/>Home</a></ul><p>Serves {i}.</p>"
            "<h3>Tell your friends</h3><ul><li>By mail</ul></article>"
        )

    actual = collect_by_id(
        run_extraction(spark, [(i, f"//x.test/{i}", make_page(i)) for i in (2, 3)]),
        "page_id",
    )
    for i in (2, 3):
        recipe = f"Ingredients\nSalt\n{i} leeks\nTaste as you go.\nServes {i}."
        assert actual[i].text == f"Soup {i}\n{generate_prose(i)}\n{recipe}"


# Layout templates with placeholders for a headline (H), two paragraphs (P, Q), a menu (M), a
# site-wide notice (N), and an ad (A) and a comment (C) that vary per page.
LAYOUTS = [
    "<div>{M}</div><div>{N}</div><div>{H}{P}{Q}</div><div><div><p>{C}</div></div><div>{A}</div>",
    "<table><tr><td colspan=3>{N}<tr><td>{M}<td>{H}{P}{Q}<td>{A}<tr><td><p>{C}</table>",
    "<main><div>{H}<div>{P}<div>{N}</div>{Q}</div></div><div><p>{C}</div></main><div>{M}</div>",
    "<article>{H}{P}{Q}<div><h3>1 Comment</h3><p>{C}</div></article><div id=sideBar>{A}</div>",
    "<article>{H}<section>{P}</section><section>{Q}</section><article><p>{C}</article></article>",
    "<div class=text>{H}{P}</div><div><p>{A}</div><div class=text>{Q}</div><p>{N}",
    "<form><nav>{M}</nav><div>{H}{P}{Q}</div><div role=dialog>{A}</div></form>",
    "{M}<br>{N}{H}{P}<form><p>{C}<button>Send</button></form>{Q}<footer>{A}</footer>",
]


def test_extracts_articles_from_common_layouts(spark):
    def make_page(layout: str, i: int) -> str:
        menu = f"<a href=/>Home</a> | <a href=/{i}>Topic {i}</a>"
        article = {
            "H": f"<h1>Title {i}</h1>",
            "P": f"<p>{generate_prose(i)}",
            "Q": f"<p>The end {i}.</p>",
        }
        return layout.format(
            M=menu,
            N="We use cookies.",
            A=f"Buy {i}",
            C=generate_prose(-i, 40),
            **article,
        )

    rows = [
        (10 * site + i, f"http://{site}.test/{i}", make_page(layout, i))
        for site, layout in enumerate(LAYOUTS)
        for i in (1, 2)
    ]
    assert {row.page_id: row.text for row in run_extraction(spark, rows).collect()} == {
        n: f"Title {n % 10}\n{generate_prose(n % 10)}\nThe end {n % 10}."
        for n, *_ in rows
    }


def test_handles_nulls_duplicates_and_very_long_pages(spark):
    cells = "".join(f"<div>cell {i % 50}" for i in range(20_000))
    rows = [
        (1, None, "<nav>menu</nav><p>alone</p>"),
        (2, "http://a.test/2", None),
        (None, "not a url", "plain text"),
        (4, "http://b.test/", "<p>twice</p>"),
        (4, "http://b.test/", "<p>twice</p>"),
        (5, "http://c.test/1", f"<p>first</p>{cells}"),
        (6, "http://C.test:80/2", f"<p>other</p>{cells}"),
    ]
    texts = sorted(
        (row.page_id or 0, row.text) for row in run_extraction(spark, rows).collect()
    )
    expected = ["plain text", "alone", "", "twice", "twice", "first", "other"]
    assert [text for _, text in texts] == expected


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = corpora.read_column_mapping(sample_dir, "pages", "page_id", "html")
    actual = collect_by_id(queries.page_texts(spark, sample_dir), "page_id")
    assert {i: row.text for i, row in actual.items()} == {
        i: extract_article(pages[i]) for i in pages
    }
    assert all(row.n_chars == len(row.text) for row in actual.values())
