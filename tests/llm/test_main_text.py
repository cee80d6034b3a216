"""Tests for main text extraction on synthetic sites."""

import random
from functools import cache

import pytest

from tallyboard.llm import main_text
from tallyboard.llm.alignment import find_lcs_indices
from tallyboard.llm.html_lines import extract_page_text
from tallyboard.llm.main_text import extract_main_text
from tests.llm.corpus import pages, prose, with_extra_columns
from tests.support.results import sort_records, sorted_rows


def make_plain_page(section, *lines):
    """Build a page with no semantic markup to distinguish boilerplate from the article."""
    blocks = [
        "The Daily Invention",
        f"All about {section}",
        *lines,
        "Write to us",
        "Since 1900",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def make_semantic_page(*lines):
    return f"<div>Outside</div><article>{''.join(f'<p>{line}' for line in lines)}</article>"


def extract_texts(spark, records):
    pages_df = pages(spark, [(n, *record) for n, record in enumerate(records)])
    return [
        text for _, text in sorted_rows(extract_main_text(pages_df), "page_id", "text")
    ]


def test_alignment_is_longest_common_subsequence():
    @cache
    def lcs_length(left, right):
        if not (left and right):
            return 0
        if left[0] == right[0]:
            return 1 + lcs_length(left[1:], right[1:])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]))

    rng = random.Random(0)
    for _ in range(500):
        left, right = (
            tuple(rng.choices(range(5), k=rng.randint(0, 14))) for _ in range(2)
        )
        indices, remaining = find_lcs_indices(left, right), iter(right)
        assert indices == sorted(set(indices))
        assert all(left[i] in remaining for i in indices)
        assert len(indices) == lcs_length(left, right)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p>a &amp;lt;\n\t <b>b</b>c&#233;<p>1 < 2<br>d",
            ["a &lt; bcé", "1 < 2", "d"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<div class="topAd">x</div><p>a<div id="comments"><article>c</article></div>',
            ["a"],
        ),
        (
            '<p hidden>x</p><p style="display: none">y</p><p>a <span class="ad">z</span>b',
            ["a b"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar shadow"><h2 id="ads">a</h2>',
            ["a"],
        ),
        ("<form><nav>n</nav><main>a</main></form>", ["a"]),
        ("<div>long outside</div><article><header><h1>t</h1></header><p>a", ["t", "a"]),
        (
            '<ul><li><a href="/">Home</a></ul><p>Read <a href="/">this</a> now',
            ["Read this now"],
        ),
        ("<![odd]></p></div>a" + "<div>" * 5000 + "b", ["a", "b"]),
        ("<p title='>'>a<svg/>b&#" + "9" * 6000 + ";" + "<a " * 100_000, ["ab\ufffd"]),
        ("<main><h1>t</h1><article>story</article><p>teaser</main>", ["t", "story"]),
        (
            "<div><div><h1>t</h1></div><div><p>ab<p>cd</div></div><div><p>hey",
            ["t", "ab", "cd"],
        ),
        (
            "<article><div><h1>t</h1><p>story</div><div>end</div></article>",
            ["t", "story", "end"],
        ),
        ("", []),
    ],
    ids=range(15),
)
def test_strips_markup_and_tagged_boilerplate(html, lines):
    assert extract_page_text(html).lines == lines


def test_removes_section_templates_regardless_of_slice_boundaries(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(main_text, "SLICE_PAGES", 3)
    sections = [section for section in "abcdefghij" for _ in range(2)]
    records = [
        (
            f"https://A.example:80/{section}/{n}?x=/",
            make_plain_page(section, prose(n), prose(-n - 99)),
        )
        for n, section in enumerate(sections)
    ]
    assert extract_texts(spark, records) == [
        f"{prose(n)}\n{prose(-n - 99)}" for n in range(20)
    ]


def test_pages_are_not_aligned_with_duplicates_versions_or_other_hosts(spark):
    full_text = "\n".join(extract_page_text(make_plain_page("a", "story")).lines)
    records = [
        *[
            (f"http://one.example/a/{n}", make_plain_page("a", "story") + " " * n)
            for n in range(2)
        ],
        ("http://one.example/a/9", make_plain_page("a", "Write to us", "other story")),
        ("http://two.example/a/1", make_plain_page("a", "story")),
        ("http://two.example/a/1?later", make_plain_page("a", "story", "update")),
    ]
    texts = extract_texts(spark, records)
    assert texts[:2] + texts[3:4] == ["story", "story", full_text]
    assert sorted(texts[2].split("\n")) == ["Write to us", "other story"]


def test_tagged_article_drops_only_lines_shared_by_all_neighbours(spark):
    articles = [
        [prose(0), "A saying."],
        [prose(1), "A saying."],
        [prose(2)],
        [prose(3)],
    ]
    records = [
        (f"http://a.example/{n}", make_semantic_page(*article, "Tell a friend"))
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, records) == ["\n".join(article) for article in articles]


def test_neighbour_search_skips_runs_of_duplicates_versions_and_empty_pages(spark):
    runs = {
        "copies": [
            (f"m{n}", make_plain_page("a", "story") + " " * n, "story")
            for n in range(10)
        ],
        "versions": [
            (f"m?id={n}", make_plain_page("a", f"no. {n}"), f"no. {n}")
            for n in range(1000)
        ],
        "empty": [(f"m{n}", " " * n, "") for n in range(10)],
    }
    boundary_pages = [
        (name, make_plain_page("a", name), name) for name in ("first", "the-last")
    ]
    cases = [
        ((f"http://{host}.example/{path}", html), text)
        for host, run in runs.items()
        for path, html, text in [*run, *boundary_pages]
    ]
    assert extract_texts(spark, [record for record, _ in cases]) == [
        text for _, text in cases
    ]


def test_neighbour_search_spans_slices_up_to_host_boundaries(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(main_text, "SLICE_PAGES", 4)
    runs = {
        "near-copies": [(f"m{n:02}", [prose(0), f"Seen {n} times"]) for n in range(40)],
        "in-turns": [(f"m{n:02}", [prose(n % 2)]) for n in range(40)],
        "two-paths": [(f"m{n % 2}?id={n}", [prose(n)]) for n in range(60)],
    }
    boundary_pages = [(name, [prose(name)]) for name in "ayz"]
    articles = [
        (f"http://{host}/{path}", a)
        for host in runs
        for path, a in [*runs[host], *boundary_pages]
    ]
    records = [
        (url, make_semantic_page(*article, "Tell a friend") + " " * n)
        for n, (url, article) in enumerate(articles)
    ]
    assert extract_texts(spark, records) == [
        "\n".join(article) for _, article in articles
    ]


def test_duplicate_pages_count_as_one_neighbour(spark):
    articles = [[prose(n == 3), "A saying."] for n in range(7)]
    records = [
        (f"http://a.example/{n}", make_semantic_page(*a) + " " * n)
        for n, a in enumerate(articles)
    ]
    assert extract_texts(spark, records) == ["\n".join(article) for article in articles]


def test_returns_text_for_every_edge_case_row(spark):
    many_lines = [f"line {n}" for n in range(30_000)]
    cases = [
        *[((None, "http://a.example/1", make_plain_page("a", "twice")), "twice")] * 2,
        (
            (1, "http://a.example/2", make_plain_page("a", *many_lines)),
            "\n".join(many_lines),
        ),
        ((2, "http://a.example/3", None), ""),
        ((3, None, "<p>alone"), "alone"),
        ((3, "no url", ""), ""),
    ]
    pages_df = with_extra_columns(
        pages(spark, [row for row, _ in cases]), "text", "_page", "host", "path"
    )
    actual = sorted_rows(extract_main_text(pages_df), "page_id", "text", "_page")
    assert actual == sort_records((row[0], text, "kept") for row, text in cases)
