"""Test main-text extraction on sites built from known articles. All pages and hosts are synthetic."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    when,
)

from tests.compare import assert_same_rows
from tests.conftest import LOW_SKEW_THRESHOLD_CONF, settings
from tests.llm import corpus
from tests.test_skew import NO_AQE_CONF, largest_task_share
from tillwatch.llm.alignment import longest_common_subsequence
from tillwatch.llm.html_lines import FURNITURE, extract_text_lines
from tillwatch.llm.page_differencing import extract_main_text

PAGES_SCHEMA = "url string, html string, text string"


def unmarked_page(site: str, lines: list[str]) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    page_lines = [
        f"Welcome to {site}",
        "Home",
        "About",
        *lines,
        "Home",
        f"Made by {site}",
    ]
    return "".join(f"<div>{line}</div>" for line in page_lines)


def assert_extracted_text(spark, pages: list[tuple], **options) -> None:
    """Assert that each (url, html, expected_text) page yields its expected text."""
    pages_df = spark.createDataFrame(
        [(url, html, "old") for url, html, _ in pages], PAGES_SCHEMA
    )
    actual = extract_main_text(
        corpus.with_conflicting_columns(pages_df), **options
    ).collect()
    corpus.assert_conflicting_columns_preserved(actual)
    assert_same_rows([(row.url, row.html, row.text) for row in actual], pages)


def test_differencing_detects_template_per_site_section(spark, rng):
    pages = []
    for host, section, count in [
        ("big", "news", 400),
        ("big", "shop", 3),
        ("small", "news", 2),
    ]:
        for page_id in range(count):
            lines = [corpus.random_text(rng, 12) for _ in range(3)] + ["Home"] * (
                page_id == 7
            )
            url = rng.choice(["http://", "https://"]) + rng.choice([host, host.upper()])
            url += f".example:80/{section}/{page_id}#top"
            pages.append(
                (url, unmarked_page(f"{host} {section}", lines), "\n".join(lines))
            )
    assert_extracted_text(spark, pages, use_markup=False)


def test_preserves_article_copied_or_quoted_by_neighbouring_pages(spark, rng):
    article, unrelated, commentary = (
        [corpus.random_text(rng, 30) for _ in range(3)] for _ in range(3)
    )
    bodies = [
        unrelated,
        article,
        article,
        [*article, "Printed"],
        [article[0], *commentary],
    ]
    bodies += [[corpus.random_text(rng, 30)] for _ in range(2)]
    pages = [
        (f"https://a.example/{page_id}", unmarked_page("a", lines), "\n".join(lines))
        for page_id, lines in enumerate(bodies)
    ]
    assert_extracted_text(spark, pages + pages[:1])


def test_combines_markup_and_differencing_to_remove_boilerplate(spark, rng):
    pages, quote = [], corpus.random_text(rng, 10)
    for page_id in range(6):
        title, body, comment = (corpus.random_text(rng, size) for size in (4, 40, 9))
        paragraphs = [body, quote] if page_id < 4 else [body]
        html = (
            "<nav>Home</nav><main><p>We use cookies.<ul><li><a href=/>News</a><li>Sport</ul>"
            f"<h1>{title}</h1><div>Tell a friend</div><p>{'<p>'.join(paragraphs)}"
            f"<p>All rights reserved.<ol class='commentList'><li>{comment}</ol></main>"
        )
        pages.append((f"//a.example/{page_id}", html, "\n".join([title, *paragraphs])))
        version_html = f"<article><p>{quote}<p>v{page_id}"
        pages.append(
            (f"//versions.example/{page_id}", version_html, f"{quote}\nv{page_id}")
        )
    assert_extracted_text(spark, pages)


def test_removes_template_from_short_articles_and_long_runs_of_duplicates(spark, rng):
    template = [corpus.random_text(rng, 10) for _ in range(40)]
    duplicate = corpus.random_text(rng, 60)
    distinct = [[corpus.random_text(rng, 30)] for _ in range(3)]
    sites = {
        "few": distinct,
        "short": [[corpus.random_text(rng, size)] for size in (30, 2, 3, 45, 30)]
        + [[]],
        "copies": [distinct[0], *[[duplicate]] * 9, distinct[1]],
        "dated": [
            distinct[0],
            *([duplicate, f"Seen {n} times"] for n in range(12)),
            distinct[1],
        ],
    }
    pages = [
        (
            f"//{site}.example/{n:02d}",
            unmarked_page(site, lines + template),
            "\n".join(lines),
        )
        for site, articles in sites.items()
        for n, lines in enumerate(articles)
    ]
    assert_extracted_text(spark, pages)


def test_page_pairing_and_template_removal_match_brute_force(spark, rng):
    menu, pages = [f"m{i}" for i in range(12)], []
    for host in ("a", "b"):
        paths = sorted({"/" + "".join(rng.choices("xyz/", k=6)) for _ in range(200)})
        page_menus = [[line for line in menu if rng.random() < 0.6] for _ in paths]
        for i, path in enumerate(paths):
            nearest = sorted(
                (-len(commonprefix([path, paths[j]])), abs(j - i), j)
                for j in range(len(paths))
                if j != i
            )
            template = set.intersection(
                *(set(page_menus[j]) for _, _, j in nearest[:2])
            )
            lines = [corpus.random_text(rng, 30), *page_menus[i]]
            text = "\n".join(line for line in lines if line not in template)
            pages.append((f"//{host}.example{path}", unmarked_page(host, lines), text))
    rng.shuffle(pages)
    assert_extracted_text(spark, pages)


def test_edge_case_pages(spark, rng):
    lines = [corpus.random_text(rng, 5) for _ in range(20_000)]
    pages = [
        (None, "<p>no address<footer>end</footer>", "no address"),
        (None, "<p>no address<p>either", "no address\neither"),
        ("", "plain text", "plain text"),
        ("not a url", "", ""),
        ("http://a.example/", None, ""),
        ("http://a.example/", "<p>" + "<p>".join(lines), "\n".join(lines)),
        ("http://a.example/", "<b>" * 50_000 + "deep", "deep"),
        (None, None, ""),
    ]
    assert_extracted_text(spark, pages)
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize("hot_url", ["http://a.example/0", None])
def test_hot_url_does_not_skew_partitions(spark, hot_url):
    page_id = when(col("id") % 3 > 0, col("id"))
    story = concat_ws(" ", lit("the story of page"), page_id)
    pages = spark.range(3_000, numPartitions=24).select(
        coalesce(concat(lit("http://a.example/"), page_id), lit(hot_url)).alias("url"),
        format_string(unmarked_page("a", ["%s"]), story).alias("html"),
        story.alias("story"),
    )
    with settings(spark, NO_AQE_CONF | LOW_SKEW_THRESHOLD_CONF):
        result = extract_main_text(pages)
        assert largest_task_share(result) < 0.25
        rows = result.collect()
    assert len(rows) == 3_000 and all(row.text == row.story for row in rows if row.url)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;&#233;&lt;p&gt; <P>d<br>e",
            ["a bc &é<p>", "d e"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ('<a href="x>y" title=it\'s>a</a> 1 < 2 <3', ["a 1 < 2 <3"]),
        ("a<script>never closed", ["a"]),
        (
            "<header>h</header><article><header><h1>t</h1></header>a</article>b",
            ["t", "a"],
        ),
        (
            "<div class='has-sidebar'>a<div id=sidebar><div>b</div>c</div>d</div>",
            ["a", "d"],
        ),
        ("<p class=ad>a<p>b<ul><li class='share'>c<li>d</ul>", ["b", "d"]),
        (
            "<p hidden>a</p><p style='display: none'>b</p><p>c<button>d</button><svg/>e",
            ["ce"],
        ),
        ("<aside><article>a</article></aside><form>b</form></div>c", ["c"]),
        (
            "<ul><li><a href=/>a</a> <li><a href=/>b</a></ul><p>c <a href=/>d</a>",
            ["c d"],
        ),
        ("<div>a</div><div class='entry-content'><p>bc</div>", ["bc"]),
        ("<p>the story</p><div id=content>a</div>", ["the story", "a"]),
        (
            "<form><nav>a</nav><h1>title</h1><p>story<div class=ads>b</div>",
            ["title", "story"],
        ),
        (
            "<div class='content-sidebar-wrap'><article><h2>a</h2><p>b</article>c</div>",
            ["a", "b"],
        ),
        (
            "<h1>t</h1><div id=content-sidebar-wrap><p>ab<div id=sidebar>long text",
            ["t", "ab"],
        ),
        (
            "<form><div class=ad-free><article>a</article></div><footer>far longer",
            ["a"],
        ),
        ("<div class=masthead><h1>site</h1></div><p>the story", ["the story"]),
        (
            "<article>a</article><div id=comments><article>a long remark</article></div>",
            ["a"],
        ),
        ("<div class=cookie-notice><p>nothing but a notice</div>", []),
        pytest.param(
            f"&#{'9' * 5_000}; &#{'0' * 5_000}65;", ["\ufffd A"], id="long references"
        ),
    ],
)
def test_extracts_content_lines_from_html(html, expected):
    assert [
        line.text for line in extract_text_lines(html) if line.mark != FURNITURE
    ] == expected


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(500):
        left, right = (rng.choices(range(5), k=rng.randrange(14)) for _ in range(2))
        lengths = [0] * (len(right) + 1)
        for left_item in left:
            previous = list(lengths)
            for j, right_item in enumerate(right):
                lengths[j + 1] = max(
                    previous[j] + (left_item == right_item), previous[j + 1], lengths[j]
                )
        indices, remaining = longest_common_subsequence(left, right), iter(right)
        assert indices == sorted(set(indices)) and len(indices) == lengths[-1]
        assert all(left[i] in remaining for i in indices)
