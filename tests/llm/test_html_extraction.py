"""Tests for HTML line extraction, line alignment and site template removal."""

import random
from collections import Counter
from functools import cache
from itertools import count

import numpy as np
import pytest

from daybook.llm.html_extraction import longest_common_subsequence, extract_main_text
from daybook.llm.html_lines import select_main_container_lines, extract_page_lines
from daybook.sources.scratch import create_small_df
from tests.llm.corpus import generate_text
from tests.support import collect_multiset


def assert_extracts(spark, cases):
    """Assert the extracted text for each (url, html, expected text) case."""
    rows = [(i // 2 or None, url, html) for i, (url, html, _) in enumerate(cases)]
    pages_df = create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    assert collect_multiset(
        extract_main_text(pages_df), "url", "html", "text"
    ) == Counter(cases)


def build_non_semantic_page(article, site_name):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    lines = [
        f"Welcome to {site_name}",
        "Our news",
        *article.split("\n"),
        f"Run by {site_name}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


# Synthetic pages, several of them deliberately malformed.
@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;lt; b&#33; &#x1F381;&nbsp;c\n\t d</p>", "a &lt; b! 🎁 c d"),
        (
            "<h1>Top</h1><p>un<b>clo</b>sed<br>next<p>1 < 2 > 0",
            "Top\nunclosed\nnext\n1 < 2 > 0",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            "ac",
        ),
        ('<p title="a > b">text<img src=x></p><script>never closed', "text"),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>s</aside><form>f</form>",
            "text",
        ),
        (
            '<p>out</p><article><header>Title</header><p class="ad">buy</p>in</article>',
            "Title\nin",
        ),
        ('<main>text<div id="comments"><article>first!</article></div></main>', "text"),
        (
            '<body class="has-sidebar"><p hidden>no</p><p style="display: none">no</p>yes',
            "yes",
        ),
        (
            '<li><a href="/">Home</a><li>See <a href="/x">this</a> page too',
            "See this page too",
        ),
        ("<form>Search<article>text<form>Reply</form></article></form>", "text"),
        ('<div class="sidebar-left"><main>text</main>Links</div>', "text"),
        (
            '<div class="page-with-sidebar">text<div class="sidebar">Links</div></div>',
            "text",
        ),
        ("<table><tr><td>a<td>b</table></div></b>c", "a\nb\nc"),
        (f"<p>&#{'9' * 5000};</p>", "�"),
        ("<div>" * 50_000 + "deep" + "<" * 50_000, "deep" + "<" * 50_000),
    ],
    ids=count(),
)
def test_extracts_one_line_per_block(html, text):
    assert "\n".join(line.text for line in extract_page_lines(html)) == text


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<div>buy</div><div><h1>Top</h1>the story</div><div><p>first!</div>",
            "Top the story",
        ),
        (
            "<td>menu<td><div><h1>Top</h1></div><div>the story</div>end<td>buy",
            "Top the story end",
        ),
        (
            "<section><h1>Top</h1>the story</section><section>end</section>",
            "Top the story end",
        ),
        (
            "<article><div><h1>Top</h1>story</div>end</article><article>hi",
            "Top story end",
        ),
        ("<div>the story<p>goes on</div><div>buy</div>", "the story goes on"),
        ("<div>either<p>this</div><div>or that</div>", "either this or that"),
        ("<div>a long paragraph</div><div>end</div>", "a long paragraph end"),
    ],
)
def test_excludes_unlabelled_containers_outside_article(html, text):
    assert (
        " ".join(
            line.text for line in select_main_container_lines(extract_page_lines(html))
        )
        == text
    )


def test_parses_random_malformed_html():
    rng = random.Random(4)
    tags = "a b p h1 div td li article section main form nav script".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        *'xxxxx <>&"=',
        "<!--",
    ]
    for _ in range(3000):
        lines = extract_page_lines("".join(rng.choices(fragments, k=30)))
        assert bool(select_main_container_lines(lines)) == bool(lines)


def test_alignments_are_longest_common_subsequences():
    @cache
    def lcs_length(left, right):
        if not left or not right:
            return 0
        if left[0] == right[0]:
            return 1 + lcs_length(left[1:], right[1:])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]))

    rng = random.Random(0)
    for _ in range(300):
        left, right = (tuple(rng.choices(range(5), k=rng.randint(0, 14))) for _ in "ab")
        indices = longest_common_subsequence(np.array(left), np.array(right))
        remaining = iter(right)
        assert indices == sorted(set(indices)) and all(
            left[i] in remaining for i in indices
        )
        assert len(indices) == lcs_length(left, right)


def test_removes_template_per_section_of_large_host(spark):
    rng = random.Random(1)
    sections = [
        ("big.example/news", 150),
        ("big.example/shop", 5),
        ("small.example", 2),
    ]
    cases = [
        (
            f"https://{section}/{i}?ref=1#top",
            build_non_semantic_page(article, section),
            article,
        )
        for section, n_pages in sections
        for i, article in enumerate(generate_text(rng, 40, 8) for _ in range(n_pages))
    ]
    assert_extracts(spark, cases)


def test_removes_line_shared_by_all_articles_but_keeps_frequent_line(spark):
    rng, cases = random.Random(3), []
    for i in range(30):
        article = generate_text(rng, 40, 8) + "\nTo be continued" * bool(i % 5)
        blocks = f"{article}\nTell your friends".replace("\n", "<p>")
        cases.append(
            (f"https://a.example/{i:02}", f"<article>{blocks}</article>", article)
        )
    assert_extracts(spark, cases)


def test_finds_reference_pages_despite_adjacent_duplicates_and_blank_pages(spark):
    rng = random.Random(5)
    article = generate_text(rng, 80, 8)
    other_article = generate_text(rng, 80, 8)
    urls = ["http://a.example/1" + f"?utm_source={i}" * (i % 2) for i in range(300)]
    duplicates = [(url, build_non_semantic_page(article, "A"), article) for url in urls]
    blanks = [(f"http://a.example/2/{i}", "", "") for i in range(20)]
    assert_extracts(
        spark,
        [
            *duplicates,
            *blanks,
            (
                "http://a.example/3",
                build_non_semantic_page(other_article, "A"),
                other_article,
            ),
        ],
    )


def test_finds_reference_pages_despite_many_near_duplicates(spark):
    rng = random.Random(6)
    base_article = generate_text(rng, 80, 8)
    versions = {f"5?visit={i}": f"{base_article}\nSeen {i} times" for i in range(300)}
    articles = versions | {path: generate_text(rng, 80, 8) for path in "189"}
    cases = []
    for path, article in articles.items():
        blocks = f"{article}\nTell your friends".replace("\n", "<p>")
        cases.append(
            (f"http://a.example/{path}", build_non_semantic_page(article, "A"), article)
        )
        cases.append(
            (f"http://b.example/{path}", f"<article>{blocks}</article>", article)
        )
    for path, article in versions.items():
        cases.append(
            (f"http://one-story.example/{path}", article.replace("\n", "<p>"), article)
        )
    assert_extracts(spark, cases)


def test_preserves_text_of_duplicates_and_edge_case_rows(spark):
    rng = random.Random(2)
    article = generate_text(rng, 80, 8)
    other_article = generate_text(rng, 80, 8)
    long_text = generate_text(rng, 60_000, 5)
    assert_extracts(
        spark,
        [
            *[("http://a.example/1", build_non_semantic_page(article, "A"), article)]
            * 4,
            (
                "http://A.example:80/1/print",
                build_non_semantic_page(article, "A"),
                article,
            ),
            (
                "http://a.example/2",
                build_non_semantic_page(other_article, "A"),
                other_article,
            ),
            ("http://a.example/3", build_non_semantic_page(long_text, "A"), long_text),
            ("http://a.example/4", None, ""),
            ("http://a.example/5", "", ""),
            ("http://alone.example/", "<nav>Menu</nav><p>Our news</p>", "Our news"),
            ("no host", "<p>Our news</p>", "Our news"),
            (None, "<p>Our news</p>", "Our news"),
            (None, None, ""),
        ],
    )
