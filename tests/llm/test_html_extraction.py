"""Tests for HTML main-text extraction. All pages defined here, including the malformed ones, are synthetic."""

import html
import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import random_text, read_sample_table, with_conflicting_columns
from wardhouse.llm.html_outline import extract_text_blocks
from wardhouse.llm.jobs import page_texts
from wardhouse.llm.style_tree import (
    KEEP_RATIO,
    NodeScore,
    extract_main_text,
    select_main_text,
    compute_node_importance,
)
from wardhouse.sources.schemas import create_literal_df

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, rows) -> list[str]:
    return [
        row.text
        for row in extract_main_text(create_literal_df(spark, rows, PAGE_SCHEMA))
        .orderBy("page_id")
        .collect()
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n  move<br>on<p>next", ["a bold move on", "next"]),
        (
            "<P>1 &lt; 2 &amp;amp; &#x4e2d;&nbsp;&copy; 3 < 4</P>",
            ["1 < 2 &amp; 中 © 3 < 4"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<a title='x > y' href=z>link</a> and a longer text<!-- never closed",
            ["link and a longer text"],
        ),
        (
            "<ul><li>one<li>two<ul><li>deep</ul></ul>after",
            ["one", "two", "deep", "after"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        (
            '<p>a<span class="ad">buy</span> b<i hidden>no</i><button>go</button><svg/> c</p>',
            ["a b c"],
        ),
        ("<b><div>a</b>b</div></div></p>c", ["ab", "c"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<nav>menu</nav><article></article><footer>legal</footer>", []),
        ("<form><nav>menu</nav><main><p>wrapped</p></main></form>", ["wrapped"]),
        (
            "<form><nav>menu</nav><div><h1>title</h1><p>body</div><footer>legal</footer></form>",
            ["title", "body"],
        ),
        (
            "<div><h1>title</h1><p>body<form><h2>sign up</h2><p>for our letter</form></div>",
            ["title", "body"],
        ),
        (
            '<article class="post tag-social-media has-comments"><p>body</article>',
            ["body"],
        ),
        (
            '<div class="layout-with-sidebar"><div><p>body</div><div class="sidebar">more</div></div>',
            ["body"],
        ),
        (
            '<article><h2 id="related-work">Related work</h2><p>body</article>',
            ["Related work", "body"],
        ),
        (
            '<article><pre><code>x = 1 <span class="comment"># one</span></code></pre></article>',
            ["x = 1 # one"],
        ),
        (
            '<header>site</header><div id="cookieNotice">cookies</div><article><header><h1>title</h1></header>'
            '<p>body</p><p class="ad-slot">buy</p><aside>more</aside></article><div>stray</div>'
            '<section class="comments"><article>a reader comment, far longer than the body</article></section>',
            ["title", "body"],
        ),
        (
            "<div class=a>hello</div><div class=b><h1>title</h1></div><div class=c>lead</div>"
            "<div class=d>the first paragraph</div><ul><li>item</ul><div class=d>the last</div>"
            "<div class=e><div><p>reader<p>nice</div><div><p>other<p>no</div></div>",
            ["title", "lead", "the first paragraph", "item", "the last"],
        ),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_single_page_using_markup_only(page, blocks):
    assert select_main_text(
        extract_text_blocks("site", page), {}, KEEP_RATIO
    ) == "\n\n".join(blocks)


def test_node_importance_reflects_layout_and_content_entropy(spark):
    template = [(1, 0, [7])] * 4
    article = [(2, 0, [page]) for page in range(4)]
    alternating = [(3, page % 2, [page % 2]) for page in range(4)]
    rows = [*template, *article, *alternating, (4, 0, [1])]
    nodes_df = create_literal_df(
        spark, rows, "node long, style long, blocks array<long>"
    )
    actual = {
        row.node: (row.presentation, row.content, row.importance)
        for row in compute_node_importance(nodes_df).collect()
    }
    assert actual == {
        1: pytest.approx((0, 0, 0.25)),
        2: pytest.approx((0, 1, 1)),
        3: pytest.approx((0.5, 0.5, 0.8125)),
    }


def test_style_tree_detects_boilerplate_without_semantic_markup(spark, hot_and_cold):
    rng = Random(1)
    slogan = random_text(rng, 8)
    notice = random_text(rng, 300)
    adverts = [random_text(rng, 20) for _ in range(12)]
    articles = [
        ["Summary", *(random_text(rng, 25) for _ in range(rng.randint(1, 4)))]
        for _ in range(40)
    ]
    articles += articles[:1] * 20
    pages = [
        f"<div>{slogan}</div><div><div>{''.join(f'<p>{block}' for block in blocks)}</div>"
        f"<div>{rng.choice(adverts)}</div></div><div><p>{notice}</div>"
        for blocks in articles
    ]
    rows = [
        (n, f"https://{'NEWS.example:80' if n % 2 else 'news.example'}/{n}", page)
        for n, page in enumerate(pages)
    ]
    rows.append((99, "https://other.example/", f"<div>{slogan}</div>"))
    assert extract_texts(spark, rows) == [*map("\n\n".join, articles), slogan]


def test_keeps_medium_importance_node_only_inside_main_content():
    blocks = extract_text_blocks(
        "site",
        "<div><p>the long text of the page<ul><li>listed</ul></div><div>beside</div>",
    )
    node_scores = {branch.node: NodeScore(importance=0.5) for branch, _ in blocks[1:]}
    assert (
        select_main_text(blocks, node_scores, KEEP_RATIO)
        == "the long text of the page\n\nlisted"
    )


def make_same_site_rows(pages) -> list[tuple]:
    return [(n, f"https://news.example/{n}", page) for n, page in enumerate(pages)]


def test_drops_fixed_layout_node_even_with_unique_text(spark):
    rng = Random(3)
    articles = [[random_text(rng, 20) for _ in range(2 + n % 4)] for n in range(20)]
    pages = [
        f"<div><h1>{title}</h1><p>{'<p>'.join(body)}</div><div>{random_text(rng, 9)}</div>"
        for title, *body in articles
    ]
    assert extract_texts(spark, make_same_site_rows(pages)) == list(
        map("\n\n".join, articles)
    )


def test_keeps_sibling_sections_with_varying_layout(spark):
    rng = Random(4)
    articles = [
        [[random_text(rng, 20) for _ in range(rng.randint(1, 4))] for _ in range(3)]
        for _ in range(20)
    ]
    pages = [
        "".join(f"<div><p>{'<p>'.join(section)}</div>" for section in sections)
        for sections in articles
    ]
    assert extract_texts(spark, make_same_site_rows(pages)) == [
        "\n\n".join(map("\n\n".join, sections)) for sections in articles
    ]


def test_drops_mostly_boilerplate_subtree_including_varying_text(spark):
    rng = Random(5)
    boilerplate = random_text(rng, 40)
    articles = [(random_text(rng, 5), random_text(rng, 60)) for _ in range(20)]
    pages = [
        f"<div class=a><div><h1>{title}</h1></div><div>{boilerplate}</div><div>{random_text(rng, 6)}</div></div>"
        f"<div class=b><p>{body}</div>"
        for title, body in articles
    ]
    assert extract_texts(spark, make_same_site_rows(pages)) == list(
        map("\n\n".join, articles)
    )


def test_style_tree_merges_pages_with_topic_specific_css_classes(spark):
    rng = Random(6)
    boilerplate = random_text(rng, 10)
    bodies = [random_text(rng, 60) for _ in range(20)]
    pages = [
        f'<div class="x tag-{"a" * n}"><p>{body}<div>{boilerplate}</div></div>'
        for n, body in enumerate(bodies, 1)
    ]
    assert extract_texts(spark, make_same_site_rows(pages)) == bodies


def test_keeps_list_unique_to_heavily_duplicated_article(spark):
    rng = Random(7)
    bodies = [random_text(rng, 30) for _ in range(20)]
    duplicate_body = random_text(rng, 30)
    pages = [f"<div><p>{body}</div>" for body in bodies] + [
        f"<div><p>{duplicate_body}<ul><li>listed</ul></div>"
    ] * 10
    assert (
        extract_texts(spark, make_same_site_rows(pages))
        == bodies + [f"{duplicate_body}\n\nlisted"] * 10
    )


def test_keeps_article_when_all_site_pages_are_identical(spark):
    page = "<div>welcome</div><article><p>the same</p></article>"
    rows = [(n, f"http://mirror.example/{n}", page) for n in range(50)]
    assert extract_texts(spark, rows) == ["the same"] * 50


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<h1>|<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_words = (
            html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_sample_table(data_dir, "pages")
    ]
    assert sorted(map(tuple, page_texts(spark, data_dir).collect())) == sorted(
        (*row, len(row[2])) for row in expected
    )


def test_edge_case_rows(spark):
    long_text = random_text(Random(2), 200_000)
    rows = [
        (1, "http://a.example", None),
        (2, None, "<p>no url"),
        (None, "::", "no id"),
        (3, "a.example/x", long_text),
    ]
    rows += [(4, "http://b.example", "<p>twice")] * 2 + [
        (None, None, None),
        (5, "", ""),
    ]
    actual = extract_main_text(
        with_conflicting_columns(create_literal_df(spark, rows, PAGE_SCHEMA))
    ).collect()
    expected_texts = ["", "no url", "no id", long_text, "twice", "twice", "", ""]
    assert Counter(map(tuple, actual)) == Counter(
        (*row[:2], text) for row, text in zip(rows, expected_texts, strict=True)
    )


def test_empty_input(spark):
    assert extract_texts(spark, []) == []
