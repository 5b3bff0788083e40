"""Test HTML parsing and boilerplate removal with site style trees. All pages are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpora import random_text, with_conflicting_columns
from turnout.llm.dom import read_page
from turnout.llm.style_tree import extract_main_text, main_text, build_site_style_trees


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def make_page_without_hints(article, day=0):
    """Return an HTML page with no semantic markup identifying the article."""
    return (
        "<div><div>Welcome to the Example Gazette, printed since long ago</div>"
        f"<div><h1>News</h1>{article}</div>"
        "<div><p>Our offices are open on all weekdays.<p>Write to us."
        f"<div>Day {day}</div></div></div>"
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("", ""),
        ("plain 1 < 2 &amp;amp; caf&eacute; &#x1F600;", "plain 1 < 2 &amp; café 😀"),
        ("<P>one\n  t<b>w</b>o<br>three<p>four</div>", "one two\nthree\nfour"),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>x --><p>y',
            "y",
        ),
        ('<p title="a > b">text<!-- never closed <p>x', "text"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        (
            "<nav>m</nav><p>text</p><form>Name<button>Go</button></form><footer>f</footer>",
            "text",
        ),
        ("<p>some text</p><div><a>Home</a> <a>News</a></div>", "some text"),
        ('<p>a <span hidden>b</span><span class="ad">c</span><svg/> d', "a d"),
        (
            '<div class="has-sidebar"><p>text</p><div id="comments"><p>first!</div></div>',
            "text",
        ),
        (
            "<div>teaser</div><article><header><h1>T</h1></header><p><a>x</a> y z",
            "T\nx y z",
        ),
        ('<article><p>a<div class="ad-slot">buy</div><p>a</article>', "a\na"),
        ("<form><main>inside a wrapper</main></form>", "inside a wrapper"),
        ("<nav>only a menu</nav><article></article>", ""),
        (
            '<div class="content-sidebar-wrap"><article>a</article><aside>b</aside></div>',
            "a",
        ),
        ("<form><nav>m</nav><article>text<form>Name</form></article></form>", "text"),
        (
            '<article>a<h2 id="related-work">b</h2><section id="social-history">c',
            "a\nb\nc",
        ),
        (
            '<p>rose to <span class="share-price">42 USD</span> today',
            "rose to 42 USD today",
        ),
        (
            '<pre>x <i class="hljs-comment"># a</i> <i class="comment"># b</i></pre>',
            "x # a # b",
        ),
        (
            "<p>so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math>",
            "so x=1",
        ),
        (
            '<article><header><h1 class="title"><a>Title</a></h1></header><p>text',
            "Title\ntext",
        ),
        (
            '<article>text<div class="share-buttons">Like</div><div id="comments">first!',
            "text",
        ),
    ],
)
def test_extracts_main_text_without_style_tree(source, text):
    assert main_text(source, {}) == text


@pytest.mark.parametrize(
    "wrapper", ["<form>", '<div class="page-sidebar-layout">', "<div>"]
)
def test_keeps_article_inside_wrapper_and_drops_longer_comments(wrapper):
    article, comments = (
        random_text(random.Random(n_words), n_words) for n_words in (60, 600)
    )
    html = f'<p>Seen 5 times</p>{wrapper}<div>{article}</div><div id="comments">{comments}</div>'
    assert main_text(html, {}) == f"Seen 5 times\n{article}"


@given(
    st.lists(
        st.sampled_from([*"<>/\"'= &a", "<p>", "</p>", "<b>", "</b>", "<td>", "<!--"])
    )
)
def test_arbitrary_markup_produces_whitespace_normalized_lines(fragments):
    text = main_text("".join(fragments), {})
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<p>", "<i></b>", "<i><div></b>", '<a b="']
)
def test_deeply_nested_or_malformed_markup_parses_in_linear_time(unit):
    assert main_text("<b>text</b><b><div>" + unit * 100_000, {}) == "text"


def test_computes_style_and_block_entropy(spark):
    pages = [f"<div><p>same<p>{unique_text}" for unique_text in ("abcd", "efgh")]
    pages += [f"<div><h1>same</h1>{unique_text}" for unique_text in ("ijkl", "mnop")]
    rows = [
        (n, "http://example.org/", html) for n, html in enumerate(pages + pages[:1])
    ]
    nodes_df = build_site_style_trees(create_pages_df(spark, rows)).select(
        "n_pages", "presentation", "novelty"
    )
    assert_same_rows(nodes_df.collect(), [(4, 0.0, 1.0), (4, math.log(2, 4), 0.5)])


@pytest.mark.usefixtures("cluster_plans")
def test_removes_site_template_and_keeps_repeated_text_within_articles(spark):
    rng = random.Random(1)
    articles = [random_text(rng, 25) for _ in range(40)] + [random_text(rng, 100_000)]
    articles += articles[:1] * 15
    urls = ["https://Example.org/a", "http://user@example.org:80?b"]
    rows = [
        (
            n,
            urls[n % 2],
            make_page_without_hints(f"<p>{article}<p>All rights reserved.", day=n),
        )
        for n, article in enumerate(articles)
    ]
    expected = [
        (n, f"News\n{text}\nAll rights reserved.") for n, text in enumerate(articles)
    ]

    standalone_page = make_page_without_hints("<p>Hello")
    rows += [
        (-1, "https://other.example/", standalone_page),
        (-2, None, standalone_page),
        (-3, "no host", standalone_page),
    ]
    expected += [(n, main_text(standalone_page, {})) for n in (-1, -2, -3)]
    assert "Gazette" in expected[-1][1]
    rows += [(None, urls[0], None), (-4, urls[0], ""), rows[1]]
    expected += [(None, ""), (-4, ""), expected[1]]

    result_rows = extract_main_text(create_pages_df(spark, rows)).collect()
    assert_same_rows([(row.page_id, row.text) for row in result_rows], expected)
    assert all(
        row.n_chars == len(row.text) and row["a.b"] == "extra" for row in result_rows
    )


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(
    "sizes", [(2_000, 30, 2), (3,) * 60], ids=["small sections", "60 layouts"]
)
def test_removes_template_from_sections_under_two_percent_of_host(spark, sizes):
    rng, rows, expected = random.Random(2), [], []
    for section, size in enumerate(sizes):
        for article in (random_text(rng, 40) for _ in range(size)):
            html = f'<div class="x{"y" * section}">{make_page_without_hints(f"<p>{article}")}</div>'
            expected.append((len(rows), f"News\n{article}"))
            rows.append((len(rows), "//example.org", html))
    # Add many duplicates with a null id, plus one on another host, where the template does not apply.
    rows += [(None, "//example.org", html)] * 30 + [(-1, "//other.example", html)]
    expected += [(None, expected[-1][1])] * 30 + [(-1, main_text(html, {}))]
    assert "Gazette" in expected[-1][1]

    result_df = extract_main_text(create_pages_df(spark, rows)).select(
        "page_id", "text"
    )
    assert_same_rows(result_df.collect(), expected)


def reference_style_tree(pages):
    """Build one site's style tree directly from the definitions of style and block entropy."""
    style_counts = defaultdict(Counter)
    text_page_counts = defaultdict(Counter)
    for nodes, blocks in map(read_page, pages):
        for node in nodes:
            style_counts[node.path][tuple(node.style)] += 1
        for path, text in {(nodes[block.node].path, block.text) for block in blocks}:
            text_page_counts[path][text] += 1

    tree = {}
    for path, counts in style_counts.items():
        if (n := counts.total()) > 1:
            presentation = -sum(k / n * math.log(k / n, n) for k in counts.values())
            block_stats = [
                (k * len(text), math.log(k, n))
                for text, k in text_page_counts[path].items()
            ]
            block_entropy = sum(size * entropy for size, entropy in block_stats)
            block_entropy /= sum(size for size, _ in block_stats) or 1
            tree[path] = presentation, 1 - block_entropy * (1 - 1 / n**2)
    return tree


def test_sites_without_markup_hints_match_reference_style_tree(spark):
    rng = random.Random(3)
    wrappers = {
        "plain": "",
        "form": "<form>",
        "theme": '<div class="content-sidebar-wrap">',
    }
    rows, expected = [], []
    for host, wrapper in wrappers.items():
        articles = [random_text(rng, 250) for _ in range(30)]
        pages = [
            wrapper + make_page_without_hints(f"<p>{article}") for article in articles
        ]
        tree = reference_style_tree(pages)
        for article, html in zip(articles, pages):
            assert main_text(html, {}) != main_text(html, tree) == f"News\n{article}"
            expected.append((len(rows), f"News\n{article}"))
            rows.append((len(rows), f"//{host}.example", html))
    result_df = extract_main_text(create_pages_df(spark, rows)).select(
        "page_id", "text"
    )
    assert_same_rows(result_df.collect(), expected)


def test_two_versions_of_untagged_article_are_not_treated_as_template(spark):
    article = random_text(random.Random(4), 30)
    pages = [f"<div><p>{article}</div><div>Seen {n} times</div>" for n in range(2)]
    result_df = extract_main_text(
        create_pages_df(spark, [(1, "//example.org", html) for html in pages])
    )
    assert [row.text.splitlines()[0] for row in result_df.collect()] == [article] * 2


def test_keeps_tagged_article_repeated_on_every_page(spark):
    rows = [
        (n, "//example.org", f"<nav>{n}</nav><article>One story</article>")
        for n in range(3)
    ]
    assert {
        row.text for row in extract_main_text(create_pages_df(spark, rows)).collect()
    } == {"One story"}


def test_empty_input(spark):
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
