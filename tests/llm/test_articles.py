"""Tests for article extraction from HTML. All pages, including malformed ones, are synthetic."""

import html
import re
from random import Random

import pytest

from termhouse.llm import queries
from termhouse.llm.articles import extract_main_text
from termhouse.llm.page_tree import parse_page
from termhouse.llm.tree_matching import match_trees
from termhouse.llm.wrappers import extract_articles
from tests.llm.corpus import prose, add_conflicting_columns
from tests.support import to_multiset, frame, collect_row_counts, get_sample_dir

PAGES_SCHEMA = "page_id bigint, url string, html string"


def parse_and_extract_articles(*pages):
    return extract_articles(list(map(parse_page, pages)))


def article(number):
    return f"Title {number} {prose(number, 40)} {prose(-number, 30)}"


def unmarked_page(number):
    """Build a page with no boilerplate hints in its markup, whose longest block is template text."""
    comments = "".join(
        f"<div class=c><p>{prose(100 * number + n, 25)}</div>" for n in range(3)
    )
    return (
        f"<body><div><a href=/>Home</a> <a href=/{number}>Page {number}</a></div>"
        + "<div class=n>We use biscuits.</div>" * (number % 2)
        + f"<div><div><p>{prose(999, 200)}</div><div><h1>Title {number}</h1>"
        f"<p>{prose(number, 40)}<div class=x>Buy thing {number % 2}!</div>"
        f"<p>{prose(-number, 30)}<p>Tell your friends.</div><div>{comments}</div></div>"
        f"<div>Served in {number} ms</div>"
    )


def test_tree_matching_is_top_down_and_preserves_sibling_order():
    def make_tree(label, *children):
        return label, tuple(
            make_tree(child) if isinstance(child, str) else child for child in children
        )

    left = make_tree("r", "a", make_tree("b", "x", "y", "z"), "c")
    right = make_tree("r", make_tree("b", "x", "z"), "a", "c", make_tree("d", "y"))
    matching = match_trees(left, right)
    assert matching.size == 5 and [pair[:2] for pair in matching.children] == [
        (1, 0),
        (2, 2),
    ]
    assert match_trees(left, make_tree("s", "a")).size == 0


def test_long_child_lists_are_fully_aligned():
    children = tuple((f"c{n}", ()) for n in range(150))
    matching = match_trees(("r", children), ("r", (("extra", ()),) * 70 + children))
    assert [pair[:2] for pair in matching.children] == [(n, n + 70) for n in range(150)]


@pytest.mark.parametrize("depth", [64, 3000])
def test_removes_boilerplate_and_template_at_any_depth(depth):
    semantic_html = (
        "<nav>Menu</nav><article><p>a<div class=comments>b</div></article><footer>c"
    )
    assert parse_and_extract_articles("<div>" * depth + semantic_html) == ["a"]
    assert parse_and_extract_articles(
        "<p class=advert>b" + "<span>" * depth + "<p>a"
    ) == ["a"]
    pages = ["<div>" * depth + unmarked_page(number) for number in range(1, 7)]
    assert parse_and_extract_articles(*pages) == [
        article(number) for number in range(1, 7)
    ]


def test_infers_template_without_semantic_markup():
    pages = [unmarked_page(number) for number in range(1, 7)]
    assert parse_and_extract_articles(*pages) == [
        article(number) for number in range(1, 7)
    ]


def test_infers_separate_wrapper_for_each_layout_of_a_host():
    def make_table_page(number):
        return f"<table><tr><td>{prose(998, 300)}<td><h1>Note {number}</h1>{prose(number)}</table>"

    pages = [
        make_page(number)
        for number in range(1, 5)
        for make_page in (unmarked_page, make_table_page)
    ]
    assert parse_and_extract_articles(*pages)[:2] == [article(1), f"Note 1 {prose(1)}"]


def test_exact_and_near_duplicates_are_not_treated_as_template():
    endings = ["Same.", "Same.", "Other.", "Third.", "Fourth."]
    pages = [f"<article><h1>News</h1><p>{prose(1)}<p>{ending}" for ending in endings]
    assert parse_and_extract_articles(*pages) == [
        f"News {prose(1)} {ending}" for ending in endings
    ]


@pytest.mark.parametrize(
    "tag", ["blockquote", "pre", "h2", "ul", "pre class=code", "div"]
)
def test_preserves_block_shared_only_by_near_duplicates(tag):
    quote = f"<{tag}>Quoted words.</{tag.split()[0]}>"
    pages = [
        f"<article><p>{prose(0)} {n}</p>{quote}<p>Tell your friends." for n in range(3)
    ]
    pages += [f"<article><p>{prose(n)}<p>Tell your friends." for n in range(3, 128)]
    expected = [f"{prose(0)} {n} Quoted words." for n in range(3)]
    assert parse_and_extract_articles(*pages) == expected + [
        prose(n) for n in range(3, 128)
    ]


def test_removes_ad_shared_by_a_few_dissimilar_articles():
    pages = [
        f"<article><p>{prose(n)}" + "<div class=x>Buy!</div>" * (n < 3)
        for n in range(20)
    ]
    assert parse_and_extract_articles(*pages) == [prose(n) for n in range(20)]


def test_preserves_repeated_table_cells_and_anchored_headings():
    pages = [
        f"<article><h2 id=social-life>{n}</h2><p>{prose(n)}<table><td>{n % 2}</table></article>"
        for n in range(8)
    ]
    assert parse_and_extract_articles(*pages) == [
        f"{n} {prose(n)} {n % 2}" for n in range(8)
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a&amp;b &#x1F600;&eacute;\n\t c<b>d</b><br>e</p><p>f",
            "a&b \U0001f600é cd e f",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c --><p>a",
            "a",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>A</h1>by me</header>b",
            "A b",
        ),
        (
            "<article>a<aside>x</aside><form>y</form><p hidden>z<p>b<div id=comments>c",
            "a b",
        ),
        (
            "<form><div class='page with-sidebar'><main><p>a</main><nav>x</nav></div></form>",
            "a",
        ),
        (
            "<div><h1>A</h1><div class=body><p>bb cc</p><ul><li>dd<li>ee</ul></div>",
            "A bb cc dd ee",
        ),
        (
            "<article><p>a <a href=x>link</a>.<ul><li><a href=y>More</a></ul></article>",
            "a link.",
        ),
        ("<![oops]>a < b &#" + "9" * 5000 + "; </i></div>", "a < b �"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only furniture</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup_heuristics(markup, text):
    assert parse_and_extract_articles(markup) == [text]


def test_extraction_handles_malformed_html():
    rng = Random(1)
    tags = "div p a h1 td tr table li ul form nav main article header svg script br body".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} class=ad/>")
    ]
    fragments += ["text", "more ", "&#", "<!", "<![", "<?", "<", "'", "&amp"] * 3
    for _ in range(300):
        pages = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(4)]
        assert len(parse_and_extract_articles(*pages)) == 4


def test_extracted_text_matches_article_elements_on_sample(spark):
    sample_dir = str(get_sample_dir("sf0.01"))
    pages_df = queries.read_table(spark, sample_dir, "pages").drop("url")
    rows = queries.article_texts(spark, sample_dir).join(pages_df, "page_id").collect()
    assert len(rows) == pages_df.count()
    for row in rows:
        inner_text = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        assert row.text == " ".join(
            html.unescape(inner_text).split()
        ) and row.n_chars == len(row.text)


def test_splits_large_host_into_cohorts_and_handles_edge_cases(spark):
    urls = ["http://a.example/{}", "https://me@A.example:8/x?{}"]
    rows = [(n, urls[n % 2].format(n), unmarked_page(n)) for n in range(1, 90)]
    expected = [(n, url, article(n)) for n, url, _ in rows]
    edge_cases = [
        (90, None, None),
        (91, "no url", ""),
        (None, None, "a"),
        (92, "//b", prose(1, 100_000)),
    ]
    pages_df = add_conflicting_columns(
        frame(spark, PAGES_SCHEMA, rows + rows[:1] * 20 + edge_cases)
    )
    assert collect_row_counts(
        extract_main_text(pages_df, cohort_pages=30)
    ) == to_multiset(
        expected
        + expected[:1] * 20
        + [(n, url, text or "") for n, url, text in edge_cases]
    )
    assert extract_main_text(frame(spark, PAGES_SCHEMA, [])).isEmpty()


def test_partition_count_scales_with_page_count_without_changing_text(spark):
    pages_df = spark.range(60).selectExpr(
        "id AS page_id",
        "concat('https://one.example/', id) AS url",
        "concat('<div>Welcome</div><article><p>Story number ', id, '</p></article>') AS html",
    )
    articles_df = extract_main_text(pages_df, cohort_pages=10, task_pages=6)
    assert articles_df.rdd.getNumPartitions() == 10
    assert dict(articles_df.drop("url").collect()) == {
        n: f"Story number {n}" for n in range(60)
    }
