"""Tests that lines are removed as boilerplate only when they occur on enough distinct sites."""

from termhouse.llm import queries
from termhouse.llm.boilerplate import (
    drop_boilerplate,
    strip_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_matches_on_sample,
    documents,
    prose,
)
from tests.support import to_multiset, collect_row_counts


def test_stripped_texts_match_reference_sql(spark):
    assert_matches_on_sample(spark, queries.texts_without_boilerplate, "stripped_texts")


def test_counts_only_distinct_sites_and_preserves_other_lines(spark):
    def make_page(seed, *lines):
        return "\n".join([prose(seed), *lines, ""])

    rows = [
        (1, make_page(1, "Cookies!", "", "Our motto", "Cookies!"), "a"),
        (2, make_page(2, " Cookies!\r", "", "Our motto"), "b"),
        (3, make_page(3, "Our motto"), "b"),
        (4, make_page(4, "Our motto", *["Cookies!"] * 30_000), None),
        *[(5, make_page(5, "", "Cookies!"), "c")] * 2,
        (5, "Cookies!", "c"),
        *[(*row, None) for row in EDGE_CASE_ROWS],
    ]
    stripped_df = strip_boilerplate(
        documents(spark, rows, "source string"), min_sites=3
    )
    assert collect_row_counts(stripped_df) == to_multiset(
        [
            (1, 2, make_page(1, "", "Our motto")),
            (2, 1, make_page(2, "", "Our motto")),
            (3, 0, make_page(3, "Our motto")),
            (4, 30_000, make_page(4, "Our motto")),
            *[(5, 1, make_page(5, ""))] * 2,
            (5, 1, ""),
            *[(doc_id, 0, text) for doc_id, text in EDGE_CASE_ROWS],
        ]
    )


def test_deduplicates_mirrored_text_and_updates_lengths(spark):
    mirrored_text = f"{prose(1)}\n{prose(2)}"
    rows = [(n, mirrored_text, f"site {n}", 0) for n in range(1, 6)]
    rows += [(6, f"Mine.\n{prose(2)}", "site 6", 0), (7, None, None, None)]
    docs_df = documents(spark, rows, "source string", "n_chars bigint")
    cleaned_df = drop_boilerplate(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [rows[0], (6, "Mine.", "site 6", 5), rows[-1]]
    assert collect_row_counts(cleaned_df) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_exact_counts_correct_sketch_error_near_threshold(spark):
    occurrences_df = spark.range(1, 900).selectExpr(
        "id AS line",
        "explode(sequence(id * 1000, id * 1001 - 1)) AS site",
        "id AS doc_id",
    )
    boilerplate_df = find_boilerplate_lines(occurrences_df, min_sites=300, precision=7)
    assert collect_row_counts(boilerplate_df, "line") == to_multiset(
        zip(range(300, 900))
    )
