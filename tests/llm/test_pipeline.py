"""End-to-end tests for the corpus pipeline, using a synthetic corpus and benchmark."""

import numpy as np
import pytest

import corpus_pipeline
from termhouse.llm import queries
from termhouse.llm.queries import PACKING_TOKENIZER
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_reference_token_ids, prose
from tests.support import to_multiset, frame


def write_corpus(spark, data_dir, doc_rows, benchmark_rows):
    documents(spark, doc_rows, "source string").write.parquet(
        str(data_dir / "documents.parquet")
    )
    benchmark_df = frame(spark, "item_id bigint, text string", benchmark_rows)
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))


def run_pipeline(spark, data_dir, doc_rows, benchmark_rows):
    write_corpus(spark, data_dir, doc_rows, benchmark_rows)
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_removes_low_quality_text_boilerplate_duplicates_and_leaks_before_packing(
    spark, tmp_path
):
    clean_texts = {**{n: prose(n) for n in range(6)}, None: prose(6)}
    rows = [
        (n, f"{text}\nAll rights reserved.", f"site {n}")
        for n, text in clean_texts.items()
    ]
    rows += [
        rows[0],
        (10, prose(10).replace(" ", "### "), "site 1"),
        (11, prose(1) + " Nearly.", None),
        (12, f"{prose(12)} {prose(99, 30)}", "site 2"),
        *[(*row, None) for row in EDGE_CASE_ROWS],
    ]
    pieces = run_pipeline(spark, tmp_path, rows, [(1, prose(99, 30))])
    expected_token_ids = get_reference_token_ids(
        PACKING_TOKENIZER, list(clean_texts.values())
    )
    assert to_multiset(
        (piece.doc_id, *np.frombuffer(piece.ids, "<u4")) for piece in pieces
    ) == to_multiset(
        (doc_id, *ids) for doc_id, ids in zip(clean_texts, expected_token_ids)
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == []


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.near_duplicate_components,
        queries.packed_pieces,
        queries.quality_scores,
        queries.texts_without_boilerplate,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    write_corpus(spark, tmp_path, [], [])
    frame(spark, "doc_id bigint, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert query(spark, str(tmp_path)).collect() == []
