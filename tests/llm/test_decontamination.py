"""Tests that q-gram filtering retains every full-alignment match. Benchmark items are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from termhouse.llm.decontamination import drop_contaminated, find_contamination
from termhouse.llm.qgrams import MatchConfig, PassageIndex
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns
from tests.support import frame, collect_row_counts

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_substring_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize("hits_at_once", [50, 500_000])
def test_search_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr("termhouse.llm.qgrams._HITS_AT_ONCE", hits_at_once)
    rng = Random(1)

    def generate_text(min_length, max_length):
        return "".join(rng.choices("abcd", k=rng.randint(min_length, max_length)))

    def apply_random_edits(text):
        for _ in range(rng.randrange(9)):
            pos = rng.randrange(len(text))
            text = text[:pos] + generate_text(0, 1) + text[pos + rng.randrange(2) :]
        return text

    passages = [generate_text(20, 30) for _ in range(8)]
    texts = [
        generate_text(0, 4)
        + apply_random_edits(rng.choice(passages))
        + generate_text(0, 4)
        for _ in range(200)
    ]
    texts += ["", passages[0][:12], passages[0][12:], "", "a"]
    expected = {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_substring_edit_distance(passage, text))
        <= len(passage) * 15 // 100
    }
    config = MatchConfig(window=30, edit_rate=0.15, least_length=20, q=4)
    matches = PassageIndex(pa.array(passages), config).search(pa.array(texts))
    by_edits_desc = sorted(
        zip(matches.edits, matches.text, matches.passage), reverse=True
    )
    assert {
        (text_idx, passage_idx): edits for edits, text_idx, passage_idx in by_edits_desc
    } == expected


def test_locates_exact_edited_and_partial_leaks_in_any_block(spark):
    item = prose(1, 50)
    other_item = prose(2, 30)
    long_text = prose(3, 200_000)
    items = [
        (1, item),
        (1, item),
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "one id"),
    ]
    rows = [
        (1, f"\U0001f600 ... {item} {prose(4)}"),
        (2, item.upper().replace(" ", " ,\n")),
        (3, "".join("x" if pos % 15 == 14 else char for pos, char in enumerate(item))),
        (4, prose(5) + item[45:142] + prose(6)),
        (5, f"{long_text} {other_item} {item}"),
        (6, prose(7) + item[:40]),
        *[(None, item)] * 2,
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    benchmark_df = add_conflicting_columns(frame(spark, BENCHMARK_SCHEMA, items))
    report_rows = find_contamination(docs_df, benchmark_df, block_chars=300).collect()
    assert len(report_rows) == len(rows + EDGE_CASE_ROWS)
    leaks = {row.doc_id: row.leaks for row in report_rows if row.contaminated}
    assert set(leaks) == {1, 2, 3, 4, 5, None}
    assert leaks[1] == [(1, 6, 5 + len(item), 0)]
    assert leaks[5][0] == (
        None,
        len(long_text) + 1,
        len(long_text) + len(other_item),
        0,
    )
    assert sum(row.n_items for row in report_rows) == 8

    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_row_counts(decontaminated_df) == collect_row_counts(
        documents(spark, [rows[5], *EDGE_CASE_ROWS])
    )


def test_empty_benchmark_removes_nothing(spark):
    docs_df = documents(spark, [(1, prose(1)), *EDGE_CASE_ROWS])
    assert collect_row_counts(
        drop_contaminated(docs_df, frame(spark, BENCHMARK_SCHEMA, []))
    ) == collect_row_counts(docs_df)


def test_rejects_edit_rate_above_qgram_lemma_bound():
    with pytest.raises(ValueError, match="edit rate"):
        MatchConfig(edit_rate=0.2)


@pytest.mark.parametrize("hits_at_once", [200, 500_000])
def test_finds_edited_excerpts_at_any_item_offset(monkeypatch, hits_at_once):
    monkeypatch.setattr("termhouse.llm.qgrams._HITS_AT_ONCE", hits_at_once)
    rng = Random(2)
    item = "".join(rng.choices("abcdefgh", k=104))
    windows = [item[start : start + 78] for start in range(len(item) - 77)]

    # Add synthetic noise: substitutions, insertions and deletions.
    def apply_random_edits(text, edits):
        for pos in sorted(rng.sample(range(len(text)), edits), reverse=True):
            text = text[:pos] + rng.choice(["x", "x" + text[pos], ""]) + text[pos + 1 :]
        return text

    texts = [
        apply_random_edits(window, edits) for window in windows for edits in (4, 7, 8)
    ]
    expected = {
        text_idx: edits
        for text_idx, text in enumerate(texts)
        if (
            edits := min(
                min_substring_edit_distance(window, text) for window in windows
            )
        )
        <= 7
    }
    assert 2 * len(windows) <= len(expected) < len(texts)
    matches = PassageIndex(pa.array([prose(1), item]), MatchConfig()).search(
        pa.array(texts)
    )
    by_edits_desc = sorted(zip(matches.edits, matches.text), reverse=True)
    assert {text_idx: edits for edits, text_idx in by_edits_desc} == expected


def test_multi_block_benchmark_is_not_collected_or_broadcast(spark, monkeypatch):
    items = [(item_id, prose(item_id, 30)) for item_id in range(6)]
    docs_df = documents(spark, items)
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, items).repartition(4)
    with monkeypatch.context() as patch:
        for method_name in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(type(benchmark_df), method_name, None)
        patch.setattr(type(spark.sparkContext), "broadcast", None)
        report_df = find_contamination(docs_df, benchmark_df, block_chars=300)
    assert {row.doc_id: row.leaks for row in report_df.collect()} == {
        item_id: [(item_id, 0, len(text) - 1, 0)] for item_id, text in items
    }
