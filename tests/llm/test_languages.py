"""Tests cross-parsing against brute-force matching, and language detection on held-out data."""

from random import Random

import numpy as np
import pytest

from termhouse.llm import queries
from termhouse.llm.automaton import SuffixAutomaton
from termhouse.llm.languages import identify_languages, fit_language_models
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import to_multiset, collect_row_counts, get_sample_dir

# Transliterates the generated text to simulate a second language.
CYRILLIC = str.maketrans("abcdefghiklmnoprstu", "абцдефгхиклмнопрсту")


def codes(text):
    return np.array(list(map(ord, text)), np.int32)


def get_reference_phrases(text, training_text):
    phrase_count = 0
    while text:
        match_length = max(n for n in range(len(text) + 1) if text[:n] in training_text)
        phrase_count, text = phrase_count + 1, text[max(match_length, 1) :]
    return phrase_count


@pytest.mark.parametrize("length", [0, 1, 30, 2000])
def test_phrase_counts_match_brute_force_search(length):
    rng = Random(length)
    training_text = "".join(rng.choices("ab c中", k=length))
    texts = ["".join(rng.choices("aaabb cc中z\U0001f600", k=40)) for _ in range(200)]
    code_points = np.column_stack(list(map(codes, texts)))
    phrase_counts = SuffixAutomaton.of(codes(training_text)).count_phrases(code_points)
    assert phrase_counts.tolist() == [
        get_reference_phrases(text, training_text) for text in texts
    ]


def test_identifies_language_of_held_out_documents(spark):
    sample_dir = str(get_sample_dir("sf0.01"))
    held_out_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    assert all(0 <= row.score <= 1 for row in rows)


def test_prediction_uses_full_text_and_handles_edge_cases(spark):
    latin = prose(1, 3000)
    cyrillic = prose(2, 3000).translate(CYRILLIC)
    training_rows = [
        (1, latin, "la"),
        (2, latin, "twin"),
        (3, "x", "tiny"),
        (4, "12", "digits"),
    ]
    training_rows += [(None, cyrillic, "cy")] * 9 + [
        (5, None, "none"),
        (6, latin, None),
    ]
    models = fit_language_models(
        documents(spark, training_rows, "lang string"), specimen_chars=5000
    )
    assert set(models) == {"cy", "la", "tiny", "twin"}
    assert 4000 < models["cy"].length <= 5000

    mostly_cyrillic = prose(3, 10_000) + prose(4, 30_000).translate(CYRILLIC).upper()
    docs_df = documents(spark, [(1, mostly_cyrillic), (2, "12 + 3 ́"), *EDGE_CASE_ROWS])
    predictions_df = identify_languages(docs_df, models)
    expected_edge_cases = [
        (doc_id, "la" if (text or "").strip() else "und")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_row_counts(predictions_df, "doc_id", "lang_pred") == to_multiset(
        [(1, "cy"), (2, "und"), *expected_edge_cases]
    )
    assert collect_row_counts(
        predictions_df.filter("score > 0"), "doc_id"
    ) == to_multiset([(1,)])


def test_predicts_undetermined_without_labels_and_rejects_too_many_languages(spark):
    empty_df = documents(spark, [], "lang string")
    assert (
        fit_language_models(empty_df) == {}
        and identify_languages(empty_df, {}).isEmpty()
    )
    docs_df = documents(spark, [(1, "some", "a"), (2, "words", "b")], "lang string")
    assert collect_row_counts(
        identify_languages(docs_df, {}), "lang_pred", "score"
    ) == to_multiset([("und", 0.0)] * 2)
    with pytest.raises(ValueError, match="over 1 languages"):
        fit_language_models(docs_df, most_languages=1)
