"""Tests for rule-based quality filters and the quality model. Low-quality texts are synthetic."""

import numpy as np
import pytest

from termhouse.llm import queries
from termhouse.llm.boosting import BoostingParams, fit_boosted_trees
from termhouse.llm.quality_model import (
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from termhouse.llm.quality_rules import Threshold, drop_low_quality, check_quality
from termhouse.llm.statistics import COUNTS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_on_sample,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import (
    to_multiset,
    get_final_plan,
    frame,
    collect_row_counts,
    get_sample_dir,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_counts_match_reference_sql(spark):
    assert_matches_on_sample(spark, queries.quality_verdicts, "text_counts")


def test_text_counts_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a\tb\nc": (7, 7, 0, 0, 6),
        "ab c d x a bc d": (7, 9, 0, 0, 0),
        "x\n \n \nx\nx \nx\r": (4, 4, 0, 1, 4),
        "#\xa0<\U0001f600>\x0b|": (2, 6, 4, 0, 0),
        "up down " * 100_000: (200_000, 600_000, 0, 0, 200_000),
    }
    checked_df = check_quality(documents(spark, list(enumerate(expected))))
    expected_rows = [
        (doc_id, *counts) for doc_id, counts in enumerate(expected.values())
    ]
    assert collect_row_counts(checked_df, "doc_id", *COUNTS) == to_multiset(
        expected_rows
    )


def test_each_rule_flags_only_its_violation_and_thresholds_are_inclusive(spark):
    lines = [prose(seed, 12) for seed in range(8)]
    failing_texts = {
        "n_words": prose(1, 49),
        "repeat_word_ratio": " ".join([prose(1, 30)] * 2),
        "mean_word_length": prose(1) + "x" * 600,
        "symbols_per_word": prose(1) + "#" * 9,
        "stop_word_ratio": prose(1).replace(" ", "q "),
        "upper_case_ratio": prose(1) + " " + prose(2).upper(),
        "digit_ratio": prose(1) + "7" * 200,
        "words_per_line": prose(1)
        .replace("the ", "the_")
        .replace("of ", "of_")
        .replace(" ", "\n"),
        "dup_line_ratio": prose(1) + "\nAgain." * 4,
        "bullet_line_ratio": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}.. " for line in lines),
    }
    docs = documents(
        spark, [*enumerate(failing_texts.values()), (99, prose(1, 50) + "#" * 5)]
    )
    failed = dict(check_quality(docs).select("doc_id", "failed").collect())
    assert failed == {doc_id: [rule] for doc_id, rule in enumerate(failing_texts)} | {
        99: []
    }


def test_filter_preserves_full_rows_and_uses_single_projection(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, *[(None, prose(1))] * 2])
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_row_counts(filtered_df) == collect_row_counts(
        docs.filter(docs.text == prose(1))
    )
    assert drop_low_quality(docs, []).count() == docs.count()
    assert check_quality(documents(spark, [])).isEmpty()

    plan = get_final_plan(
        queries.quality_verdicts(spark, str(get_sample_dir("sf0.001")))
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Generate"))
    assert plan.count("regexp_extract_all(coalesce") == 1


def test_threshold_rejects_unknown_statistic():
    with pytest.raises(ValueError, match="charm"):
        Threshold("charm", least=1)


def test_trees_learn_interaction_and_vectorized_traversal_matches_naive_traversal():
    features = np.random.default_rng(1).random((3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    model = fit_boosted_trees(
        features[:2000], labels[:2000], BoostingParams(trees=30, depth=3)
    )
    scores = model.predict(features[2000:])
    assert np.mean((scores > 0.5) == labels[2000:]) > 0.97

    def get_leaf_value(row, root):
        node = 0
        while node < 7:
            node = (
                2 * node
                + 1
                + (row[model.feature[root + node]] > model.threshold[root + node])
            )
        return model.value[root + node]

    logits = [
        sum(get_leaf_value(row, 15 * tree) for tree in range(30))
        for row in features[2000:2050]
    ]
    assert scores[:50] == pytest.approx(
        1 / (1 + np.exp(-model.prior - np.array(logits)))
    )


def test_held_out_labels_are_predicted_without_leaking_into_training(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.01")
    labels = queries.read_table(spark, str(sample_dir), "labels")
    scores = queries.quality_scores(spark, str(sample_dir))
    labeled_df = scores.join(labels, "doc_id")
    held_out = labeled_df.filter("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in held_out]) > 0.95

    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    flipped_df = labeled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_row_counts(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_row_counts(scores)


def test_model_trained_on_bounded_sample_scores_edge_case_rows(spark):
    rows = [(n, prose(n) + "$$$ " * 40 * (n % 2)) for n in range(200)]
    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS, (500, prose(500, 50_000))])
    features = extract_document_features(docs)
    model = fit_quality_model(
        features, add_conflicting_columns(frame(spark, LABELS_SCHEMA, labels)), 60
    )
    scores = score_quality(features, model).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert all((score > 0.5) == (n % 2 == 0) for n, score in scores if n in range(200))

    untrained_model = fit_quality_model(features, frame(spark, LABELS_SCHEMA, []))
    assert set(
        collect_row_counts(score_quality(features, untrained_model), "score")
    ) == {(0.5,)}
    assert score_quality(
        extract_document_features(documents(spark, [])), model
    ).isEmpty()
