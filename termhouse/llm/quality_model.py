"""Train and apply a document quality classifier using boosted trees over text statistics.

``extract_document_features`` scans each text once; persist its narrow output to reuse it for both
training and scoring.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, xxhash64

from termhouse.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from termhouse.llm.documents import sanitize_text
from termhouse.llm.statistics import RATIOS, compute_text_statistics
from termhouse.operators.joins import lookup
from termhouse.sources.scratch import materialise, persist_and_aggregate, release
from termhouse.sources.shipping import ship_package

FEATURES = ("n_words", *RATIOS)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and full-text ``FEATURES`` (all 0 for null or empty text)."""
    stats_df = docs.select(
        "doc_id", compute_text_statistics(sanitize_text()).alias("statistics")
    )
    return stats_df.select("doc_id", *[f"statistics.{name}" for name in FEATURES])


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit a model that predicts ``labels.quality`` (0 or 1) from ``features``.

    Trains on at most ``max_examples`` labelled documents, sampled uniformly by a hash of their ids.
    Null ids and non-binary labels are ignored, multiple labels for a document are averaged, and
    duplicate rows are dropped. With no training examples, the model always predicts 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    examples, count = persist_and_aggregate(
        materialise, lookup(features, mean_labels, ["doc_id"]).distinct()
    )

    hash_bucket = pmod(xxhash64("doc_id"), lit(max(count, 1)))
    sampled_df = examples.filter(hash_bucket < max_examples).orderBy(
        hash_bucket, "doc_id", *FEATURES
    )
    sample = sampled_df.limit(max_examples).toArrow()
    release(examples)
    feature_matrix = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_boosted_trees(
        feature_matrix, sample["label"].to_numpy(), boosting_params
    )


def score_quality(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1."""
    ship_package(features.sparkSession)

    @arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(model.predict(np.column_stack(columns)))

    return features.select("doc_id", score(*FEATURES).alias("score"))
