"""A frequency-based backoff classifier for categorical features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from termhouse.operators.joins import lookup
from termhouse.sources.scratch import materialise


def predict_by_backoff(
    train_df: DataFrame,
    df: DataFrame,
    contexts: Sequence[Sequence[str]],
    min_examples: int,
) -> DataFrame:
    """Add a ``prediction`` column to ``df`` based on the ``label`` frequencies in ``train_df``.

    ``contexts`` are lists of feature columns, most specific first. Each row gets the most frequent
    label of the first context in which at least ``min_examples`` training rows match its features,
    falling back to the most frequent label overall. The model stays distributed and is applied
    with joins, so high-cardinality features such as user ids are supported.
    """
    features = list(
        dict.fromkeys(feature for context in contexts for feature in context)
    )
    counts = materialise(train_df.groupBy(*features, "label").count())
    most_frequent_label = F.min(struct(-col("seen"), "label"))["label"]

    def count_labels(context: Sequence[str]) -> DataFrame:
        return counts.groupBy(*context, "label").agg(F.sum("count").alias("seen"))

    predictions = df
    prediction_cols = [f"_guess_{level}" for level in range(len(contexts))]
    for prediction_col, context in zip(prediction_cols, contexts):
        context_labels = (
            count_labels(context)
            .groupBy(*context)
            .agg(
                when(F.sum("seen") >= min_examples, most_frequent_label).alias(
                    prediction_col
                )
            )
            .dropna(subset=[prediction_col])
        )
        predictions = lookup(
            predictions, context_labels, context, "left", nulls_match=True
        )
    default_label = count_labels([]).agg(most_frequent_label).scalar()
    return predictions.select(
        *df.columns, coalesce(*prediction_cols, default_label).alias("prediction")
    )
