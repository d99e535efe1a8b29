"""Predict user inactivity with a logistic regression on recency and frequency features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from termhouse.operational.records import Records
from termhouse.operators.sizing import estimate_num_tasks
from termhouse.sources.scratch import materialise, persist_and_aggregate

_MOST_STEPS = 1000


def predict_inactivity_risk(
    records: Records, cutoff: date, horizon_days: int = 14, training_periods: int = 8
) -> DataFrame:
    """Predict the ``risk`` of no activity in the horizon from ``cutoff`` for users seen before it.

    The model is trained on earlier cutoffs, spaced one horizon apart, whose labels were all known
    by ``cutoff``. ``went_idle`` is the actual outcome, included for evaluation.

    ``training_periods`` is the number of earlier cutoffs, which caps the training examples per
    user. Training uses all users, and each example covers the user's full history up to its cutoff.
    """
    examples_df = _build_examples(records, cutoff, horizon_days, training_periods)
    base_rate_agg = avg(when(col("periods_ago") > 0, col("went_idle").cast("int")))
    examples_df, base_rate = persist_and_aggregate(
        materialise, examples_df, base_rate_agg
    )
    if base_rate in (None, 0, 1):
        # The training set is empty or has only one class, so fall back to a constant.
        risk = lit(0.5 if base_rate is None else base_rate)
    else:
        risk = _fit_risk_model(examples_df.filter("periods_ago > 0"))
    scoring_df = examples_df.filter("periods_ago = 0")
    return scoring_df.select("tg_id", "idle_days", "went_idle", risk.alias("risk"))


def _fit_risk_model(examples_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so scoring needs no vectors or UDFs."""
    features = [
        log1p("idle_days"),
        log1p("recent_days"),
        log(col("active_days") / col("known_days")),
    ]
    training_df = examples_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("went_idle").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=_MOST_STEPS, tol=1e-4).fit(
        training_df
    )
    if model.summary.totalIterations >= _MOST_STEPS:
        raise ArithmeticError(f"the regression did not converge in {_MOST_STEPS} steps")
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def _build_examples(
    records: Records, cutoff: date, horizon_days: int, training_periods: int
) -> DataFrame:
    """Build point-in-time features and the ``went_idle`` label for each user and cutoff."""
    age = col("age")
    # Each task holds all its users' histories in memory, so the task count must scale with the log.
    active_days_df = records.active_days()
    num_tasks = estimate_num_tasks(records.action_rows())
    return (
        # There is one row per user and day. Repartition first to avoid shuffling the exploded rows.
        active_days_df.repartition(num_tasks, "tg_id")
        .withColumn("periods_ago", explode(sequence(lit(0), lit(training_periods))))
        .withColumn(
            "age", datediff(lit(cutoff), "day") - horizon_days * col("periods_ago")
        )
        .filter(age > -horizon_days)
        .groupBy("tg_id", "periods_ago")
        .agg(
            F.min(when(age > 0, age)).alias("idle_days"),
            F.max(age).alias("known_days"),
            count_if(age > 0).alias("active_days"),
            count_if(age.between(1, horizon_days)).alias("recent_days"),
            (F.min(age) > 0).alias("went_idle"),
        )
        .filter("active_days > 0")
    )
