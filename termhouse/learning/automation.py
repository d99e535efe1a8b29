"""Telling scripts and shared screens from people, so that reports can leave them out.

Each account is scored on four signals from 0 to 1, over its events of all types:

* ``volume``: it sends far more events than the typical account.
* ``rhythm``: its events keep to some period or to the clock, or fill more hours than a person's do.
* ``monotony``: it repeats itself more than the typical account does.
* ``unprompted``: it calls the API without the commands that make a person's client do so.
"""

from math import tau

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    array_append,
    avg,
    bit_count,
    col,
    cos,
    count_if,
    explode,
    floor,
    greatest,
    hour,
    hypot,
    least,
    lit,
    log,
    lower,
    max_by,
    minute,
    second,
    sin,
    sqrt,
    struct,
    to_date,
    translate,
    try_divide,
    when,
)

from termhouse.functions.bits import bitmap_agg
from termhouse.functions.dates import micros_between
from termhouse.operational.records import Records
from termhouse.operators.sequences import with_next_event
from termhouse.sources.scratch import materialise, persist_and_aggregate, release

# Schedulers fire on whole multiples of this many seconds, even if they skip most of them.
_SCHEDULER_PERIOD_SECONDS = 300
# Gaps count as equal within about 20%, plus a jitter allowance. The tolerance stops growing beyond
# the long-gap threshold, so that a person's daily routine is not mistaken for a timer.
_GAP_TOLERANCE = 0.2
_JITTER_SECONDS = 2
_LONG_GAP_SECONDS = 600

# Scaling bounds per feature: (maximum for human accounts, minimum for automated accounts).
_HOURS_PER_DAY_BOUNDS = (3, 7)
_ALIGNMENT_BOUNDS = (0.2, 0.7)
_REGULARITY_BOUNDS = (0.05, 0.25)
_EXCESS_CALLS_BOUNDS = (0.1, 0.4)

_WEIGHTS = {"volume": 0.3, "rhythm": 0.5, "monotony": 0.2}
_THRESHOLD = 0.5


def _min_max_scale(value: Column, low: float, high: float) -> Column:
    """Scale ``value`` linearly from [low, high] to [0, 1], clipping outliers and mapping null to 0."""
    return least(greatest((value - low) / (high - low), lit(0.0)), lit(1.0))


def compute_automation_scores(records: Records) -> DataFrame:
    """Return the signals, overall ``score`` and ``verdict`` for every user with an event.

    The verdict is ``script``, ``shared screen`` or ``person``. Regular gaps or unprompted calls are
    each enough to classify an account as a script. Volume and monotony never suffice without the
    rhythm signal, so highly active students are not flagged.
    """
    events_df = materialise(records.actions())
    log_events = log("events")
    quartiles = approx_percentile(log_events, [0.25, 0.75])
    baseline_agg = array_append(quartiles, approx_percentile("repetition", 0.5))
    features_df = _compute_activity_features(events_df).join(
        _compute_regularity(events_df), "tg_id", "left"
    )
    accounts_df, baselines = persist_and_aggregate(
        materialise, features_df, baseline_agg
    )
    release(events_df)
    q1, q3, median_repetition = (value or 0.0 for value in baselines or (0.0, 0.0, 0.0))
    iqr = max(q3 - q1, 1.0)

    regularity_score = _min_max_scale(col("regularity"), *_REGULARITY_BOUNDS)
    periodicity_score = greatest(
        regularity_score, _min_max_scale(col("alignment"), *_ALIGNMENT_BOUNDS)
    )
    signals = {
        "volume": _min_max_scale(log_events, q3, q3 + 2 * iqr),
        "rhythm": greatest(
            periodicity_score,
            _min_max_scale(col("hours_per_day"), *_HOURS_PER_DAY_BOUNDS),
        ),
        "monotony": _min_max_scale(
            col("repetition"), median_repetition, median_repetition + 0.25
        ),
        "unprompted": _min_max_scale(col("excess_calls"), *_EXCESS_CALLS_BOUNDS),
    }
    weighted_score = sum(weight * col(signal) for signal, weight in _WEIGHTS.items())
    is_automated = col("score") > _THRESHOLD
    is_script = greatest(periodicity_score, "unprompted") >= _THRESHOLD
    automation_type = when(is_script, "script").otherwise("shared screen")
    return (
        accounts_df.withColumns(signals)
        .withColumn("score", greatest(weighted_score, regularity_score, "unprompted"))
        .withColumn("verdict", when(is_automated, automation_type).otherwise("person"))
        .withColumn("is_automated", is_automated)
    )


def with_reviews(scores_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Add each account's latest review label (``reviewed_as``) and a mismatch flag (``disagrees``).

    Reviews without one of the three known verdicts are ignored, and undated reviews sort as oldest.
    """
    normalised_df = reviews_df.withColumn(
        "verdict", translate(lower("verdict"), "_", " ")
    )
    valid_df = normalised_df.filter(
        col("verdict").isin("person", "script", "shared screen")
    )
    latest_verdict = max_by("verdict", struct("review_date", "review_id")).alias(
        "reviewed_as"
    )
    joined_df = scores_df.join(
        valid_df.groupBy("tg_id").agg(latest_verdict), "tg_id", "left"
    )
    return joined_df.withColumn("disagrees", col("verdict") != col("reviewed_as"))


def _discount_sampling_error(proportion: Column, sample_size: Column) -> Column:
    """Subtract a margin for sampling error from ``proportion``, with a floor of zero."""
    return F.round(greatest(proportion - 2 / sqrt(sample_size), lit(0)), 6)


def _compute_activity_features(events_df: DataFrame) -> DataFrame:
    """Compute the per-user features that need only simple aggregations.

    ``alignment`` is the mean resultant length of the event phases within the scheduler period.
    ``excess_calls`` is the number of API calls in excess of commands, as a fraction of all events.
    ``repetition`` is the probability that two of the user's commands have the same name.
    """
    phase = (60 * minute("action_ts") + second("action_ts")) * (
        tau / _SCHEDULER_PERIOD_SECONDS
    )
    is_command, is_api_call = (
        col("action_type") == action_type for action_type in ("COMMAND", "API_CALL")
    )
    daily_df = events_df.groupBy("tg_id", to_date("action_ts")).agg(
        F.count("*").alias("sent"),
        (count_if(is_api_call) - count_if(is_command)).alias("excess"),
        bit_count(bitmap_agg(hour("action_ts"))).alias("hours"),
        F.sum(cos(phase)).alias("east"),
        F.sum(sin(phase)).alias("north"),
    )
    event_count = F.sum("sent")
    mean_resultant_length = hypot(F.sum("east"), F.sum("north")) / event_count
    activity_df = daily_df.groupBy("tg_id").agg(
        event_count.alias("events"),
        F.count("*").alias("active_days"),
        avg("hours").alias("hours_per_day"),
        _discount_sampling_error(mean_resultant_length, F.sum("hours")).alias(
            "alignment"
        ),
        _discount_sampling_error(F.sum("excess") / event_count, event_count).alias(
            "excess_calls"
        ),
    )

    count = col("count").cast("double")
    repetition = try_divide(
        F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
    )
    command_counts_df = (
        events_df.filter(is_command).groupBy("tg_id", "command_name").count()
    )
    return activity_df.join(
        command_counts_df.groupBy("tg_id").agg(repetition.alias("repetition")),
        "tg_id",
        "left",
    )


def _compute_regularity(events_df: DataFrame) -> DataFrame:
    """Compute each user's largest fraction of near-equal gaps between events of the same type.

    Each gap is counted in two overlapping bins, so that no period is split by a bin boundary.
    """
    series_df = events_df.select(
        struct("tg_id", "action_type").alias("series"), "action_ts"
    )
    gap_seconds = micros_between("action_ts", "next.action_ts") / 1e6 + _JITTER_SECONDS
    gap_ratio = gap_seconds / _LONG_GAP_SECONDS
    gap_bin = floor(
        when(gap_ratio < 1, log(gap_ratio)).otherwise(gap_ratio - 1) / _GAP_TOLERANCE
    )
    histogram_df = (
        with_next_event(series_df, "series", "action_ts", [], stretch_seconds=3600)
        .filter("next IS NOT NULL")
        .select("series.tg_id", explode(array(gap_bin, gap_bin + 1)).alias("band"))
        .groupBy("tg_id", "band")
        .count()
    )
    gap_count = F.sum("count") / 2
    regularity = _discount_sampling_error(F.max("count") / gap_count, gap_count)
    return histogram_df.groupBy("tg_id").agg(regularity.alias("regularity"))
