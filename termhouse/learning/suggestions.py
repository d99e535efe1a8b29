"""Predict lesson types and each user's next command."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, least, lit

from termhouse.analytics.activity import with_next_command
from termhouse.functions.dates import start_of_day, week_start
from termhouse.model.feeds import LESSON_KEY, ROOM_KEY
from termhouse.operational.records import CleanFeeds, Records
from termhouse.operators.backoff import predict_by_backoff
from termhouse.operators.joins import lookup
from termhouse.sources.scratch import materialise

# The context with the week is tried first because it distinguishes exam sessions from term time.
_LESSON_CONTEXTS = (
    ("auditorium_type", "audience", "week"),
    ("auditorium_type", "audience"),
    ("auditorium_type",),
)
_COMMAND_CONTEXTS = (("tg_id", "command_name"), ("command_name",))


def predict_lesson_types(feeds: CleanFeeds, cutoff: date) -> DataFrame:
    """Return a ``predicted_type`` for lessons that are untyped, UNKNOWN, or on or after ``cutoff``.

    The features are the room type and whether one, two or more groups attend. This reads the feed
    directly because the store does not link groups to untyped lessons.
    """
    audience = least(count_distinct("group_name"), lit(3))
    lessons = feeds.lesson_rows.groupBy(*LESSON_KEY).agg(audience.alias("audience"))
    is_example = (col("lesson_type") != "UNKNOWN") & (col("lesson_date") < cutoff)
    features = materialise(
        lookup(
            lessons, feeds.rooms.select(*ROOM_KEY, "auditorium_type"), ROOM_KEY, "left"
        )
        .withColumn("week", week_start("lesson_date"))
        .withColumn("is_example", is_example.eqNullSafe(True))
    )
    examples = features.filter("is_example").withColumnRenamed("lesson_type", "label")
    predictions = predict_by_backoff(
        examples, features.filter("NOT is_example"), _LESSON_CONTEXTS, min_examples=5
    )
    return predictions.selectExpr(*LESSON_KEY, "prediction AS predicted_type")


def predict_next_commands(records: Records, cutoff: date) -> DataFrame:
    """Return the actual and predicted next command for each named command on or after ``cutoff``.

    The model is a per-user Markov chain trained on transitions before ``cutoff``. It backs off to
    all users' transitions when a user has too few examples.
    """
    commands = records.actions().filter(
        "action_type = 'COMMAND' AND command_name IS NOT NULL"
    )
    transitions = materialise(with_next_command(commands))
    labelled = transitions.withColumn("label", col("next.command_name"))
    examples = labelled.filter(col("next.action_ts") < start_of_day(cutoff))
    recent = transitions.filter(col("action_ts") >= start_of_day(cutoff))
    predictions = predict_by_backoff(
        examples, recent, _COMMAND_CONTEXTS, min_examples=5
    )
    return predictions.selectExpr(
        "tg_id",
        "action_ts",
        "command_name",
        "next.command_name AS next_command",
        "prediction AS predicted_command",
    )
