"""Model entry points that run as queries over a directory of input tables.

Each model is trained on historical data only and then applied to the days up to the run date, so
that predictions can be compared with actual outcomes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termhouse.learning.automation import compute_automation_scores, with_reviews
from termhouse.learning.inactivity import predict_inactivity_risk
from termhouse.learning.load_forecast import forecast_week
from termhouse.learning.segments import segment_users_by_time_of_day
from termhouse.learning.suggestions import predict_lesson_types, predict_next_commands
from termhouse.operational.records import CleanFeeds
from termhouse.settings import DEFAULT_RUN
from termhouse.sources.inputs import ParquetInputs

_LAST_WEEK = DEFAULT_RUN.days_ago(6)
_LAST_FORTNIGHT = DEFAULT_RUN.days_ago(13)
_THIS_MONTH = DEFAULT_RUN.run_date.replace(day=1)


def predict_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted inactivity risk and actual outcome for the last two weeks.

    The risk is a probability, so reminders can target the users most likely to churn.
    """
    return predict_inactivity_risk(
        CleanFeeds.in_folder(spark, data_dir), _LAST_FORTNIGHT
    )


def forecast_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual command and API call counts for each hour of the last week.

    Used for capacity planning. ``last_week`` is the naive baseline the forecast should beat.
    """
    return forecast_week(CleanFeeds.in_folder(spark, data_dir), _LAST_WEEK)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by the time of day they send commands.

    Segments 1 to 4 roughly correspond to night, morning, afternoon and evening.
    """
    return segment_users_by_time_of_day(CleanFeeds.in_folder(spark, data_dir))


def predict_lesson_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of this month's lessons and of earlier lessons with an unknown type.

    A lesson without a type is not linked to any group, so imputing it restores its attendance.
    """
    return predict_lesson_types(CleanFeeds.in_folder(spark, data_dir), _THIS_MONTH)


def predict_next_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next command for each command in the last two weeks.

    Uses the user's own history when there is enough of it, and all users' history otherwise.
    """
    return predict_next_commands(CleanFeeds.in_folder(spark, data_dir), _LAST_FORTNIGHT)


def detect_automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each account's volume, rhythm and command mix suggest a script or shared screen.

    Such accounts distort the activity reports; ``is_automated`` marks those to leave out.
    """
    return compute_automation_scores(CleanFeeds.in_folder(spark, data_dir))


def review_web_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return automation scores for web client users, joined to the latest moderator verdicts.

    Moderators should first recheck accounts where the score and verdict disagree, then flagged
    accounts that have not been reviewed.
    """
    inputs = ParquetInputs(spark, data_dir)
    web_actions = inputs["web_actions"].withColumn("metadata", lit(None).cast("string"))
    feeds = CleanFeeds({"raw_users": inputs["raw_users"], "raw_actions": web_actions})
    return with_reviews(compute_automation_scores(feeds), inputs["account_reviews"])
