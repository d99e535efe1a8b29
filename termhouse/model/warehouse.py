"""The star schema: six dimensions, two facts, a bridge and two rollups."""

from termhouse.model.feeds import ROOM_KEY
from termhouse.model.table import ForeignKey, Table

_VALIDITY_COLUMNS = {"valid_from": "date", "valid_to": "date", "is_current": "boolean"}


def _build_foreign_keys(*dimensions: Table) -> tuple[ForeignKey, ...]:
    """Build a foreign key to each dimension, named after that dimension's key column."""
    columns = [dimension.serial or dimension.key[0] for dimension in dimensions]
    return tuple(
        ForeignKey(column, parent, column)
        for column, parent in zip(columns, dimensions)
    )


DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "day_of_week": "int",
        "day_name": "string",
        "day_of_month": "int",
        "day_of_year": "int",
        "week_of_year": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "is_weekend": "boolean",
    },
    key=("date_key",),
    unique=(("date_key",), ("full_date",)),
)
DIM_GROUP = Table(
    "dim_group",
    {
        "group_key": "bigint",
        "group_id": "bigint",
        "group_name": "string",
        "enrollment_year": "int",
        "current_semester": "int",
        **_VALIDITY_COLUMNS,
    },
    nullable=("group_id", "enrollment_year", "current_semester", "valid_to"),
    serial="group_key",
    key=("group_name",),
)
DIM_SUBJECT = Table(
    "dim_subject",
    {"subject_key": "bigint", "subject_id": "bigint", "subject_name": "string"},
    nullable=("subject_id",),
    serial="subject_key",
    key=("subject_name",),
    unique=(("subject_name",),),
)
DIM_AUDITORIUM = Table(
    "dim_auditorium",
    {
        "auditorium_key": "bigint",
        "auditorium_id": "bigint",
        "auditorium_name": "string",
        "auditorium_number": "string",
        "building": "string",
        "floor_no": "int",
        "capacity": "int",
        "auditorium_type": "string",
    },
    nullable=("auditorium_id", "auditorium_number", "capacity"),
    serial="auditorium_key",
    key=ROOM_KEY,
)
DIM_LESSON_TIME = Table(
    "dim_lesson_time",
    {
        "lesson_time_key": "bigint",
        "lesson_number": "int",
        "start_time": "string",
        "end_time": "string",
    },
    serial="lesson_time_key",
    key=("lesson_number",),
    unique=(("lesson_number",),),
)
DIM_USER = Table(
    "dim_user",
    {
        "user_key": "bigint",
        "user_id": "bigint",
        "tg_id": "bigint",
        "version_no": "int",
        "group_key": "bigint",
        "is_admin": "boolean",
        **_VALIDITY_COLUMNS,
    },
    nullable=("user_id", "group_key", "valid_to"),
    serial="user_key",
    key=("tg_id", "version_no"),
    foreign_keys=_build_foreign_keys(DIM_GROUP),
)
FACT_LESSONS = Table(
    "fact_lessons",
    {
        "lesson_key": "bigint",
        "date_key": "int",
        "subject_key": "bigint",
        "auditorium_key": "bigint",
        "lesson_time_key": "bigint",
        "lesson_type": "string",
        "total_groups": "bigint",
        "total_students": "bigint",
        "is_online": "boolean",
        "load_date": "timestamp_ntz",
    },
    nullable=("auditorium_key", "lesson_type"),
    serial="lesson_key",
    key=("subject_key", "auditorium_key", "date_key", "lesson_time_key", "lesson_type"),
    foreign_keys=_build_foreign_keys(
        DIM_DATE, DIM_SUBJECT, DIM_AUDITORIUM, DIM_LESSON_TIME
    ),
    dated_by="date_key",
)
BRIDGE_GROUP_LESSON = Table(
    "bridge_group_lesson",
    {"bridge_key": "bigint", "lesson_key": "bigint", "group_key": "bigint"},
    serial="bridge_key",
    key=("lesson_key", "group_key"),
    unique=(("lesson_key", "group_key"),),
    foreign_keys=_build_foreign_keys(DIM_GROUP),
)
ACTIVITY_MEASURES = {
    "total_actions": "bigint",
    "total_commands": "bigint",
    "total_api_calls": "bigint",
    "unique_commands_used": "bigint",
    "session_duration_minutes": "int",
}
FACT_USER_ACTIONS = Table(
    "fact_user_actions",
    {
        "action_key": "bigint",
        "date_key": "int",
        "user_key": "bigint",
        "group_key": "bigint",
        "action_type": "string",
        **ACTIVITY_MEASURES,
        "load_date": "timestamp_ntz",
    },
    nullable=("group_key",),
    serial="action_key",
    key=("user_key", "date_key", "action_type"),
    foreign_keys=_build_foreign_keys(DIM_DATE, DIM_USER, DIM_GROUP),
    dated_by="date_key",
    period="week",
)
AGG_WEEKLY_GROUP_METRICS = Table(
    "agg_weekly_group_metrics",
    {
        "week_key": "int",
        "group_key": "bigint",
        "total_lessons": "bigint",
        "total_lectures": "bigint",
        "total_practices": "bigint",
        "total_labs": "bigint",
        "total_seminars": "bigint",
        "unique_subjects": "bigint",
        "unique_auditoriums": "bigint",
        "avg_students_per_lesson": "decimal(10,2)",
        "active_users": "bigint",
        "total_user_actions": "bigint",
        "total_user_actions_corrected": "bigint",
        "load_date": "timestamp_ntz",
    },
    unique=(("week_key", "group_key"),),
    foreign_keys=_build_foreign_keys(DIM_GROUP),
)
AGG_MONTHLY_SUBJECT_METRICS = Table(
    "agg_monthly_subject_metrics",
    {
        "month_key": "int",
        "subject_key": "bigint",
        "total_lessons": "bigint",
        "total_groups": "bigint",
        "total_students": "bigint",
        "total_students_corrected": "bigint",
        "unique_auditoriums": "bigint",
        "load_date": "timestamp_ntz",
    },
    unique=(("month_key", "subject_key"),),
    foreign_keys=_build_foreign_keys(DIM_SUBJECT),
)

# Source events for fact_user_actions, retained from its first incremental refresh onwards.
ACTIVITY_JOURNAL = Table(
    "activity_journal",
    {
        "tg_id": "bigint",
        "action_type": "string",
        "action_ts": "timestamp_ntz",
        "command_name": "string",
    },
    nullable=("command_name",),
    dated_by="action_ts",
)
# All transfers applied to dim_user, each with the user's version at the time it was received.
TRANSFER_JOURNAL = Table(
    "transfer_journal",
    {
        "tg_id": "bigint",
        "seq": "bigint",
        "group_key": "bigint",
        "valid_from": "date",
        "met_version": "int",
    },
    nullable=("group_key",),
    key=("tg_id", "seq"),
)

DIMENSIONS = (
    DIM_DATE,
    DIM_GROUP,
    DIM_SUBJECT,
    DIM_AUDITORIUM,
    DIM_LESSON_TIME,
    DIM_USER,
)
FACTS = (FACT_LESSONS, BRIDGE_GROUP_LESSON, FACT_USER_ACTIONS)
ROLLUPS = (AGG_WEEKLY_GROUP_METRICS, AGG_MONTHLY_SUBJECT_METRICS)
WAREHOUSE_TABLES = DIMENSIONS + FACTS + ROLLUPS
