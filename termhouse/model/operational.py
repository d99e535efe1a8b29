"""The eight operational tables.

Foreign keys to users, groups and rooms are stored with a denormalized copy of the parent's natural
key. Parquet compresses the repeated values well, and most reports can then avoid joins.
"""

from termhouse.model.feeds import ROOM_KEY
from termhouse.model.table import ForeignKey, OnDelete, Table

LESSON_TIME = Table(
    "lesson_time",
    {"lesson_number": "int", "start_time": "string", "end_time": "string"},
    key=("lesson_number",),
    unique=(("lesson_number",),),
    rules={
        "lesson_number_check": "lesson_number BETWEEN 1 AND 7",
        "time_order_check": "start_time < end_time",
    },
)
AUDITORIUMS = Table(
    "auditoriums",
    {
        "id": "bigint",
        "auditorium_name": "string",
        "auditorium_number": "string",
        "building": "string",
        "floor_no": "int",
        "capacity": "int",
        "auditorium_type": "string",
    },
    nullable=("auditorium_number", "capacity"),
    serial="id",
    key=ROOM_KEY,
    unique=(ROOM_KEY,),
    rules={
        "auditoriums_floor_positive": "floor_no > 0",
        "auditoriums_capacity_positive": "capacity > 0",
    },
)
GROUPS = Table(
    "groups",
    {"id": "bigint", "name": "string"},
    serial="id",
    key=("name",),
    unique=(("name",),),
    rules={"groups_name_not_empty": "name != ''"},
)
USERS = Table(
    "users",
    {
        "id": "bigint",
        "tg_id": "bigint",
        "group_id": "bigint",
        "group_name": "string",
        "is_admin": "boolean",
        "created_at": "timestamp_ntz",
    },
    nullable=("group_id", "group_name"),
    serial="id",
    key=("tg_id",),
    unique=(("tg_id",),),
    foreign_keys=(
        ForeignKey("group_id", GROUPS, "id", OnDelete.SET_NULL, ("group_name",)),
    ),
)
SUBJECTS = Table(
    "subjects",
    {"id": "bigint", "name": "string"},
    serial="id",
    key=("name",),
    unique=(("name",),),
    rules={"subjects_name_not_empty": "name != ''"},
)
LESSONS = Table(
    "lessons",
    {
        "id": "bigint",
        "auditorium_id": "bigint",
        "subject_name": "string",
        "lesson_type": "string",
        "building": "string",
        "auditorium_number": "string",
        "lesson_number": "int",
        "lesson_date": "date",
    },
    nullable=("auditorium_id", "lesson_type", *ROOM_KEY, "lesson_number"),
    serial="id",
    key=("lesson_date", "lesson_number", "subject_name", "lesson_type", *ROOM_KEY),
    foreign_keys=(
        ForeignKey("subject_name", SUBJECTS, "name", OnDelete.CASCADE),
        ForeignKey("auditorium_id", AUDITORIUMS, "id", OnDelete.SET_NULL, ROOM_KEY),
        ForeignKey("lesson_number", LESSON_TIME, "lesson_number", OnDelete.SET_NULL),
    ),
)
GROUP_LESSON = Table(
    "group_lesson",
    {"group_id": "bigint", "lesson_id": "bigint"},
    key=("group_id", "lesson_id"),
    unique=(("group_id", "lesson_id"),),
    foreign_keys=(
        ForeignKey("group_id", GROUPS, "id", OnDelete.CASCADE),
        ForeignKey("lesson_id", LESSONS, "id", OnDelete.CASCADE),
    ),
)
USER_ACTIONS = Table(
    "user_actions",
    {
        "id": "bigint",
        "user_id": "bigint",
        "tg_id": "bigint",
        "action_type": "string",
        "command_name": "string",
        "action_ts": "timestamp_ntz",
        "metadata": "string",
    },
    nullable=("command_name", "metadata"),
    serial="id",
    key=("user_id", "action_type", "action_ts"),
    foreign_keys=(ForeignKey("user_id", USERS, "id", OnDelete.CASCADE, ("tg_id",)),),
    dated_by="action_ts",
)

# Dependency order: parents come before the tables that reference them.
OPERATIONAL_TABLES = (
    LESSON_TIME,
    AUDITORIUMS,
    GROUPS,
    USERS,
    SUBJECTS,
    LESSONS,
    GROUP_LESSON,
    USER_ACTIONS,
)
