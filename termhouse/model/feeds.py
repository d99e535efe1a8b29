"""Schemas of the five feeds: fields in file order, with types, limits, enum values and defaults."""

from dataclasses import dataclass

# Allowed values for lesson_type and auditorium_type.
LESSON_TYPES = ("UNKNOWN", "LECTURE", "PRACTICE", "SEMINAR", "LAB", "EXAM")
ROOM_TYPES = (
    "CLASSROOM",
    "LECTURE_HALL",
    "COMPUTER_LAB",
    "LABORATORY",
    "SEMINAR_ROOM",
    "SPORTS_HALL",
    "GYM",
    "CONFERENCE_ROOM",
)

# Sentinel default that resolves to the load timestamp at run time.
LOAD_TIME = object()

# Spark data type for each field kind.
SPARK_TYPES = {
    "text": "string",
    "label": "string",
    "json": "string",
    "time": "string",
    "int": "int",
    "bigint": "bigint",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
}


@dataclass(frozen=True)
class Field:
    """A column definition in a feed schema.

    ``default`` applies only when the column is missing from a batch. Explicit nulls are
    preserved.
    """

    name: str
    kind: str = "text"
    limit: int | None = None
    labels: tuple[str, ...] = ()
    required: bool = False
    default: object = None

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Feed:
    """A feed schema. Every file has ``fields``; full exports may add trailing ``extras``."""

    name: str
    fields: tuple[Field, ...]
    extras: tuple[Field, ...] = ()

    @property
    def table(self) -> str:
        """The name of the raw table that holds the feed."""
        return f"raw_{self.name}"

    @property
    def all_fields(self) -> tuple[Field, ...]:
        """The columns of the raw table."""
        return self.fields + self.extras

    @property
    def required(self) -> list[str]:
        """The names of the fields required to load a row."""
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> str:
        """The raw table schema as a DDL string."""
        return ", ".join(
            f"{field.name} {field.spark_type}" for field in self.all_fields
        )


SLOT_FEED = Feed(
    "slots",
    (
        Field("lesson_number", "int", required=True),
        Field("start_time", "time", required=True),
        Field("end_time", "time", required=True),
    ),
)
ROOM_FEED = Feed(
    "rooms",
    (
        Field("auditorium_name", limit=100, required=True),
        Field("auditorium_number", limit=20),
        Field("building", limit=100, required=True),
        Field("floor_no", "int", required=True),
        Field("capacity", "int"),
        Field(
            "auditorium_type",
            "label",
            labels=ROOM_TYPES,
            required=True,
            default="CLASSROOM",
        ),
    ),
)
USER_FEED = Feed(
    "users",
    (
        Field("tg_id", "bigint", required=True),
        Field("group_name", limit=100),
        Field("is_admin", "boolean", required=True, default=False),
    ),
    extras=(Field("created_at", "timestamp", default=LOAD_TIME),),
)
LESSON_FEED = Feed(
    "lessons",
    (
        Field("group_name", limit=100),
        Field("subject_name", limit=100, required=True),
        Field("lesson_type", "label", labels=LESSON_TYPES),
        Field("building", limit=100),
        Field("auditorium_number", limit=20),
        Field("lesson_number", "int"),
        Field("lesson_date", "date", required=True),
    ),
)
ACTION_FEED = Feed(
    "actions",
    (
        Field("tg_id", "bigint"),
        Field("action_type", limit=50, required=True),
        Field("command_name", limit=50),
        Field("action_ts", "timestamp", required=True, default=LOAD_TIME),
        Field("metadata", "json"),
    ),
    extras=(Field("export_date", "date", default=LOAD_TIME),),
)
FEEDS = (SLOT_FEED, ROOM_FEED, USER_FEED, LESSON_FEED, ACTION_FEED)

# Natural keys for rooms, lessons and events, independent of the surrogate keys assigned later.
ROOM_KEY = ("building", "auditorium_number")
LESSON_KEY = ("subject_name", "lesson_type", *ROOM_KEY, "lesson_number", "lesson_date")
EVENT_KEY = ("tg_id", "action_type", "action_ts")
# EVENT_KEY reordered for grouping. Spark sorts fastest with a high-cardinality column first.
EVENT_KEY_BY_TIME = ("action_ts", "tg_id", "action_type")
