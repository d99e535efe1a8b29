"""Synthetic edge-case rows for every input table, many of them deliberately corrupt.

Values are drawn from small pools to produce duplicate and colliding keys. One account and one
group are hot keys.
"""

from datetime import date, datetime, timedelta
from random import Random

HOT_ACCOUNT = 2**62
HOT_GROUP = "24-HOT"

GROUPS = [
    *(
        None,
        "",
        " ",
        "No Group",
        "NULL",
        "2",
        "99",
        "\u0662\u0664-X",
        "\U0001f600",
        "\uff5e",
    ),
    *(
        "24-a",
        "24-A",
        " 24-A ",
        "24-\xc4",
        "24-\u00c4",
        'q"uo,te',
        "two\nlines",
        "back\\slash",
    ),
]
MISSPELT_GROUPS = [
    "24-B",
    "24-",
    "24-AA",
    "24-\xe4",
    "24-hot",
    "  ",
    "\U0001f601",
    "4-HOT",
    "far",
]
SUBJECTS = [
    None,
    "",
    " ",
    "Algebra",
    "algebra",
    "#Botany",
    "\U0001f9ea",
    "a'b",
    "x\r\ny",
]
BUILDINGS = [None, "", "Main", "Main", "Main", "main "]
NUMBERS = [None, "", "1", "2", "3", "10", "1 "]
ACCOUNTS = [None, -1, 0, *range(1, 25), HOT_ACCOUNT]
DAYS = [
    *(
        date(1969, 12, 31),
        date(2026, 4, 30),
        date(2026, 5, 1),
        date(2026, 5, 4),
        date(2026, 8, 24),
    ),
    *(
        date(2026, 8, 31),
        date(2026, 9, 1),
        date(2026, 9, 6),
        date(2026, 9, 16),
        date(2026, 9, 21),
    ),
    *(
        date(2026, 9, 23),
        date(2026, 9, 27),
        date(2026, 9, 28),
        date(2026, 10, 1),
        date(2027, 1, 1),
    ),
]
# Offsets from midnight, in seconds, at and near the reply, session and time slot boundaries.
TIME_OFFSETS_SECONDS = [
    -1800,
    -5,
    -2,
    -1e-6,
    0,
    3,
    5,
    5.000001,
    150,
    1800,
    3600.000001,
    29700,
    34500,
]
ACTION_TYPES = [
    None,
    "",
    "command",
    "REGISTRATION",
    "GROUP_CHANGE",
    *["COMMAND", "API_CALL"] * 3,
]
PAYLOADS = [
    *(
        None,
        "",
        " ",
        "7",
        '"text"',
        "[1,]",
        "{'a': 1}",
        '{"a": 1} x',
        '{"a": NaN}',
        '{"a": 01}',
    ),
    *('{"group_name": "24-\\u0041"}', '{"group_name": 24}', '{"group_name": null}'),
    *(
        '{"group_name": ""}',
        ' {"x": [{}], "group_name": "99"}\n',
        '[{"group_name": "99"}]',
    ),
    *(
        '{"search_date": "2026-09-23"}',
        '{"search_date": "2026-9-23"}',
        '{"search_date": 20260923}',
    ),
    '{"search_date": "2026-02-30", "start_date": "2026-05-01", "end_date": "9999-12-31"}',
    '{"start_date": "2026-09-27", "end_date": "2026-09-21"}',
    '[{"search_date": "2026-09-23"}]',
]
CSV_LINES = {
    "slots": [
        "+01,00:00:00,23:59:59",
        "1,24:00:00,8:00:00",
        '"",,',
        ",,",
        "",
        " 1,,",
        "1.0,,",
    ],
    "rooms": [
        '"a ""b"", c", 1 ,\\N,2147483647,-0,GYM',
        ",,,2147483648,\u0661,gym",
        'a"b,,,,,',
    ],
    "users": [
        "1,NULL,oN",
        '2,"",F',
        '3,"two\nlines",0',
        '4,"open,1',
        '5,"a"b,1',
        "6,a, t",
        "7,a",
    ],
    "lessons": [
        ",,,,,,2024-02-29",
        ",,,,,,2026-02-29",
        ",,,," + "\U0001f600" * 20 + ",,",
    ],
    "actions": [
        '1,A,,2026-09-06 00:30:00.123456,"{""a"": 1, ""a"": [2]}"',
        "1,A,,2026-09-06T00:30:00,nul",
        '1,A,,2026-09-06 00:30:00.1234567,""',
        "9223372036854775808," + "x" * 51 + ",,,1 2",
    ],
    "Slots": ["1,08:00:00,09:00:00"],
}


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    pick = rng.choice

    def pick_account() -> int | None:
        return HOT_ACCOUNT if rng.random() < 1 / 3 else pick(ACCOUNTS)

    def pick_group() -> str | None:
        return HOT_GROUP if rng.random() < 1 / 3 else pick(GROUPS)

    def pick_timestamp() -> datetime | None:
        midnight = datetime.combine(pick(DAYS), datetime.min.time())
        return (
            None
            if rng.random() < 0.05
            else midnight + timedelta(seconds=pick(TIME_OFFSETS_SECONDS))
        )

    def make_room() -> tuple:
        name = pick([None, "", "A", "B"])
        room_type = pick([None, "gym", "GYM", "GYM", "CLASSROOM"])
        floor = pick([None, 0, 1, 1, 2, 2])
        capacity = pick([None, 0, 1, 2, 5, 30])
        return name, pick(NUMBERS), pick(BUILDINGS), floor, capacity, room_type

    def make_lesson() -> tuple:
        group_name = pick(MISSPELT_GROUPS) if rng.random() < 0.1 else pick_group()
        lesson_type = pick(
            [None, "", "lab", "UNKNOWN", "LECTURE", "LAB", "EXAM", "EXAM"]
        )
        room_key = pick(BUILDINGS), pick(NUMBERS)
        return (
            group_name,
            pick(SUBJECTS),
            lesson_type,
            *room_key,
            pick([None, 0, 1, 3, 3, 7]),
            pick([None, *DAYS]),
        )

    def make_action() -> tuple:
        command = pick([None, "", "/a", "/A", "/b"])
        return (
            pick_account(),
            pick(ACTION_TYPES),
            command,
            pick_timestamp(),
            pick(PAYLOADS),
            pick(DAYS[2:11]),
        )

    def make_delete_request(index: int) -> tuple:
        entity = pick([None, "User", "user", "group", "subject", "room", "slot"])
        room_key = pick(BUILDINGS), pick(NUMBERS)
        return (
            -index,
            entity,
            pick(ACCOUNTS),
            pick(GROUPS + SUBJECTS),
            *room_key,
            pick([None, 0, 7]),
        )

    lines = [
        (f"odd/{index % 2} \xe9%.csv", feed, index + 2, text)
        for feed, texts in CSV_LINES.items()
        for index, text in enumerate(texts)
    ]
    lines += [
        ("header only", "users", 1, "a,b"),
        ("", "users", 0, "?"),
        ("", "users", 2, "8,,"),
    ]
    return {
        "raw_slots": [
            *[(3, "00:00:00", "09:00:00")] * 2,
            *(
                (7, "1:00:00", "2:00:00"),
                (5, "01:00:00", "24:00:00"),
                (None, None, None),
            ),
            (1, "00:00:00\n", "09:00:00"),
        ],
        "raw_rooms": [make_room() for _ in range(120)],
        "raw_users": [
            (pick_account(), pick_group(), pick([None, True, False]), pick_timestamp())
            for _ in range(90)
        ],
        "raw_lessons": [make_lesson() for _ in range(2500)],
        "raw_actions": [make_action() for _ in range(4000)],
        "group_changes": [
            (
                pick([-1, 1]) * (10**7 + index * 99_991),
                pick_account(),
                pick_group(),
                pick([None, *DAYS]),
            )
            for index in range(300)
        ],
        "user_signups": [
            (pick([None, 1, 30, 31, -5]), pick([*GROUPS, "new"])) for _ in range(20)
        ],
        "delete_requests": [make_delete_request(index) for index in range(1, 40)],
        "feed_lines": [(-index, *line) for index, line in enumerate(lines, start=1)],
    }
