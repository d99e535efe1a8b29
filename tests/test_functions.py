"""Test the scalar helpers against Python's own parsers. Malformed inputs are synthetic."""

import json
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from pyspark.sql.functions import col, lit

from termhouse.functions.csv_text import fault
from termhouse.functions.dates import (
    at_time,
    date_key,
    date_from_key,
    start_of_day,
    rounded_minutes,
    week_start,
)
from termhouse.functions.json_text import is_json, extract_string_member
from termhouse.model.feeds import Field
from tests.support import frame


def evaluate(spark, expression, values, data_type="string"):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression).collect())


def is_parsable_in_python(text):
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_is_json_matches_python_on_all_short_token_sequences(spark):
    tokens = ["{", "}", "[", "]", ",", ":", '"a"', "1"]
    texts = [
        "".join(seq) for length in range(6) for seq in product(tokens, repeat=length)
    ]
    assert evaluate(spark, is_json("value"), texts) == {
        t: is_parsable_in_python(t) for t in texts
    }


def test_is_json_matches_python_on_fuzzed_documents(spark):
    rng = Random(1)
    document = ' {"a": [1.5e-3, {"b": null, "b": "\\u00e9\\"{,"}], "a": {}, "": [true, -0, []]}\n'
    texts = [document, "NaN", "1 2", "1\x0b", '"\t"']
    texts.append('{"n": "' + "\\n\xe9" * 30_000 + '", "m": []}')
    for _ in range(3000):
        offset = rng.randrange(len(document))
        replacement = rng.choice(["", *"{}[],:\"\\ 0e.-'"])
        texts.append(
            document[:offset] + replacement + document[offset + rng.randrange(3) :]
        )
    assert evaluate(spark, is_json("value"), texts) == {
        t: is_parsable_in_python(t) for t in texts
    }


def test_json_helpers_handle_deeply_nested_and_long_payloads(spark):
    edge_cases = [
        '{"a":' * 5000 + "1" + "}" * 5000,
        "[" * 5000 + "]" * 5000,
        "9" * 2000,
    ]
    edge_cases += [
        '[{"a":' * 2500 + "[]" + "},0]" * 2500,
        '{"' + "n" * 60_000 + '": 1}',
    ]
    valid = [f'{{"x": {value}, "g": "found"}}' for value in edge_cases]
    malformed = [valid[0].replace("}", "]", 1), valid[1].replace("[", "", 1)]
    malformed += [valid[2].replace("9", "0", 1), valid[3].replace("},0]", "],0}", 1)]
    results = evaluate(spark, is_json("value"), valid + malformed)
    assert [results[text] for text in valid + malformed] == [True] * 5 + [False] * 4
    assert set(
        evaluate(spark, extract_string_member("value", "g"), valid).values()
    ) == {"found"}


def test_extract_string_member_returns_only_strings_and_uses_last_duplicate_key(spark):
    expected = {
        '{"g": "\\u0041"}': "A",
        '{"g": "x", "g": "y"}': "y",
        '{"g": ""}': "",
        '{"g": 1}': None,
        '{"G": "x"}': None,
        '{"g": "x", "g": [null]}': None,
        '{"h": "{\\"g\\": ", "\\u0067" : "a\\"b"}': 'a"b',
        '["g", "x"]': None,
        '{"h": {"g": "x"}}': None,
        '[{"g": "x"}]': None,
    }
    assert evaluate(spark, extract_string_member("value", "g"), expected) == expected


def test_integers_must_be_ascii_digits_within_range(spark):
    valid = ["-2147483648", "+007", None]
    invalid = ["2147483648", " 1", "1\n", "1.0", "", "-", "\u0661"]
    errors = evaluate(spark, fault(col("value"), Field("n", "int")), valid + invalid)
    assert errors == dict.fromkeys(valid) | dict.fromkeys(invalid, "integer")


def test_date_keys_round_trip_and_weeks_start_on_monday(spark):
    days = [date(2023, 12, 25) + timedelta(offset) for offset in range(400)]
    assert evaluate(spark, date_from_key(date_key("value")), days, "date") == {
        d: d for d in days
    }
    mondays = {day: day - timedelta(day.weekday()) for day in days}
    assert evaluate(spark, week_start("value"), days, "date") == mondays


def test_half_minutes_round_up(spark):
    start = datetime(2026, 5, 1)
    cases = {0: 0, 29.999999: 0, 30: 1, 149.999999: 2, 150: 3}
    expected = {
        start + timedelta(seconds=offset): minutes for offset, minutes in cases.items()
    }
    minutes_col = rounded_minutes(start_of_day(start.date()), "value")
    assert evaluate(spark, minutes_col, expected, "timestamp_ntz") == expected


def test_at_time_preserves_time_in_session_timezone_dst_gap(spark):
    day = date(2026, 9, 6)
    times = evaluate(spark, at_time("value", lit("00:30:00")), [day], "date")
    assert times == {day: datetime(2026, 9, 6, 0, 30)}
