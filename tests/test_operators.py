"""Test the generic operators against brute-force results, using multiple partitions."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random

import pytest

from termhouse.operators.backoff import predict_by_backoff
from termhouse.operators.fitting import assign_best_fit
from termhouse.operators.grouping import deduplicate_by_key
from termhouse.operators.keys import number_rows, with_sparse_keys
from termhouse.operators.sequences import (
    join_earliest_response,
    merge_intervals,
    with_next_event,
)
from termhouse.operators.spelling import fuzzy_match_names
from termhouse.operators.versions import apply_changes
from tests.support import (
    FORCE_SHUFFLE_CONF,
    to_multiset,
    frame,
    collect_row_counts,
    session_settings,
)

MIDNIGHT = datetime(2026, 9, 6)


@pytest.fixture(autouse=True)
def spread_out(spark):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        yield


def generate_random_events(seed, count, seconds):
    rng = Random(seed)
    keys = [1, 1, 1, 2, 3]
    times = [
        MIDNIGHT + timedelta(seconds=rng.randint(-seconds, seconds))
        for _ in range(count)
    ]
    return sorted({(rng.choice(keys), time) for time in times})


def test_row_numbers_are_consecutive_and_ordered_with_nulls_last(spark):
    hot_key_rows = [("hot", n) for n in [*range(500), None]]
    ordered = [("a", 0), *hot_key_rows, ("\U0001f600", 1), (None, 2)]
    df = frame(spark, "name string, n int", Random(1).sample(ordered, len(ordered)))
    numbered = number_rows(df, ["name", "n"], "id", start=10)
    assert collect_row_counts(numbered) == to_multiset(
        (row_id, *row) for row_id, row in enumerate(ordered, start=10)
    )
    hot_key_partitions = (
        numbered.filter("name = 'hot'").selectExpr("spark_partition_id()").distinct()
    )
    assert hot_key_partitions.count() > 1


def test_numbering_is_exact_over_many_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "150"}):
        numbered = number_rows(spark.range(20_000), ["id"], "number", start=0)
    assert numbered.filter("number = id").count() == 20_000


def test_with_sparse_keys_fills_only_null_keys(spark):
    df = frame(
        spark, "n int, key bigint", [(n, n if n < 5 else None) for n in range(50)]
    )
    keys = dict(
        with_sparse_keys(df.repartition(3, "n"), ["n"], "key", start=5).collect()
    )
    assert [keys[n] for n in range(5)] == list(range(5))
    assert len(set(keys.values())) == 50


def test_deduplicate_by_key_sorts_nulls_last_and_groups_null_keys(spark):
    rows = [(None, None, "a"), (None, 2, "c"), (None, 2, "b"), (1, None, "z")]
    deduplicated = deduplicate_by_key(
        frame(spark, "key int, rank int, text string", rows), ["key"], ["rank"]
    )
    assert collect_row_counts(deduplicated) == to_multiset(
        [(None, 2, "b"), (1, None, "z")]
    )


@pytest.mark.parametrize("stretch", [60, 600])
def test_next_event_is_found_across_time_buckets(spark, stretch):
    events = generate_random_events(seed=1, count=300, seconds=2000)
    events_df = frame(spark, "key int, time timestamp_ntz", events)
    result = with_next_event(events_df, "key", "time", [], stretch)
    expected = [
        (key, time, min((t for k, t in events if k == key and t > time), default=None))
        for key, time in events
    ]
    assert collect_row_counts(result, "key", "time", "next.time") == to_multiset(
        expected
    )


def test_join_earliest_response_uses_inclusive_time_bounds(spark):
    requests = generate_random_events(2, 300, 200)
    responses = generate_random_events(3, 100, 200)
    joined = join_earliest_response(
        frame(spark, "key int, asked_at timestamp_ntz", requests),
        frame(spark, "key int, answered_at timestamp_ntz", responses),
        "key",
        within_seconds=5,
    )

    def find_earliest_response(key, request_ts):
        in_window = [
            t
            for k, t in responses
            if k == key and 0 <= (t - request_ts).total_seconds() <= 5
        ]
        return min(in_window, default=None)

    assert collect_row_counts(joined) == to_multiset(
        (*request, find_earliest_response(*request)) for request in requests
    )


def test_intervals_merge_when_nested_adjacent_or_within_max_gap(spark):
    rng = Random(4)
    intervals = [
        (key, start, start + timedelta(seconds=rng.choice([0, 0, 5, 90])), 1)
        for key, start in generate_random_events(4, 200, 2000)
    ]
    expected = defaultdict(list)
    for key, start, end, _ in intervals:
        merged = expected[key]
        if merged and start <= merged[-1][1] + timedelta(seconds=10):
            merged[-1] = (merged[-1][0], max(merged[-1][1], end), merged[-1][2] + 1)
        else:
            merged.append((start, end, 1))
    schema = "key int, started_at timestamp_ntz, ended_at timestamp_ntz, n int"
    assert collect_row_counts(
        merge_intervals(frame(spark, schema, intervals), "key", 10, ["n"])
    ) == to_multiset(
        (key, i, *interval)
        for key, merged in expected.items()
        for i, interval in enumerate(merged, 1)
    )


@pytest.mark.parametrize("stretch", [1, 7, 10**6])
def test_batched_scd2_changes_match_sequential_updates(spark, stretch):
    rng, start = Random(stretch), date(2026, 1, 1)
    history = [[key, 1, "a", start, None, True] for key in (1, 2, 3)]
    history += [
        [4, 1, "b", start, start, False],
        [4, 2, None, date(2026, 1, 2), None, True],
    ]
    validity_ddl = "valid_from date, valid_to date, is_current boolean"
    before = frame(
        spark, f"key int, version_no int, value string, {validity_ddl}", history
    )
    changes = [
        (rng.choice([1, 1, 1, 2, 4, 9]), seq, rng.choice(["a", "a", "b", None]), day)
        for seq in range(-60, 140)
        for day in [start + timedelta(rng.randrange(30))]
    ]
    for key, _, value, day in changes:
        current = next((row for row in history if row[0] == key and row[5]), None)
        if current and current[2] != value:
            current[4:] = [day - timedelta(1), False]
            history.append([key, current[1] + 1, value, day, None, True])

    rng.shuffle(changes)
    batch = frame(spark, "key int, seq bigint, value string, valid_from date", changes)
    assert collect_row_counts(
        apply_changes(before, batch, "key", "value", stretch)
    ) == to_multiset(history)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_fuzzy_match_agrees_with_brute_force_edit_distance(spark):
    rng = Random(5)

    def generate_names(count):
        alphabet = "aAb \xe4\U0001f600"
        return {
            "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(count)
        }

    def normalise(name):
        return name.strip(" ").replace("a", "A").replace("b", "B")

    names = generate_names(200)
    candidates = generate_names(60)
    expected = []
    for name in names:
        distances = {
            c: edit_distance(normalise(name), normalise(c)) for c in candidates
        }
        min_distance = min(distances.values())
        nearest = [c for c in candidates if distances[c] == min_distance]
        match = (
            (min(nearest), min_distance, len(nearest))
            if min_distance < 2
            else (None, None, 0)
        )
        expected.append((name, *match))
    names_df, candidates_df = (
        frame(spark, "name string", zip(values)) for values in (names, candidates)
    )
    assert collect_row_counts(
        fuzzy_match_names(names_df, candidates_df)
    ) == to_multiset(expected)


def test_fuzzy_match_compares_full_text_of_long_names(spark):
    candidate = "ab" * 1500
    names = {
        candidate + "c": 1,
        candidate[:1500] + candidate[1501:]: 1,
        candidate.upper(): 0,
        candidate + "cd": None,
    }
    names_df, candidates_df = (
        frame(spark, "name string", zip(values)) for values in (names, [candidate])
    )
    assert collect_row_counts(
        fuzzy_match_names(names_df, candidates_df), "name", "distance"
    ) == to_multiset(names.items())


def test_best_fit_assigns_smallest_available_offer_with_enough_capacity(spark):
    rng = Random(6)
    requests = [
        (rng.randrange(12), request_no, rng.randint(1, 9)) for request_no in range(80)
    ]
    offers = [
        (rng.randrange(10), offer_no, rng.randint(1, 9)) for offer_no in range(70)
    ]
    assignments = assign_best_fit(
        frame(spark, "pool int, request_no int, need int", requests),
        frame(spark, "pool int, offer_no int, room int", offers),
        ["pool"],
        need="need",
        size="room",
    ).collect()

    available = [(pool, capacity) for pool, _, capacity in offers]
    expected = {}
    for pool, request_no, demand in sorted(
        requests, key=lambda request: (-request[2], request[1])
    ):
        expected[request_no] = min(
            (c for p, c in available if p == pool and c >= demand), default=None
        )
        if expected[request_no]:
            available.remove((pool, expected[request_no]))
    assert {row.request_no: row.room for row in assignments} == expected
    assert (
        max(to_multiset((row.offer_no,) for row in assignments if row.room).values())
        == 1
    )


def test_backoff_skips_contexts_below_min_examples(spark):
    examples = [(1, "x", "own")] * 2 + [(2, "x", "rare")] + [(None, "y", "usual")] * 3
    rows = [(1, "x"), (2, "x"), (None, "y"), (3, "z")]
    predictions = predict_by_backoff(
        frame(spark, "who int, what string, label string", examples),
        frame(spark, "who int, what string", rows),
        contexts=[["who", "what"], ["what"]],
        min_examples=2,
    )
    labels = ["own", "own", "usual", "usual"]
    assert collect_row_counts(predictions) == to_multiset(
        (*row, label) for row, label in zip(rows, labels)
    )
