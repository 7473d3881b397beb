import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from tests.support import row_multiset, create_df, get_query_plan
from tillhouse.operators.history import join_as_of, extend_versions, find_versions
from tillhouse.operators.sequences import get_latest_rows, add_time_slices

SCHEMA = "id bigint, at timestamp_ntz, status string, note int"
START = datetime(2025, 1, 1)


def generate_observations(seed: int) -> list[tuple]:
    """Generate skewed observations with duplicates. ID 0 is a hot key with about half the rows, several per hour."""
    rng = random.Random(seed)
    polls = {
        (rng.choice((0, rng.randint(1, 25))), rng.randint(0, 150)) for _ in range(300)
    }
    statuses = ("a", "a", "a", "A", None, None)
    rows = [
        (key, START + timedelta(minutes=10 * poll), rng.choice(statuses), poll)
        for key, poll in polls
    ]
    return rows + rng.choices(rows, k=60)


def expected_versions(rows: list[tuple]) -> list[tuple]:
    versions = []
    for _, key_rows in groupby(
        sorted(set(rows), key=lambda row: row[:2]), key=lambda row: row[0]
    ):
        change_rows = [
            next(run) for _, run in groupby(key_rows, key=lambda row: row[2])
        ]
        end_times = [row[1] for row in change_rows[1:]] + [None]
        versions += [
            (*row, version, valid_to)
            for version, (row, valid_to) in enumerate(
                zip(change_rows, end_times, strict=True), 1
            )
        ]
    return versions


@pytest.mark.parametrize("seed", range(2))
def test_versions_match_reference_implementation(spark, either_size, seed):
    rows = generate_observations(seed)
    versions_df = find_versions(
        create_df(spark, SCHEMA, rows), "id", "at", ["status"], position="number"
    )
    assert row_multiset(versions_df) == row_multiset(expected_versions(rows))


def test_version_keeps_initial_values_and_reverted_status_opens_new_version(spark):
    t = [START + timedelta(days=day) for day in range(4)]
    df = create_df(
        spark,
        SCHEMA,
        [(1, t[0], None, 1), (1, t[1], None, 2), (1, t[2], "b", 3), (1, t[3], None, 4)],
    )
    expected = [
        (1, t[0], None, 1, t[2]),
        (1, t[2], "b", 3, t[3]),
        (1, t[3], None, 4, None),
    ]
    assert row_multiset(find_versions(df, "id", "at", ["status"])) == row_multiset(
        expected
    )


@pytest.mark.parametrize("hours", [-1, 11.5, 30])
def test_extend_versions_returns_only_new_and_changed_versions(
    spark, either_size, hours
):
    rows = generate_observations(2)
    cutoff = START + timedelta(hours=hours)
    stored_df = find_versions(
        create_df(spark, SCHEMA, [row for row in rows if row[1] <= cutoff]),
        "id",
        "at",
        ["status"],
    )
    incoming_df = create_df(spark, SCHEMA, [row for row in rows if row[1] > cutoff])
    rebuilt_df = find_versions(create_df(spark, SCHEMA, rows), "id", "at", ["status"])
    assert row_multiset(
        extend_versions(stored_df, incoming_df, "id", "at", ["status"])
    ) == row_multiset(rebuilt_df) - row_multiset(stored_df)


def test_find_versions_uses_one_shuffle_and_one_sort_without_skew_handling(spark):
    plan = get_query_plan(
        find_versions(
            create_df(spark, SCHEMA, generate_observations(0)), "id", "at", ["status"]
        )
    )
    assert (plan.count(") Exchange"), plan.count(") Sort")) == (1, 1)


def test_time_slices_split_dense_timestamps_in_chronological_order(spark):
    timestamps = [
        datetime(1969, 1, 1),
        *(START + timedelta(microseconds=offset) for offset in range(3_000)),
        datetime.max,
    ]
    sliced_rows = sorted(
        add_time_slices(
            create_df(spark, "at timestamp_ntz", zip(timestamps)), "at"
        ).collect()
    )
    slice_ids = [slice_id for _, slice_id in sliced_rows]
    assert slice_ids == sorted(slice_ids)
    assert max(row_multiset(zip(slice_ids)).values()) < len(timestamps) / 10
    assert add_time_slices(create_df(spark, "at date", []), "at").isEmpty()


def test_ranges_with_same_start_are_sliced_by_end_time(spark):
    ranges = [(START, START + timedelta(seconds=second)) for second in range(3_000)] + [
        (datetime.max, START)
    ]
    sliced_df = add_time_slices(
        create_df(spark, "since timestamp_ntz, until timestamp_ntz", ranges),
        "since",
        "until",
    )
    slice_ids = [slice_id for *_, slice_id in sorted(sliced_df.collect())]
    assert slice_ids == sorted(slice_ids)
    assert max(row_multiset(zip(slice_ids)).values()) < len(ranges) / 10


def test_as_of_join_matches_effective_state_or_falls_back_to_earliest(
    spark, either_size
):
    states = generate_observations(4)
    rng = random.Random(4)
    timestamps = [
        None,
        *(START + timedelta(minutes=5 * step) for step in range(-9, 310)),
    ]
    rows = [
        (rng.choice((0, 0, 1, 2, 99, None)), rng.choice(timestamps)) for _ in range(300)
    ] + [(0, None)] * 30

    def get_state_as_of(key: int | None, as_of: datetime | None) -> tuple:
        history = sorted(
            (state for state in states if state[0] == key and as_of),
            key=lambda state: state[1],
        )
        return (
            [state for state in history if state[1] <= as_of][-1:]
            or history[:1]
            or [(None,) * 4]
        )[0][2:]

    events_df = create_df(spark, "id bigint, asked timestamp_ntz", rows)
    joined_df = join_as_of(
        events_df, create_df(spark, SCHEMA, states), "id", "asked", "at"
    )
    assert row_multiset(joined_df) == row_multiset(
        (*row, *get_state_as_of(*row)) for row in rows
    )


def test_get_latest_rows_keeps_all_columns_and_deduplicates_before_shuffle(spark):
    rows = generate_observations(3)
    latest_df = get_latest_rows(create_df(spark, SCHEMA, rows), "id", "at")
    assert row_multiset(latest_df) == row_multiset(
        {row[0]: row for row in sorted(rows, key=lambda row: row[1])}.values()
    )
    assert "row_number(), 1, Partial" in get_query_plan(latest_df)
