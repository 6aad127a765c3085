"""Test the row versioning and merge operators against plain Python reference implementations."""

from functools import reduce
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import create_df, sort_rows, collect_rows
from tillhouse.functions.times import HOUR, utc
from tillhouse.operators.changes import diff_snapshots, collapse_unchanged_versions
from tillhouse.operators.versions import (
    get_latest_per_key,
    merge_insert_only,
    merge_newer,
    merge_overwrite,
    replay_merges,
)

ROW_SCHEMA = "id int, version int, value string"
KEYS = st.integers(0, 5)
VERSIONS = st.none() | st.integers(0, 3)
VALUES = st.sampled_from([None, "", "a", "B"])
LOADS = st.dictionaries(KEYS, st.tuples(VERSIONS, VALUES))

hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def to_sorted_rows(table: dict) -> list[tuple]:
    return sort_rows((key, *row) for key, row in table.items())


def is_newer(new, old) -> bool:
    return None not in (new[0], old[0]) and new[0] > old[0]


def reference_upsert(table: dict, load: dict) -> dict:
    return table | {
        key: row
        for key, row in load.items()
        if key not in table or is_newer(row, table[key])
    }


@hypothesis_settings
@given(
    rows=st.lists(st.tuples(KEYS, VERSIONS, VALUES), min_size=10),
    partitions=st.integers(1, 4),
)
def test_latest_per_key_is_independent_of_partitioning(spark, rows, partitions):
    latest_by_key = {row[0]: row for row in sort_rows(rows)}
    result_df = get_latest_per_key(
        create_df(spark, ROW_SCHEMA, rows).repartition(partitions), ["id"], "version"
    )
    assert collect_rows(result_df) == sort_rows(latest_by_key.values())


def test_merge_newer_updates_only_on_strictly_newer_version(spark):
    target_df = create_df(
        spark,
        ROW_SCHEMA,
        [(1, 5, "old"), (2, 5, "old"), (3, 5, "old"), (4, None, "old"), (5, 5, "old")],
    )
    source_df = create_df(
        spark,
        ROW_SCHEMA,
        [
            (1, 6, None),
            (2, 5, "new"),
            (3, 4, "new"),
            (4, 9, "new"),
            (5, None, "new"),
            (6,),
        ],
    )
    expected = [
        (1, 6, None),
        (2, 5, "old"),
        (3, 5, "old"),
        (4, None, "old"),
        (5, 5, "old"),
        (6, None, None),
    ]
    assert collect_rows(merge_newer(target_df, source_df, "id", "version")) == expected


@hypothesis_settings
@given(table=LOADS, load=LOADS)
def test_merges_are_idempotent(spark, table, load):
    target_df = create_df(spark, ROW_SCHEMA, to_sorted_rows(table))
    source_df = create_df(spark, ROW_SCHEMA, to_sorted_rows(load))
    upserted_df = merge_newer(
        merge_newer(target_df, source_df, "id", "version"), source_df, "id", "version"
    )
    assert collect_rows(upserted_df) == to_sorted_rows(reference_upsert(table, load))
    insert_only_df = merge_insert_only(
        merge_insert_only(target_df, source_df, "id"), source_df, "id"
    )
    assert collect_rows(insert_only_df) == to_sorted_rows(load | table)


def test_merge_overwrite_matches_null_keys(spark):
    target_df = create_df(spark, ROW_SCHEMA, [(None, 1, "old"), (1, 1, "old")])
    source_df = create_df(spark, ROW_SCHEMA, [(None, 0, "new")])
    assert collect_rows(merge_overwrite(target_df, source_df, ["id"])) == [
        (None, 0, "new"),
        (1, 1, "old"),
    ]


@hypothesis_settings
@given(loads=st.lists(LOADS, min_size=3, max_size=6))
def test_replay_matches_sequential_merges(spark, loads):
    def apply_load(table: dict, indexed_load: tuple[int, dict]) -> dict:
        load_index, load = indexed_load
        annotated_load = {
            key: (*row, load_index, table[key][-1] + 1 if key in table else 0)
            for key, row in load.items()
        }
        return reference_upsert(table, annotated_load)

    input_rows = [
        (*row, load_index)
        for load_index, load in enumerate(loads)
        for row in to_sorted_rows(load)
    ]
    result_df = replay_merges(
        create_df(spark, f"{ROW_SCHEMA}, load int", input_rows), "id", "version", "load"
    )
    assert collect_rows(result_df) == to_sorted_rows(
        reduce(apply_load, enumerate(loads), {})
    )


@hypothesis_settings
@given(
    versions=st.dictionaries(
        st.tuples(st.integers(0, 1), st.integers(0, 20)), VALUES, min_size=15
    )
)
def test_unchanged_versions_collapse_across_time_buckets(spark, versions):
    rows = sort_rows(
        (key, utc(2026, 1, 1) + offset * HOUR / 4, value)
        for (key, offset), value in versions.items()
    )
    expected = []
    for key, history in groupby(rows, lambda row: row[0]):
        starts = [
            (value, next(run)[1]) for value, run in groupby(history, lambda row: row[2])
        ]
        ends = [start for _, start in starts[1:]] + [None]
        expected += [
            (key, step, *start, end)
            for step, (start, end) in enumerate(zip(starts, ends), 1)
        ]
    result_df = collapse_unchanged_versions(
        create_df(spark, "id int, time timestamp, value string", rows),
        "id",
        "time",
        "value",
    )
    assert collect_rows(result_df) == expected


def test_empty_snapshot_deletes_all_keys_and_reappearing_key_is_inserted(spark):
    days_df = create_df(spark, "day int", [(1,), (2,), (3,), (4,)])
    rows = [
        (7, 1, "a", None),
        (7, 2, "a", ""),
        (7, 4, "a", ""),
        (8, 1, None, None),
        (8, 2, None, None),
    ]
    snapshots_df = create_df(spark, "id int, day int, name string, city string", rows)
    result_df = diff_snapshots(snapshots_df, days_df, "id", ["name", "city"])
    expected = [
        (2, 7, "updated", "city"),
        (3, 7, "deleted", None),
        (3, 8, "deleted", None),
        (4, 7, "inserted", None),
    ]
    assert collect_rows(result_df) == expected
