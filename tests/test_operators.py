"""Tests for join, ranking, data quality and summary operators against hand-computed or brute-force results."""

import json
import random
from collections import Counter
from itertools import accumulate as running_sums

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
    collect_values,
)
from tillhouse.operators.checks import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    find_null_violations,
    run_checks,
)
from tillhouse.operators.frames import ColumnMapping, map_columns
from tillhouse.operators.heavy_hitters import merge_frequency_summaries
from tillhouse.operators.joins import (
    skew_join,
    join_as_of,
    filter_by_keys,
    split_by_key_bitmap,
)
from tillhouse.operators.profile import profile_key, profile_nulls, preview
from tillhouse.operators.ranking import with_running_total, top_n, top_n_per_group
from tillhouse.operators.rescue import apply_schema, recover_integers
from tillhouse.operators.validity import get_rejected_rows, filter_valid_rows
from tillhouse.sources.scratch import materialize


@pytest.fixture
def sides(spark):
    left = create_df(
        spark, "id int, line string", [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    )
    return left, create_df(
        spark,
        "id int, price int",
        [(1, 5), (1, 5), (1, None), (3, 7), (None, 8), (None, 9)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(sides, how):
    left, right = sides
    assert collect_rows(skew_join(left, right, ["id"], how)) == collect_rows(
        left.join(right, "id", how)
    )


@pytest.mark.parametrize(
    "keys", [[], [None], [5], [5, 5, 7, 900, None], [-(2**63), 6, 2**63 - 1]]
)
def test_filter_by_keys_handles_any_key_range(spark, keys):
    stored_keys = [None, -(2**63), 5, 5, 6, 7, 8, 2**63 - 1]
    df, keys_df = (
        create_df(spark, "id bigint", [(key,) for key in values])
        for values in (stored_keys, keys)
    )
    assert collect_values(filter_by_keys(df, keys_df, "id"), "id") == [
        key for key in stored_keys[1:] if key in keys
    ]


def test_filter_by_keys_pushes_down_key_range(spark):
    filtered_df = filter_by_keys(
        materialize(spark.range(1000)), spark.range(990, 991), "id"
    )
    assert "GreaterThanOrEqual(id,990)" in get_physical_plan(filtered_df)


def test_as_of_join_selects_effective_record(spark):
    history_df = create_df(
        spark,
        "id int, since int, price int",
        [(1, 10, 100), (1, 20, None), (1, None, 1), (2, 5, 50)],
    )
    df = create_df(
        spark,
        "id int, day int",
        [(1, 9), (1, 10), (1, 10), (1, 19), (1, 25), (1, None), (3, 30)],
    )
    assert collect_rows(
        join_as_of(df, history_df, "id", "day", "since"), "day", "since", "price"
    ) == [
        (None, None, None),
        (9, None, None),
        (10, 10, 100),
        (10, 10, 100),
        (19, 10, 100),
        (25, 20, None),
        (30, None, None),
    ]


def test_running_total_accumulates_across_partitions(spark):
    rng = random.Random(1)
    rows = [(row_id, rng.randrange(5)) for row_id in range(300)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    totals = list(running_sums(value for _, value in sorted_rows))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_running_total(
            create_df(spark, "id int, value int", rows),
            [F.desc("value"), "id"],
            "value",
        )
    expected = [
        (*row, rank, total, totals[-1])
        for rank, (row, total) in enumerate(zip(sorted_rows, totals), 1)
    ]
    assert collect_rows(result_df) == sorted(expected)


def test_top_n_breaks_ties_by_sort_order(spark):
    df = create_df(
        spark,
        "city string, id int, value int",
        [("x", 2, 5), ("x", 1, 5), ("x", 3, 4), (None, 4, 9)],
    )
    order_by = [F.desc("value"), "id"]
    assert collect_rows(top_n(df, order_by, 2), "place", "id") == [(1, 4), (2, 1)]
    assert collect_rows(top_n_per_group(df, "city", order_by, 2), "id", "place") == [
        (1, 1),
        (2, 2),
        (4, 1),
    ]


def test_frequency_summary_stays_within_error_bound_across_batches(spark):
    rng, capacity, exact_counts, summary = random.Random(2), 9, Counter(), []
    for _ in range(5):
        batch = Counter(int(rng.paretovariate(0.6)) % 200 for _ in range(400))
        exact_counts += batch
        counts_df = create_df(
            spark, "id int, events bigint", summary + list(batch.items())
        )
        summary = collect_rows(
            merge_frequency_summaries(counts_df, "id", "events", capacity)
        )
        assert len(summary) <= capacity
    assert all(
        0 <= count - dict(summary).get(key, 0) <= exact_counts.total() / (capacity + 1)
        for key, count in exact_counts.items()
    )


def test_run_checks_counts_failures_per_check_type(spark):
    tables = {
        "child": create_df(spark, "id int", [(1,), (1,), (9,), (9,), (9,), (None,)]),
        "parent": create_df(spark, "key int", [(1,), (1,), (None,)]),
        "empty": create_df(spark, "id int", []),
    }
    check_types = (NOT_NULL, UNIQUE, RELATIONSHIPS)
    checks = [
        Check(model, "id", check_type, ("parent", "key"))
        for model in ("child", "empty")
        for check_type in check_types
    ]
    assert collect_rows(
        run_checks(tables, checks), "model_name", "check_name", "failures", "passed"
    ) == [
        ("child", NOT_NULL, 1, False),
        ("child", RELATIONSHIPS, 3, False),
        ("child", UNIQUE, 2, False),
        *(("empty", check_type, 0, True) for check_type in sorted(check_types)),
    ]
    with pytest.raises(ValueError, match="unknown kind"):
        run_checks(tables, [Check("child", "id", "sorted")])


def test_find_null_violations_returns_one_row_per_null_value(spark):
    df = create_df(spark, "a int, b int", [(None, None), (1, None), (1, 2)])
    assert collect_rows(find_null_violations(df, ["a", "b"])) == [
        ("a", None, None),
        ("b", None, None),
        ("b", 1, None),
    ]


def test_profiles_count_null_keys_as_duplicates_and_handle_empty_input(spark):
    keys_df = create_df(spark, "id int", [(1,), (1,), (2,), (None,)])
    assert collect_rows(profile_key(keys_df, "id")) == [(4, 1, 2, 2, 2)]
    assert collect_rows(profile_key(keys_df.limit(0), "id")) == [(0, 0, 0, 0, 0)]
    assert collect_rows(profile_nulls(keys_df, ["id"])) == [("id", 4, 1)]
    assert collect_rows(profile_nulls(keys_df.limit(0), ["id"])) == [("id", 0, 0)]


def test_preview_returns_labeled_input_rows(spark):
    df = create_df(spark, "id int", [(row_id,) for row_id in range(9)])
    preview_rows = collect_rows(preview(df, "orders"))
    assert len(set(preview_rows)) == 5
    assert set(preview_rows) <= {("orders", row_id) for row_id in range(9)}


def test_map_columns_renames_casts_and_drops_columns(spark):
    mapped_df = map_columns(
        create_df(spark, "Id int, other int", [(1, 2)]),
        [ColumnMapping("Id", "key", "string")],
    )
    assert (mapped_df.dtypes, collect_rows(mapped_df)) == (
        [("key", "string")],
        [("1",)],
    )


def test_every_input_row_is_either_valid_or_rejected(spark):
    df = create_df(
        spark, "id int, amount int", [(1, 0), (2, -1), (3, None), (None, -1)]
    )
    rules = (["id", "amount"], {"amount": 0})
    assert collect_values(filter_valid_rows(df, *rules), "id") == [1]
    assert collect_rows(
        get_rejected_rows(df, *rules), "id", "failed_column", "reason"
    ) == [
        (None, "id", "missing"),
        (2, "amount", "out_of_range"),
        (3, "amount", "missing"),
    ]


def test_recover_integers_overwrites_column_only_with_valid_integers(spark):
    # The malformed payloads are synthetic.
    ignored = [
        '{"id": 7',
        '{"id": 7.0}',
        '{"id": " 7"}',
        '{"ID": 7}',
        '{"a": {"id": 7}}',
        f'{{"id": {2**63}}}',
        None,
    ]
    cases = {
        '{"id": 7}': 7,
        '{"id": "+007"}': 7,
        f'{{"id": {-(2**63)}}}': -(2**63),
        **dict.fromkeys(ignored, 1),
    }
    cases |= {
        '{"id":7},"x":1': 1,
        '{"n":1,"n":2,"id":7}': 7,
        '{"it\'s": "a\\"b", "id": 7}': 7,
    }
    df = create_df(
        spark, "_rescued_data string, id bigint", [(payload, 1) for payload in cases]
    )
    assert dict(collect_rows(recover_integers(df, ["id"]))) == cases


def test_schema_mismatches_are_rescued_and_recoverable(spark):
    df = create_df(
        spark, "id bigint, clicks string", [(2**40, " 1.2k"), (5, " 3"), (None, "")]
    )
    typed_df = apply_schema(df, {"id": "int", "clicks": "int"})
    expected = [(None, None, None), (None, None, "id,clicks"), (5, 3, None)]
    assert collect_rows(typed_df, "id", "clicks", "rescued_columns") == expected
    assert json.loads(collect_values(typed_df, "_rescued_data")[-1]) == {
        "id": str(2**40),
        "clicks": " 1.2k",
    }
    assert collect_values(recover_integers(typed_df, ["id"]), "id") == [None, 5, 2**40]


def test_apply_schema_merges_with_existing_rescued_data(spark):
    # The malformed payloads are synthetic.
    cases = {
        None: '{"new":"x"}',
        " { } ": '{"new":"x"}',
        ' {"id": 7.0, "n": 1, "n": 2}': '{"new":"x","id": 7.0, "n": 1, "n": 2}',
        '{"new": 1, "id": "7"}': '{"new":"x","id":"7"}',
        '{"id": 7': '{"new":"x","_unparsed":"{\\"id\\": 7"}',
        "[1]": '{"new":"x","_unparsed":"[1]"}',
        "": '{"new":"x","_unparsed":""}',
    }
    rows = [
        (payload, payload, new_value) for payload in cases for new_value in ("x", None)
    ]
    typed_df = apply_schema(
        create_df(spark, "before string, _rescued_data string, new string", rows),
        {"before": "string"},
    )
    assert (
        dict(
            collect_rows(
                typed_df.dropna(subset="rescued_columns"), "before", "_rescued_data"
            )
        )
        == cases
    )
    assert all(
        before == after
        for before, _, after in collect_rows(typed_df.filter("rescued_columns IS NULL"))
    )


def test_apply_schema_tolerates_incompatible_types(spark):
    df = create_df(
        spark,
        "ID double, day array<int>, `odd.name` boolean",
        [(1.5, [1], True), (2.0, None, None)],
    )
    assert collect_rows(
        apply_schema(df, {"id": "bigint", "day": "date", "absent": "int"})
    ) == [
        (
            None,
            None,
            None,
            "id,day,odd.name",
            '{"id":"1.5","day":"[1]","odd.name":"true"}',
        ),
        (2, None, None, None, None),
    ]


def test_bitmap_split_has_no_false_negatives_and_preserves_all_rows(spark):
    target_keys = [-(2**63), -65, 5, 63, 64, 1023, 1024, 2**63 - 1]
    other_keys = [None, -66, 4, 65, 1025, 2**20]
    colliding_key = 5 + 2**28
    df = create_df(
        spark,
        "id bigint",
        [(key,) for key in (*target_keys, *other_keys, colliding_key, 64)],
    )
    candidates_df, unmatched_df = split_by_key_bitmap(
        df,
        create_df(spark, "id bigint", [(key,) for key in (*target_keys, 5, None)]),
        "id",
    )
    assert (
        collect_values(candidates_df, "id"),
        collect_values(unmatched_df, "id"),
    ) == (sorted([*target_keys, colliding_key, 64]), other_keys)
