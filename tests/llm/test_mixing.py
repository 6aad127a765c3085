import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    MULTI_PARTITION_SETTINGS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import create_df, collect_rows, settings
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix

WEIGHT_SCHEMA = "source string, weight double"


def corpus(spark, words_per_source: dict[str | None, int]):
    """Create ten-word documents that add up to the given word count for each source."""
    sources = [
        source
        for source, num_words in words_per_source.items()
        for _ in range(num_words // 10)
    ]
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, "word\t" * 10, source) for doc_id, source in enumerate(sources)],
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = corpus(
        spark, dict.fromkeys(["b2", None, "b10", "Z", "", "\U0001f600", "\uff5e"], 20)
    )
    expected = {"": 5, "Z": 2, "b10": 1, "b2": 5, "\uff5e": 2, "\U0001f600": 1, None: 5}
    with settings(spark, MULTI_PARTITION_SETTINGS):
        assert dict(collect_rows(assign_cyclic_weights(docs, [5, 2, 1]))) == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Initially only a exceeds its cap. Its excess pushes b over too, so c and the null source split the remainder.
    docs = corpus(spark, {"a": 100, "b": 1000, "c": 6900, None: 2000})
    weights_df = create_df(
        spark,
        WEIGHT_SCHEMA,
        [("a", 5), ("b", 2), ("c", 1), (None, 1), (None, 1), ("absent", 9)],
    )
    plan_rows = plan_mix(docs, weights_df).collect()
    targets = {row.source: row.target for row in plan_rows}
    assert targets == pytest.approx(
        {"a": 300, "b": 3000, "c": 6700 / 3, None: 6700 * 2 / 3}
    )

    sampled_sizes = Counter()
    for row in plan_rows:
        assert row.copies in (math.floor(row.rate), math.ceil(row.rate))
        sampled_sizes[row.source] += row.size * row.copies
    assert sampled_sizes == pytest.approx(targets, rel=0.12)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = corpus(spark, {"a": 500, "b": 1500})
    weights_df = create_df(spark, WEIGHT_SCHEMA, [("a", 2), ("b", 1)])
    plan_rows = collect_rows(plan_mix(docs, weights_df), "doc_id", "copies")
    mixed_df = mix_sources(docs.repartition(7), weights_df)
    assert mixed_df.columns == [*docs.columns, "copy"]
    assert collect_rows(mixed_df, "doc_id", "copy") == [
        (doc_id, copy) for doc_id, copies in plan_rows for copy in range(copies)
    ]
    assert (
        collect_rows(plan_mix(docs, weights_df, seed=1), "doc_id", "copies")
        != plan_rows
    )


def test_handles_edge_case_rows_and_infeasible_budget(spark):
    rows = [
        (1, None, "empty"),
        (2, " ", "empty"),
        (3, "a b", "unweighted"),
        (4, "a b", "negative"),
    ]
    rows += [(None, "a\xa0b c", "wanted")] * 2 + [(5, "word " * 200_000, "wanted")]
    docs = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "target", "copies"
    )
    weights_df = create_df(
        spark,
        WEIGHT_SCHEMA,
        [("empty", 5), ("negative", -1), ("wanted", 1), ("unweighted", None)],
    )
    plan_df = plan_mix(docs, weights_df, budget=10)
    assert collect_rows(plan_df, "doc_id", "size", "target", "copies") == [
        *[(None, 2, 600_012.0, 3)] * 2,
        (1, 0, 0.0, 0),
        (2, 0, 0.0, 0),
        (3, 2, 0.0, 0),
        (4, 2, 0.0, 0),
        (5, 200_000, 600_012.0, 3),
    ]
    assert_conflicting_columns_preserved(plan_df, "size")


def test_supports_custom_token_count_expression(spark):
    docs = create_df(spark, DOCUMENT_SCHEMA, [(1, "abc", "a"), (2, None, "a")])
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, [1]), size=F.length("text"))
    assert collect_rows(plan_df, "size", "copies") == [(0, 1), (3, 1)]


def test_handles_empty_input(spark):
    docs = create_df(spark, DOCUMENT_SCHEMA, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, [5, 2, 1])).isEmpty()
