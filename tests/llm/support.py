"""Synthetic text generators and brute-force reference helpers for testing the corpus operators."""

import random
from collections.abc import Iterable

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Force many small tasks and batches so that small inputs cross partition and batch boundaries as large ones do.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "variant node cell tile row line site bytes origin weight size logged col _result _mask _times _repeats "
    "_key_doc_id _found_doc_id _left_node"
).split()

_SYLLABLES = "ba ko mi ru se ta vo ne li pu dé ßo".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def add_conflicting_columns(df, *extra_columns: str):
    """Add columns whose names collide with internal columns, each filled with its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns, "a.b")}
    )


def assert_conflicting_columns_preserved(df, *overwritten_columns: str) -> None:
    columns = [
        name
        for name in (*CONFLICTING_COLUMNS, "a.b")
        if name not in overwritten_columns
    ]
    assert {
        tuple(row) for row in df.select(*(f"`{name}`" for name in columns)).collect()
    } == {tuple(columns)}


def reference_component_ids(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
