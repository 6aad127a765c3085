"""Exact substring deduplication with suffix arrays: keep only the first occurrence of each long substring."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    left_join_results,
    unique_column_name,
    make_rowwise_arrow_udf,
    expand_struct,
)
from tillhouse.llm.spans import SPANS_TYPE, merge_spans, remove_spans
from tillhouse.llm.suffix_ranks import find_duplicate_windows
from tillhouse.llm.winnowing import merge_ranges, winnow
from tillhouse.operators.frames import stack


def remove_repeats(
    docs: DataFrame, window: int = 100, anchor_lengths: Sequence[int] | None = None
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``window``-byte substring that also occurs earlier.

    An earlier occurrence starts in a document with a smaller ``doc_id`` or at a lower offset in the same document.
    Texts are compared as UTF-8 bytes. Matches may overlap but never span documents, and all are computed against the
    original input. Adds ``n_bytes`` (the original length), ``removed_spans`` and ``kept_bytes``. Partially removed
    characters become U+FFFD in ``text``.

    Before suffix sorting, the texts are winnowed once per value in ``anchor_lengths``. By default, the first pass uses
    a third of the window, which produces few chunks, and the second uses nearly the full window, which leaves few
    unresolved. With an empty sequence, every byte of the corpus is sorted. This setting never changes the result.

    Null text is treated as empty and stays null. Duplicate rows count as one document and get the same result. Distinct
    texts sharing an id are ordered by hash. Rows with a null id are excluded from matching and left intact. Other
    columns are preserved unless their names collide with the new ones.
    """
    if anchor_lengths is None:
        anchor_lengths = (window // 3 + 1, window - window // 12)
    if not all(1 <= length <= window for length in (window, *anchor_lengths)):
        raise ValueError("the window must be positive, and no anchor can be longer")

    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    join_keys = {"doc_id": F.col("doc_id"), "variant": F.hash("text")}
    passages = docs.filter(
        F.col("doc_id").isNotNull() & (F.length(text_bytes) >= window)
    ).select(
        *(value.alias(name) for name, value in join_keys.items()),
        F.lit(0).alias("origin"),
        text_bytes.alias("bytes"),
    )

    duplicate_ranges = []
    with _eager_shuffle_cleanup(docs.sparkSession):
        for length in anchor_lengths:
            duplicates, passages = winnow(passages, window, length)
            duplicate_ranges.append(duplicates)
        duplicate_windows = find_duplicate_windows(passages, window)
    duplicate_ranges.append(
        merge_ranges(
            duplicate_windows.withColumns(
                {"start": F.col("offset"), "end": F.col("offset") + 1}
            )
        )
    )

    repeats_col = unique_column_name(docs, "repeats")
    repeats_by_doc = (
        stack(duplicate_ranges)
        .groupBy(*join_keys)
        .agg(F.collect_list(F.struct("origin", "runs")).alias(repeats_col))
    )
    annotated_docs = left_join_results(docs, repeats_by_doc, **join_keys).withColumn(
        "n_bytes", F.length(text_bytes).cast("long")
    )
    remove_udf = make_rowwise_arrow_udf(
        partial(_remove_repeated_spans, window=window),
        f"removed_spans {SPANS_TYPE}, kept_bytes binary",
    )
    deduplicated_text = F.when(
        F.col("text").isNotNull(), F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    return (
        expand_struct(annotated_docs, remove_udf(text_bytes, repeats_col))
        .drop(repeats_col)
        .withColumn("text", deduplicated_text)
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once it is materialized, so only one step uses disk at a time."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _remove_repeated_spans(
    data: bytes, passages: list[dict] | None, window: int
) -> dict:
    spans = merge_spans(
        (passage["origin"] + run["start"], passage["origin"] + run["end"] + window - 1)
        for passage in passages or ()
        for run in passage["runs"]
    )
    return {"removed_spans": spans, "kept_bytes": remove_spans(data, spans)}
