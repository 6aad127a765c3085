"""Utilities for text spans, represented as zero-based, half-open ``[start, end)`` intervals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: long, end: long>>"

Span = tuple[int, int]


def total_length(spans: Column | str) -> Column:
    """Sum the lengths of an array of spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = merged[-1][0], end
    return merged


def remove_spans(data: bytes, spans: list[Span]) -> bytes:
    """Remove ``spans`` from ``data``. The spans must be sorted and non-overlapping."""
    keep_starts = [0, *(end for _, end in spans)]
    keep_ends = [*(start for start, _ in spans), len(data)]
    return b"".join(data[start:end] for start, end in zip(keep_starts, keep_ends))
