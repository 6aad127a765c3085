"""A lossless prefilter that excludes known duplicate and known unique windows from the suffix sort.

A window's anchor is its fixed-length substring with the lowest hash (Schleimer, Wilkerson and Aiken, "Winnowing",
2003), so equal windows have equal anchors. Consecutive windows with the same anchor form a segment (a row of
``pieces``). After grouping by anchor, each segment is one of:

* a duplicate of an earlier segment, so all of its windows are duplicates and the earlier segment can represent it;
* the only content with its anchor, so none of its windows occurred earlier;
* unresolved, because a different segment has the same anchor. Only these need suffix sorting.

Contents are compared by a 128-bit hash. To limit skew, anchors that are hot within a task are resolved locally as far
as possible: duplicates are marked, one segment keeps the anchor as its shuffle key (``meeting``) and records whether
the anchor is shared, and the rest are keyed by content. No anchor therefore sends more than a small fraction of all
segments to one task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.suffix_ranks import PASSAGE_KEY, differs_from_previous
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_WINDOWS_PER_CHUNK = 1 << 15
# An anchor is hot if it occurs at least _COMMON times in a batch of about _PIECES_AT_ONCE consecutive segments.
_COMMON, _PIECES_AT_ONCE = 32, 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def winnow(
    passages: DataFrame, window: int, anchor_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``runs`` of duplicate windows in each passage, and the sub-passages that are still unresolved."""
    key_schema = passages.select(*PASSAGE_KEY).schema

    def make_schema(columns_ddl: str) -> StructType:
        return StructType(
            [*key_schema, *StructType.fromDDL(f"start int, end int, {columns_ddl}")]
        )

    # A segment's shuffle key depends on its neighbours, so sort the input to keep task retries deterministic.
    segments = passages.sortWithinPartitions(*PASSAGE_KEY).mapInArrow(
        lambda batches: map(
            _salt_hot_anchors,
            _gathered(_split_into_segments(batches, window, anchor_bytes)),
        ),
        make_schema(
            "meeting long, digest_high long, digest_low long, is_copy boolean, is_shared boolean"
        ),
    )
    shuffled = segments.repartition("meeting").sortWithinPartitions("meeting")
    runs = materialize(
        merge_ranges(
            shuffled.mapInArrow(_drop_unique_segments, make_schema("is_copy boolean")),
            "is_copy",
        )
    )

    unresolved = skew_join(
        passages, runs.filter(~F.col("is_copy")).drop("is_copy"), PASSAGE_KEY, "inner"
    )
    sub_passages = unresolved.mapInArrow(
        partial(_split_passages_by_run, window=window), passages.schema
    )
    return runs.filter("is_copy").drop("is_copy"), materialize(sub_passages)


def merge_ranges(ranges: DataFrame, *group_cols: str) -> DataFrame:
    """Merge adjacent or overlapping (``start``, ``end``) ranges into a ``runs`` array per passage and group."""
    # A passage's ranges are spread across all tasks, so map-side aggregation would gain nothing.
    grouped = ranges.repartition(*PASSAGE_KEY).groupBy(*PASSAGE_KEY, *group_cols)
    boundaries = grouped.agg(
        *(
            F.sort_array(F.collect_list(name)).alias(f"{name}s")
            for name in ("start", "end")
        )
    )
    neighbours = F.arrays_zip(
        F.col("ends").alias("end"), F.slice("starts", 2, F.size("starts")).alias("next")
    )
    gaps = boundaries.withColumn(
        "gaps", F.filter(neighbours, lambda pair: pair["end"] < pair["next"])
    )
    runs = F.arrays_zip(
        F.array_prepend("gaps.next", F.array_min("starts")).alias("start"),
        F.array_append("gaps.end", F.array_max("ends")).alias("end"),
    )
    return gaps.select(*PASSAGE_KEY, *group_cols, runs.alias("runs"))


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Segment each batch's passages as one contiguous buffer, dropping segments that cross a passage boundary."""
    for batch in batches:
        data, offsets = _get_buffer_and_offsets(batch["bytes"])
        limits = offsets[1:] - window + 1
        forced_splits = np.union1d(offsets, limits)
        for chunk_start in range(offsets[0], limits[-1], _WINDOWS_PER_CHUNK):
            chunk_end = min(chunk_start + _WINDOWS_PER_CHUNK, limits[-1])
            positions, hashes = _find_anchors(
                np.frombuffer(data[chunk_start : chunk_end + window - 1], np.uint8),
                window,
                anchor_bytes,
            )
            is_split = np.r_[True, positions[1:] != positions[:-1]]
            is_split[
                forced_splits[
                    forced_splits.searchsorted(
                        chunk_start
                    ) : forced_splits.searchsorted(chunk_end)
                ]
                - chunk_start
            ] = True

            starts = chunk_start + np.flatnonzero(is_split)
            ends, row_indices = (
                np.r_[starts[1:], chunk_end],
                offsets.searchsorted(starts, "right") - 1,
            )
            in_bounds = starts < limits[row_indices]
            starts, ends, row_indices = (
                starts[in_bounds],
                ends[in_bounds],
                row_indices[in_bounds],
            )
            contents = map(
                data.__getitem__,
                map(slice, starts.tolist(), (ends + window - 1).tolist()),
            )
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, contents)), np.int64
            )
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in PASSAGE_KEY}
                | {
                    "start": (starts - offsets[row_indices]).astype(np.int32),
                    "end": (ends - offsets[row_indices]).astype(np.int32),
                    "meeting": hashes[positions[starts - chunk_start]].view(np.int64),
                    "digest_high": digests[0::2],
                    "digest_low": digests[1::2],
                }
                | dict.fromkeys(("is_copy", "is_shared"), np.zeros(len(starts), bool))
            )


def _find_anchors(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position (leftmost on ties) and the substring hash at every position."""
    word_size = 8 if anchor_bytes >= 8 else 1
    hashes = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=1
    ).astype(np.uint64)
    for step in _doubling_steps(anchor_bytes, word_size):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        hashes = np.add(mixed, hashes[step:], out=mixed)
    hashes *= _HASH_MULTIPLIER
    position_mask = np.uint64((1 << (_WINDOWS_PER_CHUNK + window).bit_length()) - 1)
    rolling_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window - anchor_bytes + 1):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    return (rolling_min & position_mask).view(np.int64), hashes


def _doubling_steps(target_width: int, width: int = 1) -> Iterator[int]:
    """Yield the shifts that extend a rolling aggregate from ``width`` to ``target_width`` positions by doubling."""
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= _PIECES_AT_ONCE:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def _salt_hot_anchors(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Mark duplicates among hot-anchor segments locally, and give all but one per anchor a new shuffle key."""
    anchor_counts = pc.value_counts(pieces["meeting"])
    is_hot = pc.is_in(
        pieces["meeting"],
        anchor_counts.field(0).filter(
            pc.greater_equal(anchor_counts.field(1), _COMMON)
        ),
    )
    if not is_hot.true_count:
        return pieces
    hot = _mark_duplicates(pieces.filter(is_hot))
    # Known duplicates need no further comparison, so they can go to any partition.
    salted_keys = hot["digest_high"].to_numpy() + _get_flag_array(
        hot, "is_copy"
    ) * np.arange(hot.num_rows)
    shuffle_keys = np.where(
        differs_from_previous(hot, ["meeting"]), hot["meeting"], salted_keys
    )
    return pa.concat_batches(
        [pieces.filter(pc.invert(is_hot)), _with_columns(hot, meeting=shuffle_keys)]
    )


def _drop_unique_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop non-duplicate segments that are the only content for their shuffle key. Input must be sorted by that key."""
    for batch in batches:
        is_first = differs_from_previous(batch, ["meeting"])
        is_shared = _get_flag_array(batch, "is_shared")
        # The first and last groups may continue in adjacent batches, so treat them as shared.
        is_shared[[0, -1]] = True
        is_singleton = (
            is_first
            & np.r_[is_first[1:], True]
            & ~is_shared
            & ~_get_flag_array(batch, "is_copy")
        )
        marked = _mark_duplicates(
            _with_columns(batch, is_shared=is_shared).filter(~is_singleton)
        )
        keep_mask = pc.or_(marked["is_copy"], marked["is_shared"])
        yield marked.select([*PASSAGE_KEY, "start", "end", "is_copy"]).filter(keep_mask)


def _mark_duplicates(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Sort segments and update ``is_copy`` and ``is_shared`` within each shuffle key. Repeated rows count once."""
    position_cols = [*PASSAGE_KEY, "start"]
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("meeting", *_DIGEST_COLUMNS, *position_cols)]
    )
    is_new_group = differs_from_previous(pieces, ["meeting"])
    is_new_content = is_new_group | differs_from_previous(pieces, _DIGEST_COLUMNS)
    group_ids = is_new_group.cumsum() - 1
    is_shared = (
        np.bincount(
            group_ids,
            _get_flag_array(pieces, "is_shared") | is_new_content & ~is_new_group,
        )
        > 0
    )
    marked = _with_columns(
        pieces,
        is_copy=_get_flag_array(pieces, "is_copy") | ~is_new_content,
        is_shared=is_shared[group_ids],
    )
    return marked.filter(is_new_content | differs_from_previous(pieces, position_cols))


def _get_flag_array(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False, writable=True)


def _with_columns(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def _split_passages_by_run(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one sub-passage for each run of windows."""
    for batch in batches:
        data, offsets = _get_buffer_and_offsets(batch["bytes"])
        row_indices = pc.list_parent_indices(batch["runs"]).to_numpy()
        starts, ends = (field.to_numpy() for field in batch["runs"].flatten().flatten())
        byte_ranges = zip(
            (offsets[row_indices] + starts).tolist(),
            (offsets[row_indices] + ends + window - 1).tolist(),
        )
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in PASSAGE_KEY}
            | {
                "origin": batch["origin"].to_numpy()[row_indices] + starts,
                "bytes": pa.array(
                    [data[start:end].tobytes() for start, end in byte_ranges],
                    pa.binary(),
                ),
            }
        )


def _get_buffer_and_offsets(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return a binary array's data buffer and value offsets without copying the data."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    return (
        memoryview(data),
        np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ],
    )
