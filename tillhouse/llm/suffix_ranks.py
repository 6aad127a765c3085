"""Sort suffixes up to a given prefix length using distributed prefix doubling.

Suffixes are first sorted by a short prefix. Each later round pairs a position's rank with the rank one prefix length
ahead. Sorting these pairs orders prefixes twice as long, so each round doubles the prefix length without rereading
the text. A suffix with a unique rank cannot be part of a duplicate and is discarded (Dementiev, Kärkkäinen,
Mehnert and Sanders, "Better external memory suffix array construction", 2008).

Rows are range-partitioned by rank pair and then position, which spreads hot keys across tasks to avoid skew.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import with_running_total
from tillhouse.sources.scratch import materialize

# A passage is a contiguous slice of a document's ``bytes``, starting at byte offset ``origin``.
PASSAGE_KEY = ["doc_id", "variant", "origin"]
# Maximum prefix length, in bytes, for the initial sort.
SEED_BYTES = 32

# A suffix's global position, its offset within its passage, and the number of full windows in that passage.
_SUFFIX_COLUMNS = ["position", "offset", "windows"]
_RANKS_PER_TASK = 1 << 40


def find_duplicate_windows(
    passages: DataFrame, window: int, seed_bytes: int = SEED_BYTES
) -> DataFrame:
    """Return the passage key and ``offset`` of each ``window``-byte substring that also occurs at an earlier position.

    Passages from the same document may overlap, but only by less than a full window. Duplicate passages count once.
    """
    prefix_lengths = [window]
    while prefix_lengths[0] > seed_bytes:
        prefix_lengths.insert(0, (prefix_lengths[0] + 1) // 2)
    steps = [
        next_length - prev_length
        for prev_length, next_length in zip(prefix_lengths, prefix_lengths[1:])
    ]

    offset, length = F.col("offset"), F.col("length")
    eligible_passages = (
        passages.withColumn("length", F.length("bytes"))
        .filter(length >= window)
        .dropDuplicates(PASSAGE_KEY)
    )
    # Assign global offsets as if the passages were concatenated, so positions can be ordered by a single number.
    indexed_passages = with_running_total(
        eligible_passages, PASSAGE_KEY, "length"
    ).withColumn("base", F.col("running_total") - length)
    indexed_passages = materialize(
        indexed_passages.select(*eligible_passages.columns, "base")
    )
    prefixes = indexed_passages.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), length - prefix_lengths[0]))
    ).select(
        (F.col("base") + offset).alias("position"),
        offset,
        (length - window + 1).alias("windows"),
        # Strings also sort bytewise and, unlike binary values, are compared without being copied.
        F.substring("bytes", offset + 1, prefix_lengths[0])
        .cast("string")
        .alias("head"),
    )
    ranked = _rerank(prefixes.filter(_is_needed(offset, steps)), ["head"])
    while steps and not ranked.filter(~F.col("is_first")).isEmpty():
        step = steps.pop(0)
        ranked = _rerank(_pair_ranks(ranked, step, steps), ["left", "right"])
    duplicates = ranked.filter(~F.col("is_first")).select(
        (F.col("position") - offset).alias("base"), offset
    )
    return skew_join(
        duplicates, indexed_passages.select(*PASSAGE_KEY, "base"), ["base"], "inner"
    ).drop("base")


def differs_from_previous(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Flag rows that differ from the previous row in any of ``columns``. The first row is always flagged."""
    changes = (pc.not_equal(batch[name][1:], batch[name][:-1]) for name in columns)
    return np.r_[True, reduce(pc.or_, changes).to_numpy(zero_copy_only=False)]


def _is_needed(offset: Column, steps: Sequence[int]) -> Column:
    """Check whether ``offset`` is reachable from the start of a full window using a subset of the remaining steps."""
    shifts = {0}
    for step in steps:
        shifts |= {shift + step for shift in shifts}
    return reduce(
        or_,
        ((offset - shift).between(0, F.col("windows") - 1) for shift in sorted(shifts)),
    )


def _pair_ranks(
    ranked: DataFrame, step: int, remaining_steps: Sequence[int]
) -> DataFrame:
    """Pair each position's rank with the rank ``step`` bytes ahead, dropping the row if the latter was discarded."""
    offset, rank = F.col("offset"), F.col("rank")
    left = ranked.filter(_is_needed(offset, remaining_steps)).select(
        *_SUFFIX_COLUMNS, rank.alias("left")
    )
    right = ranked.filter(_is_needed(offset - step, remaining_steps)).select(
        F.col("position") - step, rank
    )
    return left.join(right.toDF("position", "right"), "position")


def _rerank(df: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``keys`` with an order-preserving ``rank`` and flag each rank's earliest position as ``is_first``."""
    sorted_df = df.repartitionByRange(*keys, "position").sortWithinPartitions(
        *keys, "position"
    )
    binary_casts = {
        name: F.col(name).cast("binary")
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    schema = "position long, offset int, windows int, rank long, is_first boolean, seam string"
    local_ranks = materialize(
        sorted_df.withColumns(binary_casts).mapInArrow(
            partial(_rank_partition, keys=keys), schema
        )
    )

    # A key spanning several partitions takes its rank from the first. Each partition emits at most two boundary rows.
    boundaries = local_ranks.filter(F.col("seam").isNotNull())
    resolved_ranks = boundaries.select(
        "rank", F.min("rank").over(Window.partitionBy("seam")).alias("agreed")
    )
    corrections = materialize(
        resolved_ranks.filter(F.col("rank") != F.col("agreed")).coalesce(1)
    )
    ranked = local_ranks.filter(F.col("seam").isNull()).join(
        F.broadcast(corrections), "rank", "left"
    )
    return ranked.select(
        *_SUFFIX_COLUMNS,
        F.coalesce("agreed", "rank").alias("rank"),
        (F.col("is_first") & F.col("agreed").isNull()).alias("is_first"),
    )


def _rank_partition(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Dense-rank a sorted partition, drop keys that occur once, and emit its first and last keys as ``seam`` rows."""
    rank, previous_key, boundary_ranks = (
        TaskContext.get().partitionId() * _RANKS_PER_TASK,
        None,
        {},
    )
    for batch in batches:
        first_key, last_key = (
            repr([batch[name][row].as_py() for name in keys]) for row in (0, -1)
        )
        is_first = differs_from_previous(batch, keys)
        is_first[0] = first_key != previous_key
        ranks = rank + is_first.cumsum()
        # Always keep a batch's first and last rows, since their keys may also occur in adjacent batches.
        is_unique = is_first & np.r_[is_first[1:], False]
        is_unique[0] = False

        suffix_arrays = {name: batch[name] for name in _SUFFIX_COLUMNS}
        null_boundaries = pa.nulls(batch.num_rows, pa.string())
        ranked = pa.record_batch(
            suffix_arrays
            | {"rank": ranks, "is_first": is_first, "seam": null_boundaries}
        )
        yield ranked.filter(~is_unique)
        boundary_ranks = boundary_ranks or {first_key: int(ranks[0])}
        rank, previous_key = int(ranks[-1]), last_key
    if boundary_ranks:
        boundary_rows = [
            {"seam": key, "rank": value}
            for key, value in (boundary_ranks | {previous_key: rank}).items()
        ]
        yield pa.RecordBatch.from_pylist(boundary_rows, ranked.schema)
