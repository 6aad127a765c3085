"""Joins that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# At this row count, two numeric columns make a hash table of about 256 MB.
MAX_BROADCAST_ROWS = 4_000_000

_KEY_SPANS = 32
# Maximum number of pages of 64-bit words in the bitmap: 32 MB, enough for 268 million consecutive keys with no collision.
_SIEVE_PAGES = 2**18
_WORDS_PER_PAGE = 16


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark only splits a skewed partition if both sides are shuffled specifically for this join and no downstream step
    relies on its partitioning. An input just deduplicated or aggregated by the key breaks the first condition, and a
    downstream aggregation by the key breaks the second; one task then gets every row of a hot key. Joining on
    temporary copies of the keys satisfies both. No join hint is used: Spark broadcasts ``other`` only if its size is
    within the broadcast threshold.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``condition`` is an optional extra join predicate.
    """

    def copy_keys(side: str) -> dict[str, Column]:
        # greatest(k, k) equals k, but unlike an alias it does not inherit the partitioning of k.
        return {f"_{side}_{key}": F.greatest(key, key) for key in keys}

    left_keys = copy_keys("left")
    right_keys = copy_keys("right")
    predicates = [
        F.col(left_key) == F.col(right_key)
        for left_key, right_key in zip(left_keys, right_keys)
    ]
    if condition is not None:
        predicates.append(condition)
    return (
        rows.withColumns(left_keys)
        .join(other.withColumns(right_keys).drop(*keys), predicates, how)
        .drop(*left_keys, *right_keys)
    )


def can_broadcast(lookup: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and a narrow (key, number) table is within the broadcast row limit."""
    broadcast_disabled = lookup.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and lookup.count() <= MAX_BROADCAST_ROWS


def split_by_key_bitmap(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose integer ``key`` may be in ``lookup`` and the rest.

    Each lookup key sets one bit in a broadcast bitmap. Bit positions wrap around, so its size is bounded regardless
    of the number of keys. The first result may therefore contain false positives, but there are no false negatives.
    """
    long_key = F.col(key).cast("bigint")
    word_index = F.shiftrightunsigned(long_key, 6)
    page_index = (
        F.call_function("div", word_index, F.lit(_WORDS_PER_PAGE)) % _SIEVE_PAGES
    )
    word_offset = (word_index % _WORDS_PER_PAGE).cast("int")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), long_key.bitwiseAND(63).cast("int")
    )
    page_words = F.array(
        *(
            F.bit_or(F.when(F.col("word") == i, F.col("bit")))
            for i in range(_WORDS_PER_PAGE)
        )
    )
    bit_positions = lookup.select(
        page_index.alias("_page"), word_offset.alias("word"), bit_mask.alias("bit")
    )
    bitmap = bit_positions.groupBy("_page").agg(page_words.alias("_bits"))
    joined = rows.join(F.broadcast(bitmap), page_index == F.col("_page"), "left")
    might_match = (
        F.coalesce(F.col("_bits")[word_offset].bitwiseAND(bit_mask), F.lit(0)) != 0
    )
    return joined.filter(might_match).drop("_page", "_bits"), joined.filter(
        ~might_match
    ).drop("_page", "_bits")


def filter_by_keys(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to a much smaller ``lookup`` on an integer ``key``.

    A few range predicates covering the lookup keys are pushed down to the scan, which skips files of older keys.
    Scattered keys widen the ranges to the whole table, so a bitmap prefilters the remaining rows before the shuffle.
    """
    min_key, max_key = lookup.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return rows.filter(F.lit(False))
    range_id = F.call_function(
        "div", F.col(key), F.lit((max_key - min_key) // _KEY_SPANS + 1)
    )
    key_ranges = (
        lookup.dropna(subset=key)
        .groupBy(range_id)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    rows_in_range = rows.filter(
        reduce(
            or_, (F.col(key).between(lower, upper) for _, lower, upper in key_ranges)
        )
    )
    candidates, _ = split_by_key_bitmap(rows_in_range, lookup, key)
    return skew_join(candidates, lookup.select(key), [key], "left_semi")


def join_as_of(
    rows: DataFrame, history: DataFrame, key: str, day: str, valid_from: str
) -> DataFrame:
    """Left-join each row to the ``history`` record for its key that was effective on its ``day``.

    ``history`` must have at most one record per key and ``valid_from`` date. Only distinct (key, day) pairs are sorted
    together with the history, so the work per key is bounded by the number of dates rather than the number of rows.
    """
    attribute_cols = [name for name in history.columns if name != key]
    entries = history.select(
        key, F.col(valid_from).alias(day), F.struct(*attribute_cols).alias("_entry")
    )
    lookup_keys = rows.select(key, day).distinct()
    timeline = entries.unionByName(lookup_keys, allowMissingColumns=True).dropna(
        subset=[key, day]
    )
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(day, F.col("_entry").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_entries = (
        timeline.withColumn(
            "_in_force", F.last("_entry", ignorenulls=True).over(as_of_window)
        )
        .filter(F.col("_entry").isNull())
        .select(key, day, "_in_force.*")
    )
    return skew_join(rows, effective_entries, [key, day])
