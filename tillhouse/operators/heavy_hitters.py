"""A fixed-size Misra-Gries summary of the most frequent values (Agarwal et al., "Mergeable summaries", 2012)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ranking import top_n


def merge_frequency_summaries(
    counts: DataFrame, key: str, count_col: str, capacity: int
) -> DataFrame:
    """Sum the counts per key and keep at most ``capacity`` keys.

    Every count is decremented by the largest evicted count. After any number of merges with new counts, no count is
    overestimated, and none is underestimated by more than the total divided by ``capacity + 1``.
    """
    totals = counts.groupBy(key).agg(F.sum(count_col).alias(count_col))
    top_keys = top_n(totals, [F.desc(count_col), key], capacity + 1)
    decrement = F.max(
        F.when(F.col("place") > capacity, F.col(count_col)).otherwise(0)
    ).over(Window.partitionBy())
    return top_keys.select(key, (F.col(count_col) - decrement).alias(count_col)).filter(
        F.col(count_col) > 0
    )
