"""Filters that select the orders and sales lines included in reports."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model import Period

NON_REVENUE_STATUSES = ("Cancelled",)


def filter_booked(
    df: DataFrame, exclude_statuses: Collection[str] = NON_REVENUE_STATUSES
) -> DataFrame:
    """Keep the orders or lines that count as revenue. By default this includes returns and unknown or null statuses."""
    return df.filter(
        F.col("status").isNull() | ~F.col("status").isin(*exclude_statuses)
    )


def in_date_range(date_column: str, date_range: Period) -> Column:
    """Return a predicate testing whether ``date_column`` falls within ``date_range``, inclusive."""
    return F.col(date_column).between(date_range.first, date_range.last)
