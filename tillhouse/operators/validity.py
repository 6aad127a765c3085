"""Split rows into valid and rejected according to a table's not-null and range rules."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is_column_valid(name: str, min_values: Mapping[str, int]) -> Column:
    is_not_null = F.col(name).isNotNull()
    return (
        is_not_null & (F.col(name) >= min_values[name])
        if name in min_values
        else is_not_null
    )


def is_valid(required_cols: Sequence[str], min_values: Mapping[str, int]) -> Column:
    """Return a predicate that checks every required column is non-null and meets its minimum, if it has one."""
    return reduce(and_, (_is_column_valid(name, min_values) for name in required_cols))


def filter_valid_rows(
    df: DataFrame, required_cols: Sequence[str], min_values: Mapping[str, int]
) -> DataFrame:
    """Return the rows that pass all validation rules."""
    return df.filter(is_valid(required_cols, min_values))


def get_rejected_rows(
    df: DataFrame, required_cols: Sequence[str], min_values: Mapping[str, int]
) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` drops, with the first ``failed_column`` and its failure ``reason``."""
    is_invalid = {name: ~_is_column_valid(name, min_values) for name in required_cols}
    reasons = {
        name: F.when(F.col(name).isNull(), "missing").otherwise("out_of_range")
        for name in required_cols
    }
    return df.withColumns(
        {
            "failed_column": F.coalesce(
                *(F.when(is_invalid[name], name) for name in required_cols)
            ),
            "reason": F.coalesce(
                *(F.when(is_invalid[name], reasons[name]) for name in required_cols)
            ),
        }
    ).filter(F.col("failed_column").isNotNull())
