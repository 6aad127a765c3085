"""Table profiling: previews, row counts, null counts and duplicate keys."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, sum_counts, total
from tillhouse.operators.frames import labelled, stack


def preview(df: DataFrame, table_name: str, n: int = 5) -> DataFrame:
    """Return up to ``n`` arbitrary rows, labelled with their table name. The scan stops once the limit is reached."""
    return labelled(df, table_name=table_name).limit(n)


def first_by_key(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Return the ``n`` rows with the smallest keys. Each task keeps a local top ``n``, which avoids a global sort."""
    return df.orderBy(key).limit(n)


def compute_table_totals(
    tables: Mapping[str, DataFrame], amount_cols: Mapping[str, Column | str]
) -> DataFrame:
    """Compute each table's ``row_count``, plus an ``amount_total`` for the tables listed in ``amount_cols``."""
    return stack(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (
                total(amount_cols[name])
                if name in amount_cols
                else F.lit(None).cast(TOTAL_TYPE)
            ).alias("amount_total"),
        )
        for name, df in tables.items()
    )


def profile_nulls(
    df: DataFrame, columns: Iterable[str], **measures: Column
) -> DataFrame:
    """Return one row per column with ``total_rows`` and ``null_rows``, computed in a single scan.

    ``measures`` are extra table-level aggregates, repeated on every row.
    """
    null_counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name).isNull()).alias("null_rows"),
        )
        for name in columns
    )
    stats = df.agg(
        F.count("*").alias("total_rows"),
        F.array(*null_counts).alias("nulls"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return stats.select("*", F.inline("nulls")).select(
        "column_name", "total_rows", "null_rows", *measures
    )


def duplicate_key_count(key: str) -> Column:
    """Return an aggregate expression for row count minus distinct keys. Every null key counts as a duplicate."""
    return F.count("*") - F.count_distinct(key)


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the row count, the null, distinct and duplicate key counts, and the maximum rows per key."""
    rows_per_key = F.col("count")
    return (
        df.groupBy(key)
        .count()
        .agg(
            sum_counts(rows_per_key).alias("total_rows"),
            sum_counts(F.when(F.col(key).isNull(), rows_per_key)).alias("null_keys"),
            F.count(key).alias("distinct_keys"),
            (sum_counts(rows_per_key) - F.count(key)).alias("duplicate_keys"),
            F.coalesce(
                F.max(F.when(F.col(key).isNotNull(), rows_per_key)), F.lit(0)
            ).alias("most_versions"),
        )
    )
