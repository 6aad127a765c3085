"""Not-null, uniqueness and referential integrity checks that return violations or failure counts."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_counts
from tillhouse.operators.frames import labelled, stack

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"


class Check(NamedTuple):
    """A data quality check on one column. For a relationship check, ``parent`` is the referenced table and column."""

    model: str
    column: str
    kind: str
    parent: tuple[str, str] | None = None


def find_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once for every null it has in ``columns``, with that ``column_name`` prepended."""
    null_names = [F.when(F.col(name).isNull(), name) for name in columns]
    violations = df.filter(F.coalesce(*null_names).isNotNull())
    return violations.select(
        F.explode(F.array(*null_names)).alias("column_name"), "*"
    ).dropna(subset="column_name")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column`` with their ``occurrences``."""
    value_counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )
    return value_counts.filter(F.col("occurrences") > 1)


def find_orphan_values(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str, *measures: Column
) -> DataFrame:
    """Return the non-null values missing from ``parent``, with their ``occurrences`` and any extra aggregates.

    Rows are aggregated by value before the join, so frequent values cause no skew.
    """
    value_counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"), *measures)
    )
    return value_counts.join(
        parent.select(F.col(parent_column).alias(column)).distinct(),
        column,
        "left_anti",
    )


def run_checks(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """Return one row per check with its number of ``failures`` and whether it ``passed``.

    Not-null and relationship checks count rows; uniqueness checks count duplicated values. All checks on the same
    column share a single scan.
    """
    checks_by_column = defaultdict(list)
    for check in checks:
        checks_by_column[check.model, check.column].append(check)
    results = stack(
        labelled(
            _count_failures(tables, column_checks), model_name=model, column_name=column
        )
        for (model, column), column_checks in checks_by_column.items()
    )
    return results.withColumn("passed", F.col("failures") == 0)


def _count_failures(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    values = tables[checks[0].model].select(F.col(checks[0].column).alias("value"))
    if all(check.kind == NOT_NULL for check in checks):
        values = values.withColumn("count", F.lit(1))
    else:
        values = values.groupBy("value").count()
    is_not_null = F.col("value").isNotNull()
    row_count = F.col("count")
    results = []
    for index, check in enumerate(checks):
        if check.kind == NOT_NULL:
            failure_count = F.when(~is_not_null, row_count)
        elif check.kind == UNIQUE:
            failure_count = F.when(is_not_null & (row_count > 1), 1)
        elif check.kind == RELATIONSHIPS:
            parent_table, parent_column = check.parent
            parent_keys = (
                tables[parent_table]
                .select(F.col(parent_column).alias("value"))
                .distinct()
            )
            values = values.join(
                parent_keys.withColumn(f"known_{index}", F.lit(True)), "value", "left"
            )
            failure_count = F.when(
                is_not_null & F.col(f"known_{index}").isNull(), row_count
            )
        else:
            raise ValueError(f"unknown kind of check: {check.kind!r}")
        results.append(
            F.struct(
                F.lit(check.kind).alias("check_name"),
                sum_counts(failure_count).alias("failures"),
            )
        )
    return values.agg(F.array(*results).alias("results")).select(F.inline("results"))
