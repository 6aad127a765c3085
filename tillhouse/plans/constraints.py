"""Validate landed rows against the constraints that the source database is expected to enforce."""

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.money import sum_counts
from tillhouse.functions.text import normal_email
from tillhouse.model import (
    CUSTOMERS,
    ENTITIES,
    INGEST_DATE,
    ORDER_STATUSES,
    ORDERS,
    PAYMENT_METHODS,
    PRODUCTS,
    Entity,
)
from tillhouse.operators.checks import find_orphan_values
from tillhouse.operators.frames import labelled, stack
from tillhouse.plans.silver import recover_rescued_columns
from tillhouse.sources.scratch import materialize

# Maps each table to its foreign key rules and the parent entity that each references.
_FOREIGN_KEYS = {
    "orders": {"customer_exists": CUSTOMERS},
    "order_items": {"order_exists": ORDERS, "product_exists": PRODUCTS},
    "payments": {"order_exists": ORDERS},
}


def count_constraint_violations(landed_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the violating landed rows per table and rule. The only preprocessing is recovering rescued IDs."""

    def flag_violations(entity: Entity) -> DataFrame:
        # Cross-row rules scan a table several times, so materialize just the columns they need.
        required_cols = [
            *entity.integer_columns,
            INGEST_DATE,
            *(["email"] if entity is CUSTOMERS else []),
        ]
        flags = (
            condition.alias(rule)
            for rule, condition in _build_row_violation_conditions(entity).items()
        )
        return materialize(
            recover_rescued_columns(entity, landed_tables[entity.name]).select(
                *required_cols, *flags
            )
        )

    tables = dict(
        zip(
            ENTITIES,
            map_concurrently(
                landed_tables[ORDERS.name].sparkSession,
                flag_violations,
                ENTITIES.values(),
            ),
        )
    )
    return stack(
        labelled(counts, table_name=name)
        for name, entity in ENTITIES.items()
        for counts in _count_entity_violations(entity, tables)
    )


def _count_entity_violations(
    entity: Entity, tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    df = tables[entity.name]
    yield _count_row_and_key_violations(entity, df)
    if entity is CUSTOMERS:
        yield _sum_violations("unique_email", _find_duplicate_emails(df))
    for rule, parent in _FOREIGN_KEYS.get(entity.name, {}).items():
        yield _sum_violations(
            rule, find_orphan_values(df, parent.key, tables[parent.name], parent.key)
        )


def _build_row_violation_conditions(entity: Entity) -> dict[str, Column]:
    """Return the violation predicate for each row-level rule. Only ``not_null`` treats a null as a violation."""
    conditions_by_table = {
        "products": {"price_range": F.col("unit_price") < 0},
        "orders": {"listed_value": ~F.col("status").isin(*ORDER_STATUSES)},
        "order_items": {"quantity_range": F.col("quantity") < 1},
        "payments": {"listed_value": ~F.col("method").isin(*PAYMENT_METHODS)},
    }
    any_null = reduce(or_, (F.col(name).isNull() for name in entity.columns))
    return {"not_null": any_null, **conditions_by_table.get(entity.name, {})}


def _count_row_and_key_violations(entity: Entity, df: DataFrame) -> DataFrame:
    """Count row-level and primary key violations in one scan. A key repeated across loads is a valid new version."""
    row_rules = _build_row_violation_conditions(entity)
    per_key = df.groupBy(entity.key, INGEST_DATE).agg(
        F.count("*").alias("occurrences"),
        *(F.count_if(rule).alias(rule) for rule in row_rules),
    )
    is_invalid_key = F.col(entity.key).isNull() | (F.col("occurrences") > 1)
    violation_counts = per_key.agg(
        sum_counts(F.when(is_invalid_key, F.col("occurrences"))).alias("primary_key"),
        *(sum_counts(rule).alias(rule) for rule in row_rules),
    )
    return violation_counts.unpivot(
        [], violation_counts.columns, "rule_name", "violations"
    )


def _find_duplicate_emails(customers: DataFrame) -> DataFrame:
    """Return the email addresses shared by more than one customer within a load."""
    return (
        customers.filter(F.col("email").isNotNull())
        .groupBy(normal_email(F.col("email")), INGEST_DATE)
        .agg(
            F.count("*").alias("occurrences"),
            (F.min("customer_id") < F.max("customer_id")).alias("shared"),
        )
        .filter("shared")
    )


def _sum_violations(rule: str, violations: DataFrame) -> DataFrame:
    return violations.agg(
        F.lit(rule).alias("rule_name"), sum_counts("occurrences").alias("violations")
    )
