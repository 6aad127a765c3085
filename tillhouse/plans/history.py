"""Reconstruct from Bronze the change history that the current-state tables do not retain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    HOUR,
    MICROSECOND,
    day_start,
    micros_between,
    month_start,
    utc_date,
)
from tillhouse.model import CUSTOMERS, INGEST_DATE, ORDERS
from tillhouse.operators.changes import (
    diff_snapshots,
    build_snapshot_history,
    collapse_unchanged_versions,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.versions import replay_merges
from tillhouse.plans.gold import line_revenue
from tillhouse.plans.silver import clean_entity
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.scratch import materialize

_CUSTOMER_TRACKED_COLUMNS = [
    name for name in CUSTOMERS.columns if name not in (CUSTOMERS.key, CUSTOMERS.version)
]


def _deduplicate_order_versions(bronze_orders: DataFrame) -> DataFrame:
    """Keep one cleaned row per order and version timestamp, so arrival order and duplicates have no effect."""
    return clean_entity(ORDERS, bronze_orders, per=[ORDERS.version])


def build_status_history(bronze_orders: DataFrame) -> DataFrame:
    """Return the validity intervals of each order's statuses. Versions with a null timestamp are excluded."""
    versions = _deduplicate_order_versions(
        bronze_orders.filter(F.col(ORDERS.version).isNotNull())
    )
    intervals = collapse_unchanged_versions(
        versions, ORDERS.key, ORDERS.version, "status"
    )
    return intervals.withColumn("is_current", F.col("valid_to").isNull())


def compute_fulfilment_times(bronze_orders: DataFrame) -> DataFrame:
    """Compute shipped and delivered order counts and the mean hours to each status, by UTC creation month.

    All orders count towards the total, but a status is only detected in versions with a non-null timestamp.
    """

    def hours_until(status: str) -> Column:
        first_seen_at = F.min(F.when(F.col("status") == status, F.col(ORDERS.version)))
        return micros_between(F.min("created_at"), first_seen_at) / (
            HOUR // MICROSECOND
        )

    by_order = _deduplicate_order_versions(bronze_orders).groupBy(ORDERS.key)
    lead_times = by_order.agg(
        month_start(utc_date(F.min("created_at"))).alias("created_month"),
        hours_until("Shipped").alias("to_ship"),
        hours_until("Delivered").alias("to_deliver"),
    )
    return lead_times.groupBy("created_month").agg(
        F.count("*").alias("orders"),
        F.count("to_ship").alias("seen_shipped"),
        F.avg("to_ship").alias("mean_hours_to_ship"),
        F.count("to_deliver").alias("seen_delivered"),
        F.avg("to_deliver").alias("mean_hours_to_deliver"),
    )


def build_customer_history(bronze_customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with one row per customer version and its validity interval.

    Any change between snapshots starts a new version, even if ``updated_at`` is unchanged. A customer missing from a
    snapshot has no current version until they reappear.
    """
    snapshots = clean_entity(CUSTOMERS, bronze_customers, per=[INGEST_DATE])
    days = bronze_customers.select(INGEST_DATE)
    versions = build_snapshot_history(
        snapshots, days, CUSTOMERS.key, _CUSTOMER_TRACKED_COLUMNS, CUSTOMERS.version
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def join_sales_to_customer_versions(
    items: DataFrame, orders: DataFrame, versions: DataFrame
) -> DataFrame:
    """Join each order line to the latest customer version as of the order time, returning one row per line.

    Orders that predate all ``versions`` use the first. ``in_force`` flags whether the version was valid at order time.
    The point-in-time join runs on orders before items are joined. A customer has at most one version per snapshot.
    """
    ordered_at = F.col("ordered_at")
    valid_from = F.col("valid_from")
    next_from = F.lead(valid_from).over(
        Window.partitionBy(CUSTOMERS.key).orderBy("version")
    )
    intervals = versions.select(
        CUSTOMERS.key,
        "version",
        "city",
        valid_from,
        "valid_to",
        next_from.alias("next_from"),
    )

    def is_before(end_column: str) -> Column:
        return F.col(end_column).isNull() | (ordered_at < F.col(end_column))

    timestamped_orders = orders.withColumn(
        "ordered_at", F.coalesce("created_at", day_start("order_date"))
    )
    condition = (
        ordered_at.isNotNull()
        & ((F.col("version") == 1) | (valid_from <= ordered_at))
        & is_before("next_from")
    )
    orders_with_customer = skew_join(
        timestamped_orders, intervals, [CUSTOMERS.key], condition=condition
    )
    return skew_join(items, orders_with_customer, [ORDERS.key], "inner").select(
        "order_item_id",
        "order_id",
        "customer_id",
        "status",
        ordered_at,
        line_revenue().alias("gross_revenue"),
        F.col("version").alias("customer_version"),
        "city",
        ((valid_from <= ordered_at) & is_before("valid_to"))
        .eqNullSafe(True)
        .alias("in_force"),
    )


def diff_customer_snapshots(bronze_customers: DataFrame) -> DataFrame:
    """Return the customers inserted, updated or deleted between consecutive full loads, compared after cleaning."""
    snapshots = clean_entity(CUSTOMERS, bronze_customers, per=[INGEST_DATE])
    return diff_snapshots(
        snapshots,
        bronze_customers.select(INGEST_DATE),
        CUSTOMERS.key,
        _CUSTOMER_TRACKED_COLUMNS,
    )


def rebuild_orders(lake: Lakehouse, bronze_orders: DataFrame) -> DataFrame:
    """Overwrite Silver orders with the result of replaying the merge of every Bronze load in date order.

    The returned DataFrame also includes each row's last write date and the number of times it was replaced.
    """
    loads = clean_entity(ORDERS, bronze_orders, per=[INGEST_DATE])
    replayed = materialize(
        replay_merges(loads, ORDERS.key, ORDERS.version, INGEST_DATE)
    )
    lake.silver(ORDERS.name).replace(replayed.select(*ORDERS.columns))
    return replayed.withColumnRenamed(INGEST_DATE, "applied_on")
