"""Customer reports: retention, active customer counts and duplicate account detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, total
from tillhouse.functions.text import empty_as_null, normal_email
from tillhouse.functions.times import month_index, month_start
from tillhouse.model import CALENDAR, CUSTOMERS, Period
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.plans.selection import filter_booked, in_date_range
from tillhouse.plans.silver import recover_rescued_columns
from tillhouse.sources.scratch import materialize

# A sketch of 2**15 registers has a standard error of about 0.6%.
_SKETCH_BITS = 15


def _filter_customer_orders(orders: DataFrame, calendar: Period) -> DataFrame:
    return filter_booked(orders).filter(
        F.col("customer_id").isNotNull() & in_date_range("order_date", calendar)
    )


def cohort_retention(
    customers: DataFrame, orders: DataFrame, calendar: Period = CALENDAR
) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that ordered in the sign-up month and in each later month."""
    cohort_members = customers.select(
        "customer_id", month_start("signup_date").alias("cohort_month")
    ).dropna()
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    monthly = _filter_customer_orders(orders, calendar).groupBy(
        "customer_id", month_index("order_date").alias("month")
    )
    activity = (
        monthly.count()
        .join(cohort_members, "customer_id")
        .groupBy(
            "cohort_month",
            (F.col("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("count").alias("orders"))
        .filter(F.col("months_since") >= 0)
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "orders",
        safe_divide(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_customers(lines: DataFrame) -> DataFrame:
    """Split monthly customer counts and revenue into new (first purchase in that month) and returning customers."""
    monthly = (
        lines.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(F.sum("gross_revenue").alias("revenue"))
        .withColumn(
            "is_new",
            F.col("order_month")
            == F.min("order_month").over(Window.partitionBy("customer_id")),
        )
    )
    is_new = F.col("is_new")
    revenue = F.col("revenue")
    return monthly.groupBy("order_month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        total(F.when(is_new, revenue)).alias("new_revenue"),
        total(F.when(~is_new, revenue)).alias("returning_revenue"),
    )


def estimate_active_customers(
    orders: DataFrame, days: int = 30, calendar: Period = CALENDAR
) -> DataFrame:
    """Return each day's exact order count and approximate distinct customer count over the trailing ``days``.

    Orders are scanned once into daily HyperLogLog sketches, and only the sketches are exploded across the windows.
    """
    daily_sketches = (
        _filter_customer_orders(orders, calendar)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    last_window_end = F.least(F.date_add("order_date", days - 1), F.lit(calendar.last))
    return (
        daily_sketches.withColumn(
            "date_day", F.explode(F.sequence("order_date", last_window_end))
        )
        .groupBy("date_day")
        .agg(
            F.sum("orders").alias(f"orders_{days}d"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"customers_{days}d"
            ),
        )
    )


def find_duplicate_accounts(bronze_customers: DataFrame) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by a current or past email address.

    Each account is linked only to the lowest customer ID with that email, which avoids a pairwise self-join.
    """
    customer_emails = materialize(
        recover_rescued_columns(CUSTOMERS, bronze_customers)
        .filter(F.col("customer_id").isNotNull())
        .select(
            "customer_id", empty_as_null(normal_email(F.col("email"))).alias("email")
        )
        .distinct()
    )
    shared_emails = (
        customer_emails.groupBy("email")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = skew_join(customer_emails, shared_emails, ["email"], "inner").select(
        "customer_id", "first_holder"
    )
    clusters = connected_components(edges).withColumnRenamed("node", "customer_id")
    accounts = customer_emails.select("customer_id").distinct()
    return accounts.join(clusters, "customer_id", "left").select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
