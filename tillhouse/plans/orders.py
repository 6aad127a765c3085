"""Order-level and payment reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, total
from tillhouse.functions.times import month_start, utc_date
from tillhouse.operators.joins import skew_join
from tillhouse.plans.selection import filter_booked

REVERSED_STATUSES = ("Cancelled", "Returned")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Receivables aging buckets, each with its inclusive upper bound in days.
AGE_BANDS = {"0-7 days": 7, "8-30 days": 30, "31-90 days": 90}


def payment_method_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate payments by month and method, with the monthly share and the amount on cancelled or returned orders."""
    reversals_df = orders.filter(F.col("status").isin(*REVERSED_STATUSES)).select(
        "order_id", F.lit(True).alias("reversed")
    )
    mix_df = (
        skew_join(payments, reversals_df, ["order_id"])
        .groupBy(month_start(utc_date("paid_at")).alias("paid_month"), "method")
        .agg(
            F.count("*").alias("payments"),
            total("amount").alias("amount"),
            total(F.when(F.col("reversed"), F.col("amount"))).alias("reversed_amount"),
        )
    )
    return mix_df.withColumn(
        "month_share",
        safe_divide(
            F.col("amount"), F.sum("amount").over(Window.partitionBy("paid_month"))
        ),
    )


def receivables(orders: DataFrame, payments: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate outstanding balances by order status and aging bucket, excluding cancelled and returned orders.

    Overpaid orders are excluded and do not offset other balances. Orders that are undated or dated after
    ``as_of_date`` get a null ``age_band``.
    """
    paid_df = payments.groupBy("order_id").agg(F.sum("amount").alias("paid"))
    age_days = F.datediff(F.lit(as_of_date), "order_date")
    age_band = F.coalesce(
        *(F.when(age_days <= max_days, label) for label, max_days in AGE_BANDS.items()),
        F.lit("older"),
    )
    return (
        filter_booked(orders, REVERSED_STATUSES)
        .join(paid_df, "order_id", "left")
        .withColumn("owed", F.col("order_amount") - F.coalesce("paid", F.lit(0)))
        .filter(F.col("owed") > 0)
        .groupBy("status", F.when(age_days >= 0, age_band).alias("age_band"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("paid") > 0).alias("partly_paid"),
            total("owed").alias("outstanding"),
        )
    )


def order_value_quantiles(orders: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute the approximate median and upper percentiles of order amounts per month.

    Each estimate is an actual amount from that month, with a relative rank error of at most 1 / ``accuracy``. Only
    quantile sketches are shuffled, so a high-volume month does not become a bottleneck.
    """
    percentiles = F.percentile_approx(
        "order_amount", list(QUANTILES.values()), accuracy
    )
    return (
        filter_booked(orders)
        .filter(F.col("order_date").isNotNull() & (F.col("order_amount") >= 0))
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            F.max("order_amount").alias("max_amount"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
