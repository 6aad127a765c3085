"""Marketing reports: channel efficiency and spend versus revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_counts, amount_or_zero, safe_divide, total
from tillhouse.functions.times import month_start
from tillhouse.model import CALENDAR, Period
from tillhouse.plans.selection import in_date_range


def channel_efficiency(spend: DataFrame) -> DataFrame:
    """Aggregate campaigns, spend and clicks by month and channel. Cost per click skips rows missing spend or clicks."""
    is_complete = F.col("spend_amount").isNotNull() & F.col("clicks").isNotNull()
    cpc_spend, cpc_clicks = (
        F.sum(F.when(is_complete, F.col(name))) for name in ("spend_amount", "clicks")
    )
    return spend.groupBy(month_start("spend_date").alias("spend_month"), "channel").agg(
        F.count_distinct("campaign").alias("campaigns"),
        total("spend_amount").alias("spend"),
        sum_counts("clicks").alias("total_clicks"),
        safe_divide(cpc_spend, cpc_clicks).alias("cost_per_click"),
    )


def daily_spend_vs_revenue(
    lines: DataFrame, spend: DataFrame, calendar: Period = CALENDAR
) -> DataFrame:
    """Compare daily revenue with marketing spend. Both are aggregated by day before the join to avoid fan-out."""
    daily_revenue = (
        lines.filter(in_date_range("order_date", calendar))
        .groupBy(F.col("order_date").alias("date_day"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("gross_revenue").alias("earned"),
        )
    )
    daily_spend = (
        spend.filter(in_date_range("spend_date", calendar))
        .groupBy(F.col("spend_date").alias("date_day"))
        .agg(F.sum("spend_amount").alias("spent"))
    )
    return daily_revenue.join(daily_spend, "date_day", "full").select(
        "date_day",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        amount_or_zero("earned").alias("revenue"),
        amount_or_zero("spent").alias("spend"),
        F.when(
            F.col("spent") > 0, safe_divide(amount_or_zero("earned"), F.col("spent"))
        ).alias("revenue_per_spend"),
    )
