"""Revenue reports over the sales fact.

``lines`` holds the fact rows to include, usually ``selection.filter_booked(fact)``. ``products`` and ``customers``
have one row per id. Where possible, reports aggregate before joining to dimensions, so high-volume products and
customers do not skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    TOTAL_TYPE,
    sum_counts,
    amount_or_zero,
    safe_divide,
    total,
)
from tillhouse.functions.times import month_start
from tillhouse.model import CALENDAR, Period
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import with_running_total, top_n, top_n_per_group
from tillhouse.plans.gold import line_cost, dim_date
from tillhouse.plans.selection import in_date_range
from tillhouse.sources.scratch import materialize_measured

# Maps each revenue trend grain to (period extraction function, periods per year).
_GRAINS = {"month": (F.month, 12), "quarter": (F.quarter, 4)}


def _revenue() -> Column:
    return total("gross_revenue").alias("revenue")


def _units() -> Column:
    return sum_counts("quantity").alias("units")


def _orders() -> Column:
    return F.count_distinct("order_id").alias("orders")


def _aggregate_by_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(_units(), _revenue())


def _get_customer_cities(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "city").filter(F.col("city").isNotNull())


def kpis(lines: DataFrame) -> DataFrame:
    """Compute overall sales KPIs. Lines without a cost count toward revenue but not cost or profit."""
    # Each order has one customer, so counting orders by customer yields both distinct counts in one pass.
    per_customer_df = lines.groupBy("customer_id").agg(
        F.count("*").alias("fact_rows"),
        _orders(),
        _units(),
        _revenue(),
        total(line_cost()).alias("cost"),
        total("gross_profit").alias("profit"),
    )
    return per_customer_df.agg(
        sum_counts("fact_rows").alias("fact_rows"),
        sum_counts("orders").alias("orders"),
        F.count("customer_id").alias("customers"),
        sum_counts("units").alias("units"),
        *(total(name).alias(name) for name in ("revenue", "cost", "profit")),
    )


def revenue_trend(
    lines: DataFrame, grain: str = "month", calendar: Period | None = CALENDAR
) -> DataFrame:
    """Compute orders, revenue and period-over-period revenue change for each ``month`` or ``quarter`` with sales.

    Includes only sales within ``calendar``, or all dated sales if it is ``None``.
    """
    extract_period, periods_per_year = _GRAINS[grain]
    per_period_df = (
        lines.filter(
            in_date_range("order_date", calendar)
            if calendar
            else F.col("order_date").isNotNull()
        )
        .groupBy(
            F.year("order_date").alias("year"),
            extract_period("order_date").alias(grain),
        )
        .agg(_orders(), _revenue())
    )
    period_index = F.col("year") * periods_per_year + F.col(grain)
    # An unpartitioned window is safe here because there is only one row per period.
    previous_period_window = Window.orderBy(period_index).rangeBetween(-1, -1)
    previous_revenue = F.col("previous_revenue")
    return per_period_df.withColumn(
        "previous_revenue", F.max("revenue").over(previous_period_window)
    ).withColumn(
        "change_pct",
        100 * safe_divide(F.col("revenue") - previous_revenue, previous_revenue),
    )


def daily_revenue(lines: DataFrame, calendar: Period = CALENDAR) -> DataFrame:
    """Compute daily, rolling 7-day and year-to-date revenue for every date in the calendar."""
    sales_by_day = lines.filter(in_date_range("order_date", calendar)).groupBy(
        F.col("order_date").alias("date_day")
    )
    daily_df = dim_date(lines.sparkSession, calendar).join(
        sales_by_day.agg(_revenue()), "date_day", "left"
    )
    # These windows stay small because there is only one row per calendar day.
    rolling_window = Window.orderBy("date_day").rowsBetween(-6, Window.currentRow)
    ytd_window = Window.partitionBy("year").orderBy("date_day")
    return daily_df.withColumn("revenue", amount_or_zero("revenue")).withColumns(
        {
            "revenue_7d": F.sum("revenue").over(rolling_window),
            "revenue_ytd": F.sum("revenue").over(ytd_window),
        }
    )


def category_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate products sold, units and revenue by category. Unknown products are grouped under a null category."""
    return (
        _aggregate_by_product(lines)
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("products"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
        )
    )


def revenue_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``category_totals`` with each category's share of total revenue."""
    per_category_df, total_revenue = materialize_measured(
        category_totals(lines, products), total("revenue")
    )
    return per_category_df.withColumn(
        "revenue_share", safe_divide(F.col("revenue"), F.lit(total_revenue))
    )


def revenue_by_status(fact: DataFrame) -> DataFrame:
    """Aggregate orders, lines, units and revenue by status, including cancelled orders."""
    return fact.groupBy("status").agg(
        _orders(), F.count("*").alias("fact_rows"), _units(), _revenue()
    )


def return_rates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the unit return rate per category, considering only delivered and returned orders."""
    is_returned = F.col("status") == "Returned"
    per_product_df = (
        lines.filter(is_returned | (F.col("status") == "Delivered"))
        .groupBy("product_id")
        .agg(
            _units(),
            sum_counts(F.when(is_returned, F.col("quantity"))).alias("returned_units"),
            _revenue(),
            total(F.when(is_returned, F.col("gross_revenue"))).alias(
                "returned_revenue"
            ),
        )
    )
    return (
        per_product_df.join(
            products.select("product_id", "category"), "product_id", "left"
        )
        .groupBy("category")
        .agg(*(F.sum(name).alias(name) for name in per_product_df.columns[1:]))
        .withColumn("return_rate", safe_divide(F.col("returned_units"), F.col("units")))
    )


def customer_totals(lines: DataFrame) -> DataFrame:
    """Compute orders, units, revenue and first and last order dates for each customer with sales."""
    return (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _orders(),
            _units(),
            _revenue(),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def customer_performance(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich ``customer_totals`` with name, city and average order value. Keeps customers missing from the dimension."""
    totals_df = customer_totals(lines)
    return totals_df.join(customers, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "city",
        *totals_df.columns[1:],
        safe_divide(F.col("revenue"), F.col("orders")).alias("average_order_value"),
    )


def supplier_profitability(enriched_df: DataFrame) -> DataFrame:
    """Compute revenue per supplier, plus cost, profit and margin over the lines that have a cost."""
    per_supplier_df = enriched_df.groupBy("supplier_name").agg(
        F.count_distinct("product_id").alias("products"),
        _revenue(),
        total(F.when(F.col("supplier_cost").isNotNull(), F.col("gross_revenue"))).alias(
            "costed_revenue"
        ),
        total(line_cost()).alias("cost"),
    )
    profit = (F.col("costed_revenue") - F.col("cost")).cast(TOTAL_TYPE)
    return per_supplier_df.withColumns(
        {
            "profit": profit,
            "margin_pct": 100 * safe_divide(profit, F.col("costed_revenue")),
        }
    )


def top_products(lines: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue, including unknown products. Ties are broken by ascending id."""
    top_df = top_n(
        _aggregate_by_product(lines), [F.desc("revenue"), "product_id"], limit
    )
    enriched_df = top_df.join(products, "product_id", "left")
    return enriched_df.select(
        "place", "product_id", "product_name", "category", "units", "revenue"
    )


def top_cities(lines: DataFrame, customers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top cities by revenue, using each customer's current city. Ties are broken by ascending name."""
    per_city_df = (
        customer_totals(lines)
        .join(_get_customer_cities(customers), "customer_id")
        .groupBy("city")
        .agg(
            F.count("*").alias("customers"),
            F.sum("orders").alias("orders"),
            total("revenue").alias("revenue"),
        )
    )
    return top_n(per_city_df, [F.desc("revenue"), "city"], limit)


def top_products_per_city(
    lines: DataFrame, products: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue in each city, with their share of that city's revenue."""
    with_city_df = skew_join(
        lines, _get_customer_cities(customers), ["customer_id"], "inner"
    )
    per_city_product_df = with_city_df.groupBy("city", "product_id").agg(_revenue())
    per_city_df = per_city_product_df.groupBy("city").agg(
        F.sum("revenue").alias("city_revenue")
    )
    top_df = top_n_per_group(
        per_city_product_df, "city", [F.desc("revenue"), "product_id"], limit
    ).join(per_city_df, "city")
    return skew_join(
        top_df, products.select("product_id", "product_name"), ["product_id"]
    ).select(
        "city",
        "place",
        "product_id",
        "product_name",
        "revenue",
        safe_divide(F.col("revenue"), F.col("city_revenue")).alias("city_share"),
    )


def revenue_concentration(lines: DataFrame) -> DataFrame:
    """Rank all products sold by revenue, with cumulative revenue and cumulative share of the total."""
    per_product_df = _aggregate_by_product(lines).select("product_id", "revenue")
    return with_running_total(
        per_product_df, [F.desc("revenue"), "product_id"], "revenue"
    ).select(
        "product_id",
        "place",
        "revenue",
        F.col("running_total").cast(TOTAL_TYPE).alias("running_revenue"),
        safe_divide(F.col("running_total"), F.col("grand_total")).alias(
            "running_share"
        ),
    )


def sales_cube(
    lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a cube of orders, revenue and profit by month, category and city, including all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for category and 1 for city.

    An order has one month and one city but may span categories. Pre-aggregating each order to one row per category
    plus an all-categories row makes distinct order counts additive. This expands the lines 2x instead of 8x, and the
    remaining subtotals are computed from a small aggregate.

    The join on product spreads each order across partitions and skews those holding best sellers. Partial aggregation
    there would barely reduce the data while holding two groups per line, so the lines are first rebalanced by order
    into evenly sized partitions.
    """
    order_keys = ["order_id", "customer_id", "order_date"]
    with_category_df = (
        skew_join(lines, products.select("product_id", "category"), ["product_id"])
        .select(*order_keys, "category", "gross_revenue", "gross_profit")
        .hint("rebalance", "order_id")
    )
    order_totals_df = with_category_df.groupingSets(
        [[*order_keys, "category"], order_keys], *order_keys, "category"
    ).agg(
        F.grouping("category").alias("any_category"),
        _revenue(),
        total("gross_profit").alias("profit"),
    )
    amount_aggs = [total("revenue").alias("revenue"), total("profit").alias("profit")]
    category_keys = ["any_category", "category"]
    base_totals_df = (
        skew_join(order_totals_df, _get_customer_cities(customers), ["customer_id"])
        .groupBy(*category_keys, month_start("order_date").alias("order_month"), "city")
        .agg(F.count("*").alias("orders"), *amount_aggs)
    )
    grouping_sets = [
        [*category_keys, *dims]
        for dims in (["order_month", "city"], ["order_month"], ["city"], [])
    ]
    cube_df = base_totals_df.groupingSets(
        grouping_sets, *category_keys, "order_month", "city"
    ).agg(
        (4 * F.grouping("order_month") + F.grouping("city")).alias("left_out"),
        F.sum("orders").alias("orders"),
        *amount_aggs,
    )
    rolled_up = (
        (F.col("left_out") + 2 * F.col("any_category")).cast("int").alias("rolled_up")
    )
    return cube_df.select(
        rolled_up, "order_month", "category", "city", "orders", "revenue", "profit"
    )
