"""Reports on sales, marketing, payments, customers and products. Cancelled orders do not count as revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import (
    CALENDAR,
    CUSTOMERS,
    MARKETING_SPEND,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Period,
)
from tillhouse.plans import affinity, customers, marketing, orders, sales
from tillhouse.plans.dashboard import refresh_dashboard
from tillhouse.plans.gold import build_order_lines, write_marts
from tillhouse.plans.selection import filter_booked
from tillhouse.queries.dataset import RUN_DATE, Dataset, create_temp_lakehouse
from tillhouse.queries.inputs import open_shop_tables


def dashboard_refresh(
    spark: SparkSession, data_dir: str, calendar: Period = CALENDAR
) -> DataFrame:
    """Build the upstream marts, then write and return all executive dashboard metrics."""
    lake = create_temp_lakehouse(spark)
    write_marts(
        lake,
        Dataset(spark, data_dir).all_silver(),
        names=("fact_sales", "dim_customer", "dim_product"),
    )
    return refresh_dashboard(lake, calendar=calendar)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total order lines, orders, customers, units, revenue, cost and profit."""
    return sales.kpis(open_shop_tables(spark, data_dir).booked_sales())


def revenue_trend(
    spark: SparkSession, data_dir: str, calendar: Period = CALENDAR
) -> DataFrame:
    """Return monthly revenue with a month-over-month comparison."""
    return sales.revenue_trend(
        open_shop_tables(spark, data_dir).booked_sales(), "month", calendar
    )


def quarterly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly revenue with a quarter-over-quarter comparison, for all sales with an order date."""
    return sales.revenue_trend(
        open_shop_tables(spark, data_dir).booked_sales(), "quarter", calendar=None
    )


def calendar_daily_revenue(
    spark: SparkSession, data_dir: str, calendar: Period = CALENDAR
) -> DataFrame:
    """Return the date dimension with daily, rolling 7-day and year-to-date revenue."""
    return sales.daily_revenue(
        open_shop_tables(spark, data_dir).booked_sales(), calendar
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share by product category."""
    data = open_shop_tables(spark, data_dir)
    return sales.revenue_by_category(data.booked_sales(), data.silver(PRODUCTS))


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by order status, so that returns and cancellations are reported separately."""
    return sales.revenue_by_status(open_shop_tables(spark, data_dir).fact_sales())


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fulfilled units, revenue and return rates by category."""
    data = open_shop_tables(spark, data_dir)
    return sales.return_rates(
        build_order_lines(data.silver(ORDER_ITEMS), data.silver(ORDERS)),
        data.silver(PRODUCTS),
    )


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyer counts and revenue, split into new and returning customers."""
    return customers.new_vs_returning_customers(
        open_shop_tables(spark, data_dir).booked_sales()
    )


def customer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, revenue and first and last order dates for each customer with a purchase."""
    data = open_shop_tables(spark, data_dir)
    return sales.customer_performance(data.booked_sales(), data.silver(CUSTOMERS))


def supplier_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost, profit and margin by supplier."""
    return sales.supplier_profitability(
        filter_booked(open_shop_tables(spark, data_dir).sales_enriched())
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most revenue."""
    data = open_shop_tables(spark, data_dir)
    return sales.top_products(data.booked_sales(), data.silver(PRODUCTS))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customer cities with the most revenue."""
    data = open_shop_tables(spark, data_dir)
    return sales.top_cities(data.booked_sales(), data.silver(CUSTOMERS))


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each city."""
    data = open_shop_tables(spark, data_dir)
    return sales.top_products_per_city(
        data.booked_sales(), data.silver(PRODUCTS), data.silver(CUSTOMERS)
    )


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with cumulative revenue share for Pareto analysis."""
    return sales.revenue_concentration(open_shop_tables(spark, data_dir).booked_sales())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and profit for every combination of the dashboard filters: month, category and city."""
    data = open_shop_tables(spark, data_dir)
    return sales.sales_cube(
        data.booked_sales(), data.silver(PRODUCTS), data.silver(CUSTOMERS)
    )


def marketing_channel_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend, clicks and cost per click by marketing channel."""
    return marketing.channel_efficiency(
        open_shop_tables(spark, data_dir).silver(MARKETING_SPEND)
    )


def marketing_spend_vs_revenue(
    spark: SparkSession, data_dir: str, calendar: Period = CALENDAR
) -> DataFrame:
    """Compare daily marketing spend with daily revenue."""
    data = open_shop_tables(spark, data_dir)
    return marketing.daily_spend_vs_revenue(
        data.booked_sales(), data.silver(MARKETING_SPEND), calendar
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly payment totals by method, with the portion from cancelled or returned orders."""
    data = open_shop_tables(spark, data_dir)
    return orders.payment_method_mix(data.silver(PAYMENTS), data.silver(ORDERS))


def receivables_aging(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Return outstanding balances on open and delivered orders, by status and age."""
    data = open_shop_tables(spark, data_dir)
    return orders.receivables(data.silver(ORDERS), data.silver(PAYMENTS), today)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of order value by month."""
    return orders.order_value_quantiles(
        open_shop_tables(spark, data_dir).silver(ORDERS)
    )


def customer_cohort_retention(
    spark: SparkSession, data_dir: str, calendar: Period = CALENDAR
) -> DataFrame:
    """Return the share of each monthly sign-up cohort that places an order in each subsequent month."""
    data = open_shop_tables(spark, data_dir)
    return customers.cohort_retention(
        data.silver(CUSTOMERS), data.silver(ORDERS), calendar
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, calendar: Period = CALENDAR
) -> DataFrame:
    """Return a daily approximate distinct count of customers who ordered in the trailing 30 days."""
    return customers.estimate_active_customers(
        open_shop_tables(spark, data_dir).silver(ORDERS), calendar=calendar
    )


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of accounts linked directly or transitively by a shared email address."""
    return customers.find_duplicate_accounts(
        open_shop_tables(spark, data_dir).landed(CUSTOMERS)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    data = open_shop_tables(spark, data_dir)
    return affinity.find_copurchased_pairs(
        affinity.build_order_baskets(data.silver(ORDER_ITEMS), data.silver(ORDERS))
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality score in the co-purchase graph."""
    data = open_shop_tables(spark, data_dir)
    return affinity.compute_copurchase_rank(
        affinity.build_order_baskets(data.silver(ORDER_ITEMS), data.silver(ORDERS))
    )
