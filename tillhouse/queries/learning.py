"""ML queries. Models are trained on earlier data, and predictive models score the later holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import forecast, recommendations, returns, segments
from tillhouse.model import ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, Period
from tillhouse.plans.selection import filter_booked
from tillhouse.queries.inputs import open_shop_tables

# Defaults: full sales period, forecast training period (all but the last four weeks), and six-month holdout start.
SALES = Period(date(2024, 1, 1), date(2026, 6, 30))
FORECAST_LEARNING = Period(SALES.first, date(2026, 6, 2))
HELD_OUT_FROM = date(2026, 1, 1)


def customer_segments(
    spark: SparkSession, data_dir: str, period: Period = SALES
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(
        open_shop_tables(spark, data_dir).booked_sales(), period
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, learning: Period = FORECAST_LEARNING
) -> DataFrame:
    """Return a four-week forecast of daily revenue per category, with actuals and a constant baseline."""
    return forecast.forecast_revenue(
        filter_booked(open_shop_tables(spark, data_dir).sales_enriched()), learning
    )


def order_return_risk(
    spark: SparkSession, data_dir: str, score_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the return probability of completed orders on or after ``score_from``, training on earlier ones."""
    tables = map(
        open_shop_tables(spark, data_dir).silver,
        (ORDERS, ORDER_ITEMS, PRODUCTS, PAYMENTS),
    )
    return returns.predict_return_risk(*tables, score_from)


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = HELD_OUT_FROM
) -> DataFrame:
    """Recommend ten products per customer, training on purchases before ``as_of``."""
    data = open_shop_tables(spark, data_dir)
    purchases_df = recommendations.get_purchases_before(
        data.silver(ORDER_ITEMS), data.silver(ORDERS), as_of
    )
    return recommendations.recommend_products(purchases_df)
