"""Compute the executive dashboard metrics and refresh them together."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.model import CALENDAR, Period
from tillhouse.operators.frames import stack
from tillhouse.plans import sales
from tillhouse.plans.selection import NON_REVENUE_STATUSES, filter_booked
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.scratch import materialize


def compute_dashboard_metrics(
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Compute revenue in total, by month, by category and for the top products and cities, one row per metric."""

    def build_panel(name: str, report: DataFrame, label: Column) -> DataFrame:
        rank = F.col("place") if "place" in report.columns else F.lit(None).cast("int")
        return report.select(
            F.lit(name).alias("panel"),
            label.alias("label"),
            "revenue",
            rank.alias("place"),
        )

    by_day, by_product, by_customer = _preaggregate_revenue(
        lines, ["order_date", "product_id", "customer_id"]
    )
    monthly_trend = sales.revenue_trend(by_day, "month", calendar)
    return stack(
        [
            build_panel(
                "total",
                by_day.agg(total("gross_revenue").alias("revenue")),
                F.lit("all"),
            ),
            build_panel(
                "month", monthly_trend, F.format_string("%04d-%02d", "year", "month")
            ),
            build_panel(
                "category",
                sales.category_totals(by_product, products),
                F.col("category"),
            ),
            build_panel(
                "product",
                sales.top_products(by_product, products),
                F.col("product_id").cast("string"),
            ),
            build_panel(
                "city", sales.top_cities(by_customer, customers), F.col("city")
            ),
        ]
    )


def _preaggregate_revenue(lines: DataFrame, keys: list[str]) -> list[DataFrame]:
    """Aggregate revenue by each key in a single scan. Each result can replace ``lines`` in revenue-only reports."""
    grouping_key = F.coalesce(
        *(F.when(F.grouping(key) == 0, key) for key in keys)
    ).alias("summed_by")
    grouped = lines.groupingSets([[key] for key in keys], *keys)
    aggregated = materialize(
        grouped.agg(grouping_key, total("gross_revenue").alias("gross_revenue"))
    )
    null_columns = dict.fromkeys(("order_id", "quantity"), F.lit(None).cast("bigint"))
    return [
        aggregated.filter(F.col("summed_by") == key).withColumns(null_columns)
        for key in keys
    ]


def refresh_dashboard(
    lake: Lakehouse,
    exclude_statuses: Collection[str] = NON_REVENUE_STATUSES,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Overwrite the stored dashboard metrics and return them.

    Each mart is read from a single snapshot, so the panels stay consistent during a concurrent star schema rebuild.
    """
    fact = lake.mart("fact_sales").read()
    customers = lake.mart("dim_customer").read()
    # Deduplicate products, since the dimension has one row per supplier price.
    products = (
        lake.mart("dim_product")
        .read()
        .select("product_id", "product_name", "category")
        .distinct()
    )
    dashboard = lake.mart("dashboard")
    dashboard.replace(
        compute_dashboard_metrics(
            filter_booked(fact, exclude_statuses), products, customers, calendar
        )
    )
    return dashboard.read()
