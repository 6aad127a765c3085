"""The star schema: staging views, the enriched sales view, three dimensions and two fact tables."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.money import MEASURE_TYPE, margin_percent, safe_divide
from tillhouse.model import CALENDAR, CUSTOMERS, MARKETING_SPEND, SILVER_TABLES, Period
from tillhouse.operators.joins import can_broadcast, skew_join, join_as_of
from tillhouse.operators.profile import compute_table_totals
from tillhouse.operators.versions import get_latest_per_key
from tillhouse.sources.catalog import (
    create_database,
    current_snapshot_sql,
    quote_identifier,
    register_tables,
    register_views,
)
from tillhouse.sources.lakehouse import GOLD, Lakehouse

VIEWS = (*(f"stg_{name}" for name in SILVER_TABLES), "sales_enriched")
MARTS = (
    "dim_customer",
    "dim_product",
    "dim_date",
    "fact_sales",
    "fact_marketing_spend",
)

# The amount column to sum in each model's summary.
AMOUNT_COLUMNS = {
    "sales_enriched": "gross_revenue",
    "dim_product": "unit_margin",
    "fact_sales": "gross_revenue",
    "fact_marketing_spend": "spend_amount",
}

# Catalog definition of ``sales_enriched``, over the staging views in the same database. Only the few products with
# multiple prices fan out the lines. The other two lookups are grouped by their join keys, so Spark knows the keys are
# unique and eliminates those joins and their shuffles when a query reads none of their columns.
_SALES_ENRICHED_VIEW = """
    WITH items AS (
        SELECT *, try_cast(quantity * item_price AS {measure}) AS gross_revenue FROM {database}.stg_order_items
    ), products AS (
        SELECT product_id, first(product_name) AS product_name, first(category) AS category,
               first(unit_price) AS unit_price
        FROM {database}.stg_products GROUP BY product_id
    ), numbered AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS copies,
               row_number() OVER (PARTITION BY product_id ORDER BY supplier_cost, supplier_name) AS place
        FROM {database}.stg_supplier_price_list WHERE product_id IS NOT NULL
    ), prices AS (
        SELECT product_id, place, first(supplier_name) AS supplier_name, first(supplier_cost) AS supplier_cost
        FROM numbered GROUP BY product_id, place
    ), repeated AS (
        SELECT {hint} order_item_id, order_id, customer_id, product_id, order_date, status, quantity, item_price,
               gross_revenue, coalesce(place, 1) AS place
        FROM items
        JOIN {database}.stg_orders USING (order_id)
        LEFT JOIN (SELECT product_id, place FROM numbered WHERE copies > 1) AS repeats USING (product_id)
    )
    SELECT order_item_id, order_id, customer_id, product_id, order_date, status, quantity, item_price, gross_revenue,
           product_name, category, unit_price, supplier_name, supplier_cost
    FROM repeated
    LEFT JOIN products USING (product_id)
    LEFT JOIN prices USING (product_id, place)"""


def line_revenue() -> Column:
    """Return an order line's gross revenue, or null if it overflows ``MEASURE_TYPE``."""
    return (F.col("quantity") * F.col("item_price")).try_cast(MEASURE_TYPE)


def line_cost() -> Column:
    """Return an order line's total cost. ``supplier_cost`` is the unit cost."""
    return F.col("quantity") * F.col("supplier_cost")


def _exact_profit() -> Column:
    return F.col("gross_revenue") - line_cost()


def build_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join items to their order headers, regardless of status, and add gross revenue."""
    headers = orders.select("order_id", "customer_id", "order_date", "status")
    return skew_join(items, headers, ["order_id"], "inner").select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "status",
        "quantity",
        "item_price",
        line_revenue().alias("gross_revenue"),
    )


def _join_products_and_prices(
    products: DataFrame, prices: DataFrame, join_type: str
) -> DataFrame:
    """Join prices to products with an ``inner`` or ``left`` join, and union in the products that have no price.

    Prices have multiple rows per product, so they go on the left, where Spark can split skewed partitions.
    """
    details = products.select("product_id", "product_name", "category", "unit_price")
    costs = prices.select("product_id", "supplier_name", "supplier_cost").dropna(
        subset="product_id"
    )
    unpriced = details.join(
        costs.select("product_id").distinct(), "product_id", "left_anti"
    )
    return unpriced.unionByName(
        skew_join(costs, details, ["product_id"], join_type), allowMissingColumns=True
    )


def _join_lines_to_product_details(
    items: DataFrame, orders: DataFrame, details: DataFrame
) -> DataFrame:
    """Join order lines to ``details`` on product with left join semantics: one row per match, or one with nulls.

    Either side may be skewed on product, and Spark can split skewed partitions on both sides only in an inner join,
    so ``details`` is first padded with the missing products. Cleaned items never have a null ``product_id``.
    """
    sold_ids, detail_ids = (
        df.select("product_id").distinct() for df in (items, details)
    )
    padded = details.unionByName(
        sold_ids.join(detail_ids, "product_id", "left_anti"), allowMissingColumns=True
    )
    return skew_join(build_order_lines(items, orders), padded, ["product_id"], "inner")


def sales_enriched(
    items: DataFrame, orders: DataFrame, products: DataFrame, prices: DataFrame
) -> DataFrame:
    """Enrich order lines with product and supplier details: one row per matching price, or one if there is none.

    Products and prices are joined first, so the much larger order lines are joined on product only once.
    """
    return _join_lines_to_product_details(
        items, orders, _join_products_and_prices(products, prices, "left")
    )


def fact_sales(items: DataFrame, orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute revenue, profit and margin at the grain of ``sales_enriched``, skipping the unneeded product join.

    Effective dates are ignored, so a product with multiple prices fans out its lines. The uniqueness check reports
    these duplicates, and ``fact_sales_effective_cost`` avoids them.

    Costs are broadcast when small enough, so the lines are shuffled only once and stay partitioned by order.
    """
    costs = prices.select("product_id", "supplier_cost")
    if can_broadcast(costs):
        lines_with_cost = skew_join(
            build_order_lines(items, orders), F.broadcast(costs), ["product_id"]
        )
    else:
        lines_with_cost = _join_lines_to_product_details(items, orders, costs)
    return lines_with_cost.withColumns(
        {
            "gross_profit": _exact_profit().try_cast(MEASURE_TYPE),
            "gross_margin_pct": margin_percent(_exact_profit(), F.col("gross_revenue")),
        }
    )


def _deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate prices by product and effective date, keeping the highest cost."""
    valid_prices = prices.select(
        "product_id", "effective_date", "supplier_cost", "supplier_name"
    ).dropna(subset=["product_id", "effective_date", "supplier_cost"])
    return get_latest_per_key(
        valid_prices, ["product_id", "effective_date"], "supplier_cost"
    )


def build_price_history(prices: DataFrame) -> DataFrame:
    """Return each supplier price's validity interval and its percentage change from the product's previous cost."""
    product_window = Window.partitionBy("product_id").orderBy("effective_date")
    previous_cost = F.lag("supplier_cost").over(product_window)
    return _deduplicate_prices(prices).withColumns(
        {
            "replaced_on": F.lead("effective_date").over(product_window),
            "previous_cost": previous_cost,
            "change_pct": 100
            * safe_divide(F.col("supplier_cost") - previous_cost, previous_cost),
        }
    )


def fact_sales_effective_cost(
    items: DataFrame, orders: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one row per order line, with the supplier cost as of its order date."""
    history = _deduplicate_prices(prices)
    return join_as_of(
        build_order_lines(items, orders),
        history,
        "product_id",
        "order_date",
        "effective_date",
    ).select(
        "order_item_id",
        "product_id",
        "order_date",
        "supplier_name",
        "supplier_cost",
        "effective_date",
        "gross_revenue",
        _exact_profit().try_cast(MEASURE_TYPE).alias("gross_profit"),
    )


def fact_marketing_spend(spend: DataFrame) -> DataFrame:
    """Build the marketing spend fact. There is no campaign attribution, so it is never joined to sales at row level."""
    return spend.select(*MARKETING_SPEND.columns).withColumn(
        "spend_amount", F.col("spend_amount").try_cast(MEASURE_TYPE)
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the current-state customer dimension."""
    return customers.select(*CUSTOMERS.columns)


def dim_product(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Build the product dimension with supplier cost and unit margin: one row per price, or one if there is none."""
    products_with_cost = _join_products_and_prices(products, prices, "inner").drop(
        "supplier_name"
    )
    return products_with_cost.withColumn(
        "unit_margin", F.col("unit_price") - F.col("supplier_cost")
    )


def dim_date(spark: SparkSession, calendar: Period = CALENDAR) -> DataFrame:
    """Build the date dimension, one row per calendar day. ``day_of_week`` runs from 1 (Sunday) to 7 (Saturday)."""
    day = F.date_add(F.lit(calendar.first), F.col("id").cast("int"))
    return spark.range(0, calendar.days, numPartitions=1).select(
        day.alias("date_day"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.quarter(day).alias("quarter"),
        F.dayofweek(day).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.date_format(day, "MMMM").alias("month_name"),
    )


def build_views(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the eight views. Staging views select fixed columns, so new Silver columns do not affect consumers."""
    staged = {
        name: silver[name].select(*table.columns)
        for name, table in SILVER_TABLES.items()
    }
    sales = sales_enriched(
        staged["order_items"],
        staged["orders"],
        staged["products"],
        staged["supplier_price_list"],
    )
    return {
        **{f"stg_{name}": df for name, df in staged.items()},
        "sales_enriched": sales,
    }


def mart(
    name: str, silver: Mapping[str, DataFrame], calendar: Period = CALENDAR
) -> DataFrame:
    """Build the named dimension or fact table without writing it."""
    match name:
        case "dim_customer":
            return dim_customer(silver["customers"])
        case "dim_product":
            return dim_product(silver["products"], silver["supplier_price_list"])
        case "dim_date":
            return dim_date(silver["orders"].sparkSession, calendar)
        case "fact_sales":
            return fact_sales(
                silver["order_items"], silver["orders"], silver["supplier_price_list"]
            )
        case "fact_marketing_spend":
            return fact_marketing_spend(silver["marketing_spend"])
    raise ValueError(f"unknown mart: {name!r}")


def write_marts(
    lake: Lakehouse,
    silver: Mapping[str, DataFrame],
    target: str = GOLD,
    calendar: Period = CALENDAR,
    names: Collection[str] = MARTS,
) -> dict[str, DataFrame]:
    """Rebuild the named marts concurrently under ``target`` and return the stored tables."""
    map_concurrently(
        lake.spark,
        lambda name: lake.mart(name, target).replace(mart(name, silver, calendar)),
        names,
    )
    return read_marts(lake, target, names)


def read_marts(
    lake: Lakehouse, target: str = GOLD, names: Collection[str] = MARTS
) -> dict[str, DataFrame]:
    """Read a snapshot of each stored mart, keyed by name. A later rebuild does not affect the returned DataFrames."""
    return {name: lake.mart(name, target).read() for name in names}


def publish(models: Mapping[str, DataFrame], target: str = GOLD) -> None:
    """Register each model as a temporary view named ``<target>_<name>``."""
    for name, df in models.items():
        df.createOrReplaceTempView(f"{target}_{name}")


def build_star(
    lake: Lakehouse,
    silver: Mapping[str, DataFrame],
    target: str = GOLD,
    calendar: Period = CALENDAR,
) -> dict[str, DataFrame]:
    """Rebuild the marts, publish all thirteen models under ``target``, and return the stored marts."""
    marts = write_marts(lake, silver, target, calendar)
    publish({**build_views(silver), **marts}, target)
    register_star(lake, target)
    return marts


def register_star(lake: Lakehouse, target: str = GOLD) -> None:
    """Register all thirteen models as catalog views ``<target>.<name>`` over the stored data, for other sessions."""
    if not lake.in_catalog:
        return
    create_database(lake.root / "databases" / target, target)
    staging_sql = {
        f"stg_{name}": current_snapshot_sql(lake.silver(name), table.columns)
        for name, table in SILVER_TABLES.items()
    }
    register_views(lake.spark, target, staging_sql)
    prices = lake.spark.table(f"{quote_identifier(target)}.stg_supplier_price_list")
    hint = "/*+ BROADCAST(repeats) */" if can_broadcast(prices) else ""
    enriched_sql = _SALES_ENRICHED_VIEW.format(
        database=quote_identifier(target), measure=MEASURE_TYPE, hint=hint
    )
    register_views(lake.spark, target, {"sales_enriched": enriched_sql})
    register_tables(
        lake.spark, target, {name: lake.mart(name, target) for name in MARTS}
    )


def open_star(lake: Lakehouse, target: str = GOLD) -> None:
    """Publish all thirteen models as temporary views over previously written tables, without rebuilding them."""
    publish({**build_views(lake.read_silver()), **read_marts(lake, target)}, target)


def summarize_session_models(spark: SparkSession, target: str = GOLD) -> DataFrame:
    """Return each model's kind, row count and amount total, read from this session's temporary views."""
    return _summarize_models(spark, f"{target}_")


def summarize_catalog_models(spark: SparkSession, target: str = GOLD) -> DataFrame:
    """Return each model's kind, row count and amount total, read from the catalog."""
    return _summarize_models(spark, f"{quote_identifier(target)}.")


def _summarize_models(spark: SparkSession, prefix: str) -> DataFrame:
    totals = compute_table_totals(
        {name: spark.table(prefix + name) for name in (*VIEWS, *MARTS)}, AMOUNT_COLUMNS
    )
    return totals.select(
        F.col("table_name").alias("model_name"),
        F.when(F.col("table_name").isin(*MARTS), "table")
        .otherwise("view")
        .alias("kind"),
        "row_count",
        "amount_total",
    )
