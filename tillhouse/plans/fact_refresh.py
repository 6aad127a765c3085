"""Incrementally refresh the sales fact table, recomputing only the lines affected by new loads or price changes."""

from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.model import INGEST_DATE, ORDER_ITEMS, ORDERS, SUPPLIER_PRICES, Entity
from tillhouse.operators.changes import DELETED, INSERTED, UPDATED
from tillhouse.operators.frames import labelled, stack
from tillhouse.operators.joins import filter_by_keys, split_by_key_bitmap
from tillhouse.plans.gold import fact_sales
from tillhouse.plans.silver import recover_rescued_columns
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.scratch import materialize

_ITEM_KEY = ORDER_ITEMS.key


def maintain_fact_sales(lake: Lakehouse, day: date) -> None:
    """Sync the fact table with Silver after the load for ``day``, incrementally if safe or else by a full rebuild.

    The table's metadata records its source versions, its price list and the earliest load date that may be
    unprocessed, so a refresh also catches up after interrupted nightly runs. A full rebuild happens if Silver orders
    or items were overwritten, the Silver job ran standalone (it may have loaded any date), or that price list expired.
    """
    fact = lake.mart("fact_sales")
    price_table = lake.silver(SUPPLIER_PRICES.name)
    silver = lake.read_silver()
    items, orders, prices = (
        silver[table.name] for table in (ORDER_ITEMS, ORDERS, SUPPLIER_PRICES)
    )
    source_versions = {
        # Detects standalone runs: the Silver job overwrites this profile first, and the nightly job never does.
        "silver_job": lake.profile("bronze").last_replaced(),
        **{
            entity.name: lake.silver(entity.name).last_replaced()
            for entity in (ORDER_ITEMS, ORDERS)
        },
    }
    price_dirs = [
        folder.path.removeprefix(f"{price_table.folder.path}/")
        for folder in price_table.live_folders()
    ]
    old_notes = fact.notes()
    notes = {
        "basis": source_versions,
        "price_list": price_dirs,
        "open_from": day.isoformat(),
    }
    if old_notes.get("basis") == source_versions and all(
        map(price_table.folder.has, old_notes["price_list"])
    ):
        since = min(day, date.fromisoformat(old_notes["open_from"]))
        loaded_keys = (
            _get_landed_keys(lake, entity, since) for entity in (ORDER_ITEMS, ORDERS)
        )
        old_paths = [
            (price_table.folder / name).path for name in old_notes["price_list"]
        ]
        repriced_products = find_repriced_products(
            lake.spark.read.schema(prices.schema).parquet(*old_paths), prices
        )
        refresh_fact_sales(
            lake, *loaded_keys, prices, materialize(repriced_products), **notes
        )
    else:
        fact.replace(fact_sales(items, orders, prices), **notes)


def find_repriced_products(old_prices: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Return the IDs of products whose supplier costs differ in value or row count between two price lists."""
    signed_prices = labelled(old_prices, sign=-1).unionByName(
        labelled(new_prices, sign=1)
    )
    deltas = (
        signed_prices.groupBy("product_id", "supplier_cost")
        .agg(F.sum("sign").alias("added"))
        .filter("added <> 0")
    )
    return deltas.select("product_id").distinct()


def _get_landed_keys(lake: Lakehouse, entity: Entity, since: date) -> DataFrame:
    bronze_df = lake.bronze(entity.name).read().filter(F.col(INGEST_DATE) >= since)
    return materialize(
        recover_rescued_columns(entity, bronze_df)
        .select(entity.key)
        .dropna()
        .distinct()
    )


def refresh_fact_sales(
    lake: Lakehouse,
    loaded_items: DataFrame,
    loaded_orders: DataFrame,
    prices: DataFrame,
    repriced_products: DataFrame | None = None,
    **notes: Any,
) -> DataFrame:
    """Merge new loads into the fact table and return the changed lines. The operation is idempotent.

    The loads must already be merged into Silver; only their keys are used here, one row per key.
    ``repriced_products`` lists the products whose ``prices`` have changed since the fact table was built.
    """
    items = lake.silver(ORDER_ITEMS.name)
    orders = lake.silver(ORDERS.name)
    fact = lake.mart("fact_sales")
    affected_dfs = [
        filter_by_keys(items.read_near(loaded_items), loaded_items, _ITEM_KEY),
        filter_by_keys(items.read(), loaded_orders, ORDERS.key),
    ]
    if repriced_products is not None:
        affected_dfs.append(
            filter_by_keys(items.read(), repriced_products, "product_id")
        )
    affected_items = materialize(stack(affected_dfs).distinct())

    old_df = filter_by_keys(fact.read_near(affected_items), affected_items, _ITEM_KEY)
    candidate_orders, _ = split_by_key_bitmap(
        orders.read_near(affected_items), affected_items, ORDERS.key
    )
    new_df = materialize(fact_sales(affected_items, candidate_orders, prices))
    changes = materialize(diff_fact_sales(old_df, new_df))

    def apply_changes(target: DataFrame, changed: DataFrame) -> DataFrame:
        return target.join(changed, _ITEM_KEY, "left_anti").unionByName(
            new_df.join(changed, _ITEM_KEY, "left_semi")
        )

    fact.merge(changes, apply_changes, per_key=True, **notes)
    return changes


def diff_fact_sales(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the order items whose rows differ in any column or in row count between two versions of the fact table."""
    combined = labelled(old_df, side="old").unionByName(labelled(new_df, side="new"))
    count_exprs = (
        F.count_if(F.col("side") == side).alias(side) for side in ("old", "new")
    )
    row_counts = combined.groupBy(*old_df.columns).agg(*count_exprs)

    def when_present(side: str, value: Column) -> Column:
        return F.when(F.col(side) > 0, value)

    compared = row_counts.groupBy(_ITEM_KEY).agg(
        F.when(F.sum("old") == 0, INSERTED)
        .when(F.sum("new") == 0, DELETED)
        .otherwise(UPDATED)
        .alias("change_type"),
        F.max(when_present("old", F.col("status"))).alias("old_status"),
        F.max(when_present("new", F.col("status"))).alias("new_status"),
        F.sum(when_present("old", F.col("old") * F.col("gross_revenue")))
        .cast(TOTAL_TYPE)
        .alias("old_revenue"),
        F.sum(when_present("new", F.col("new") * F.col("gross_revenue")))
        .cast(TOTAL_TYPE)
        .alias("new_revenue"),
        F.bool_or(F.col("old") != F.col("new")).alias("differs"),
    )
    return compared.filter("differs").drop("differs")
