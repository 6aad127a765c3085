"""Market basket analysis of products that are bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import skew_join
from tillhouse.plans.selection import filter_booked


def build_order_baskets(items: DataFrame, orders: DataFrame) -> Baskets:
    """Build a basket of distinct products for each non-cancelled order in ``orders``."""
    booked_items = skew_join(
        items, filter_booked(orders).select("order_id"), ["order_id"], "left_semi"
    )
    return Baskets(booked_items.select("order_id", "product_id"))


def find_copurchased_pairs(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets. ``lift`` is observed over expected support."""
    support_product = F.col("support_a").cast("double") * F.col("support_b")
    return baskets.frequent_pairs(min_baskets).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("baskets_both"),
        F.col("support_a").alias("baskets_a"),
        F.col("support_b").alias("baskets_b"),
        (F.col("shared").cast("double") * baskets.count / support_product).alias(
            "lift"
        ),
    )


def compute_copurchase_rank(baskets: Baskets, iterations: int = 20) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph. The scores average 1."""
    ranked = baskets.centrality(iterations).join(baskets.partner_counts(), "item")
    return ranked.select(
        F.col("item").alias("product_id"), "partners", "total_weight", "score"
    )
