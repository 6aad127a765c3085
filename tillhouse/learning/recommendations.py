"""Product recommendations from a mixture model.

Each customer is assumed to belong to one of a few latent clusters ("tastes"), each with its own product preferences.
Memberships and preferences are fitted to purchases by expectation-maximisation. Customers are recommended their
cluster's top-ranked products that they have not bought. There are no product-product or customer-product cross joins:
all work is linear in the number of purchases.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.blocks import get_block_count, get_block_id
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import with_running_total, top_n_per_group
from tillhouse.plans.gold import build_order_lines
from tillhouse.plans.selection import filter_booked
from tillhouse.sources.scratch import materialize, materialize_measured

# Smoothing pseudocount: each product gets this many extra buyers with average cluster memberships.
_PRIOR_BUYERS = 2.0
_RANKS_PER_ROW = 1024
# Customers with more purchases than this are handled separately, as they could pull much of the catalogue into one block.
_HEAVY_BUYER_THRESHOLD = 512


def get_purchases_before(
    items: DataFrame, orders: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return the distinct customer-product pairs from non-cancelled orders before ``cutoff_date``."""
    lines = build_order_lines(
        items,
        filter_booked(orders).filter(
            F.col("customer_id").isNotNull() & (F.col("order_date") < cutoff_date)
        ),
    )
    return lines.select("customer_id", "product_id").distinct()


def recommend_products(
    purchases: DataFrame, top_n: int = 10, tastes: int = 16, iterations: int = 4
) -> DataFrame:
    """Recommend to each customer the ``top_n`` best products that only other customers have bought.

    ``purchases`` must be deduplicated. ``score`` is the estimated probability that a purchase in the customer's
    cluster is of this product.
    """
    purchases, purchase_count = materialize_measured(purchases, F.count("*"))
    cluster_cols = [f"taste_{i}" for i in range(tastes)]
    num_blocks = get_block_count(purchase_count)
    initial_cluster = F.pmod(F.xxhash64("customer_id"), F.lit(tastes))
    initial_scores = purchases.groupBy("customer_id").agg(
        F.collect_list("product_id").alias("products"),
        *(
            F.when(initial_cluster == i, 10.0).otherwise(0.0).alias(name)
            for i, name in enumerate(cluster_cols)
        ),
    )
    customers, shares = _compute_cluster_memberships(initial_scores, cluster_cols)
    is_heavy_buyer = F.col("bought") > _HEAVY_BUYER_THRESHOLD
    block_purchases = customers.filter(~is_heavy_buyer).select(
        get_block_id("customer_id", num_blocks), F.explode("products")
    )
    block_products = materialize(block_purchases.toDF("block", "product_id").distinct())
    for _ in range(iterations):
        buyer_counts = materialize(_count_buyers(customers, cluster_cols, num_blocks))
        regular_scores = _compute_log_likelihoods(
            customers.filter(~is_heavy_buyer),
            block_products.join(buyer_counts, "product_id"),
            shares,
            num_blocks,
        )
        heavy_scores = _compute_log_likelihoods_by_purchase(
            customers.filter(is_heavy_buyer), buyer_counts, shares
        )
        customers, shares = _compute_cluster_memberships(
            regular_scores.unionByName(heavy_scores), cluster_cols
        )
    ranking = _rank_products(_count_buyers(customers, cluster_cols, num_blocks), shares)
    return _select_top_unpurchased(
        purchases, customers.drop("products"), ranking, top_n
    )


def _compute_cluster_memberships(
    log_likelihoods: DataFrame, cluster_cols: Sequence[str]
) -> tuple[DataFrame, dict[str, float]]:
    """Materialise each customer's membership probabilities and top cluster; also return each cluster's purchase share."""
    likelihoods = log_likelihoods.withColumn(
        "best", F.greatest(*cluster_cols)
    ).selectExpr(
        "customer_id",
        "products",
        "bigint(size(products)) AS bought",
        f"int(array_position(array({', '.join(cluster_cols)}), best)) - 1 AS taste",
        *(f"exp({name} - best) AS {name}" for name in cluster_cols),
    )
    memberships = likelihoods.selectExpr(
        "*", f"{' + '.join(cluster_cols)} AS all_odds"
    ).selectExpr(
        "customer_id",
        "products",
        "bought",
        "taste",
        *(f"{name} / all_odds AS {name}" for name in cluster_cols),
    )
    shares_expr = F.array(
        *(
            F.expr(f"greatest(try_divide(sum(bought * {name}), sum(bought)), 1e-9)")
            for name in cluster_cols
        )
    )
    customers, shares = materialize_measured(memberships, shares_expr)
    return customers, dict(zip(cluster_cols, shares))


def _count_buyers(
    customers: DataFrame, cluster_cols: Sequence[str], num_blocks: int
) -> DataFrame:
    """Count each product's buyers, overall and per cluster. Tasks pre-aggregate a block's worth of rows before the shuffle."""
    weighted_purchases = customers.coalesce(num_blocks).select(
        F.explode("products").alias("product_id"), *cluster_cols
    )
    cluster_counts = (F.expr(f"sum({name}) AS buyers_{name}") for name in cluster_cols)
    return weighted_purchases.groupBy("product_id").agg(
        F.count("*").alias("buyers"), *cluster_counts
    )


def _compute_log_likelihoods(
    customers: DataFrame,
    buyer_counts: DataFrame,
    shares: dict[str, float],
    num_blocks: int,
) -> DataFrame:
    """Compute the log-likelihood of each customer's purchases under each cluster.

    Buyer counts are leave-one-out, so customers do not reinforce their own assignment. Half of all purchases are
    attributed to overall popularity, so a single atypical purchase cannot rule out a cluster.

    ``buyer_counts`` has one row per product and ``block`` of customers that bought it. The inputs are cogrouped by
    block and joined within a task, which avoids shuffling the per-cluster values for every purchase.
    """

    def score_block(block: pa.Table, products: pa.Table) -> pa.Table:
        customer_idx = np.repeat(
            np.arange(len(block)), pc.list_value_length(block["products"]).to_numpy()
        )
        product_idx = pc.index_in(
            pc.list_flatten(block["products"]), products["product_id"]
        ).to_numpy()
        other_buyers = products["buyers"].to_numpy()[product_idx] - 1 + _PRIOR_BUYERS
        scores = block.select(["customer_id", "products"])
        for name, share in shares.items():
            other_cluster_buyers = np.maximum(
                products[f"buyers_{name}"].to_numpy()[product_idx]
                - block[name].to_numpy()[customer_idx],
                0,
            )
            log_likelihoods = np.log1p(
                (other_cluster_buyers / share + _PRIOR_BUYERS) / other_buyers
            )
            scores = scores.append_column(
                name, pa.array(np.bincount(customer_idx, log_likelihoods))
            )
        return scores

    memberships = customers.select("customer_id", "products", *shares)
    block_memberships = memberships.withColumn(
        "block", get_block_id("customer_id", num_blocks)
    )
    customer_groups, product_groups = (
        df.repartitionById(num_blocks, "block").groupBy("block")
        for df in (block_memberships, buyer_counts)
    )
    return customer_groups.cogroup(product_groups).applyInArrow(
        score_block, memberships.schema
    )


def _compute_log_likelihoods_by_purchase(
    customers: DataFrame, buyer_counts: DataFrame, shares: dict[str, float]
) -> DataFrame:
    """Compute the same result as ``_compute_log_likelihoods``, distributing each customer's purchases across tasks."""
    weighted_purchases = customers.select(
        "customer_id", F.explode("products").alias("product_id"), *shares
    )
    log_likelihoods = (
        F.expr(
            f"sum(log1p((greatest(buyers_{name} - {name}, 0) / {share}D + {_PRIOR_BUYERS}D)"
            f" / (buyers - 1 + {_PRIOR_BUYERS}D))) AS {name}"
        )
        for name, share in shares.items()
    )
    purchases_with_counts = skew_join(
        weighted_purchases, buyer_counts, ["product_id"], "inner"
    )
    return purchases_with_counts.groupBy("customer_id").agg(
        F.collect_list("product_id").alias("products"), *log_likelihoods
    )


def _rank_products(buyer_counts: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Compute each product's ``score`` and zero-based ``rank`` within each cluster."""
    weights = F.array(
        *(
            F.expr(f"buyers_{name} + {share}D * ln(1 + buyers)")
            for name, share in shares.items()
        )
    )
    product_weights = buyer_counts.select(
        "product_id", F.posexplode(weights).alias("taste", "weight")
    )
    ranked = with_running_total(
        product_weights, ["taste", F.desc("weight"), "product_id"], "weight"
    )
    cluster_stats = ranked.groupBy("taste").agg(
        F.min("place").alias("first_place"), F.sum("weight").alias("all_weight")
    )
    # Safe to broadcast: there is only one row per cluster.
    return ranked.join(F.broadcast(cluster_stats), "taste").select(
        "taste",
        (F.col("place") - F.col("first_place")).alias("rank"),
        "product_id",
        (F.col("weight") / F.col("all_weight")).alias("score"),
    )


def _select_top_unpurchased(
    purchases: DataFrame, customers: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Select each customer's ``top_n`` best unpurchased products.

    For a customer with k purchases, only the first k + ``top_n`` products in their cluster's ranking are candidates.
    """
    last_rank = F.col("bought") + top_n - 1
    candidate_ranks = (
        customers.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_rank, F.lit(_RANKS_PER_ROW)))
        )
        .withColumn(
            "rank",
            F.explode(
                F.sequence(
                    "start", F.least(F.col("start") + _RANKS_PER_ROW - 1, last_rank)
                )
            ),
        )
        .select("customer_id", "taste", "rank")
    )
    # Spark's size estimate ignores the rows added by explode, and only a left join keeps it from broadcasting them.
    # Ranks beyond the end of the catalogue get a null score, so they sort last and are dropped afterwards.
    candidates = skew_join(candidate_ranks, materialize(ranking), ["taste", "rank"])
    unpurchased = candidates.join(purchases, ["customer_id", "product_id"], "left_anti")
    top_products = top_n_per_group(
        unpurchased, "customer_id", [F.desc("score"), "product_id"], top_n
    )
    return top_products.dropna(subset="score").select(
        "customer_id", "place", "product_id", "score"
    )
