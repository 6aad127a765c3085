"""Exact co-occurrence statistics that avoid enumerating every pair in very large baskets.

A single basket may contain much of the catalogue, and its pairs would outnumber all other rows combined. Each method
therefore handles large baskets separately, while returning the same result as a full pair enumeration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.centrality import compute_basket_rank
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.scratch import materialize, materialize_measured

LARGE_BASKET_THRESHOLD = 256
_BASKETS_PER_PROFILE = 8


class Baskets:
    """Sets of items, materialized once and reused by all methods.

    Args:
        basket_items: Two columns, the basket and the item. Duplicate rows count once.
        large: The size above which a basket is treated as large. It affects only performance, never results.
    """

    def __init__(self, basket_items: DataFrame, large: int = LARGE_BASKET_THRESHOLD):
        members = basket_items.toDF("basket", "item").distinct()
        sizes = members.groupBy("basket").agg(
            F.count("*").alias("size"), F.min("item").alias("first")
        )
        metrics = F.struct(
            F.count_if(F.col("item") == F.col("first")),
            F.count_if(F.col("size") > large) > 0,
        )
        with_sizes, (self.count, self._any_large) = materialize_measured(
            skew_join(members, sizes, ["basket"]), metrics
        )
        self._members = with_sizes.drop("first")
        self._large = large
        self._is_large = F.col("size") > large

    def supports(self) -> DataFrame:
        """Return the ``support`` of each ``item``: the number of baskets that contain it."""
        return self._members.groupBy("item").agg(F.count("*").alias("support"))

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return pairs ``item_a < item_b`` with at least ``min_support`` ``shared`` baskets, and each item's support.

        Items below ``min_support`` are pruned first. A frequent pair must also co-occur in some basket outside the
        ``min_support - 1`` largest of either item, so those are excluded from candidate generation and only probed
        afterwards to complete the counts. This is the prefix filter used in set-similarity joins.
        """
        supports = self.supports().filter(F.col("support") >= min_support)
        members = skew_join(
            self._members.filter(F.col("size") > 1), supports, ["item"], "left_semi"
        )
        deferred = self._largest_baskets(min_support - 1)
        if self._any_large:
            members = members.join(deferred, ["basket", "item"], "left_anti")
        pairs = (
            self._with_mates(members, members)
            .filter(F.col("item") < F.col("mate"))
            .groupBy(F.col("item").alias("item_a"), F.col("mate").alias("item_b"))
            .agg(F.count("*").alias("shared"))
        )
        if self._any_large:
            pairs = self._complete_counts(pairs, deferred, min_support)
        return _join_item_details(
            pairs.filter(F.col("shared") >= min_support), supports
        )

    def partner_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (``partners``) of each ``item`` that shares a basket.

        Items in the same set of large baskets (a profile) have the same partners there, so those are counted once per
        profile. Only partners from an item's remaining baskets are enumerated per item.
        """
        members = self._members.filter(F.col("size") > 1)

        def find_partners(memberships: DataFrame) -> DataFrame:
            pairs = self._with_mates(memberships, members).filter(
                F.col("item") != F.col("mate")
            )
            return pairs.select("item", "mate").distinct()

        if not self._any_large:
            return (
                find_partners(members)
                .groupBy("item")
                .agg(F.count("*").alias("partners"))
            )

        largest = materialize(self._largest_baskets(_BASKETS_PER_PROFILE))
        profiles = largest.groupBy("item").agg(
            F.sort_array(F.collect_list(F.struct("basket", "size"))).alias("held")
        )
        profile_ids = profiles.groupBy("held").agg(F.min("item").alias("profile"))
        item_profiles = skew_join(profiles, profile_ids, ["held"]).select(
            "item", "profile"
        )
        profile_partners = self._with_mates(
            profile_ids.select("profile", F.inline("held")),
            members.filter(self._is_large),
        )
        profile_partners = profile_partners.select("profile", "mate").distinct()
        profile_counts = skew_join(
            item_profiles,
            profile_partners.groupBy("profile").agg((F.count("*") - 1).alias("found")),
            ["profile"],
        )

        other_partners = skew_join(
            find_partners(members.join(largest, ["basket", "item"], "left_anti")),
            item_profiles,
            ["item"],
        )
        other_counts = skew_join(
            other_partners, profile_partners, ["profile", "mate"], "left_anti"
        ).select("item", F.lit(1).alias("found"))
        return (
            profile_counts.drop("profile")
            .unionByName(other_counts)
            .groupBy("item")
            .agg(F.sum("found").alias("partners"))
        )

    def centrality(self, iterations: int = 20, damping: float = 0.85) -> DataFrame:
        """Compute the PageRank ``score`` and ``total_weight`` of each ``item``, weighting edges by shared basket count.

        Scores are initialized to 1.
        """
        return compute_basket_rank(
            self._members.filter(F.col("size") > 1), iterations, damping
        )

    def _largest_baskets(self, n: int) -> DataFrame:
        """Return the membership rows for each item's ``n`` largest baskets, considering only large baskets."""
        large_members = self._members.filter(self._is_large)
        return top_n_per_group(
            large_members, "item", [F.desc("size"), "basket"], n
        ).drop("place")

    def _with_mates(self, df: DataFrame, members: DataFrame) -> DataFrame:
        """Join each row of ``df`` to every item (``mate``) in its basket, salting the join key for large baskets."""
        num_blocks = F.ceil(F.col("size") / self._large)
        salted = members.select(
            "basket",
            F.pmod(F.xxhash64("item"), num_blocks).alias("block"),
            F.col("item").alias("mate"),
        )
        replicated = df.withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("bigint"), num_blocks - 1))
        )
        return replicated.join(salted, ["basket", "block"])

    def _complete_counts(
        self, pairs: DataFrame, deferred: DataFrame, min_support: int
    ) -> DataFrame:
        """Add to each pair's count the baskets that were deferred for one of its items and also contain the other."""
        baskets_by_item = deferred.groupBy("item").agg(
            F.collect_list("basket").alias("held")
        )
        baskets_a, baskets_b = (
            F.coalesce(name, F.array()) for name in ("held_a", "held_b")
        )

        def make_probes(baskets: Column, item_col: str) -> Column:
            return F.transform(
                baskets,
                lambda basket: F.struct(
                    basket.alias("basket"), F.col(item_col).alias("item")
                ),
            )

        probes = (
            _join_item_details(pairs, baskets_by_item)
            .withColumn(
                "probes",
                F.concat(
                    make_probes(baskets_a, "item_b"),
                    make_probes(F.array_except(baskets_b, baskets_a), "item_a"),
                ),
            )
            .filter(F.col("shared") + F.size("probes") >= min_support)
            .select("item_a", "item_b", "shared", F.inline_outer("probes"))
        )
        probe_results = skew_join(
            probes, self._members.filter(self._is_large), ["basket", "item"]
        )
        return probe_results.groupBy("item_a", "item_b").agg(
            (F.max("shared") + F.count("size")).alias("shared")
        )


def _join_item_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Look up the columns of ``details`` for each item of a pair, as ``<name>_a`` and ``<name>_b``."""
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            details.toDF(*(f"{name}_{side}" for name in details.columns)),
            [f"item_{side}"],
        )
    return pairs
