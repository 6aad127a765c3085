"""PageRank over the item co-occurrence graph, without generating item pairs.

An item receives from each basket the sum of all members' contributions minus its own. Baskets are partitioned by
``block`` and items by ``home``, and the members of each (block, home) pair are packed into one row of arrays, a tile.
In each iteration, item partitions send contributions to their tiles, and basket blocks return the sum for each item.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.operators.blocks import get_block_count, get_block_id
from tillhouse.sources.scratch import materialize

# A message holds one value per item in a tile, in the tile's item order.
_MESSAGE_SCHEMA = "block int, home int, numbers array<double>"
# Iterations between two materializations reuse one shuffle of the tiles.
_ITERATIONS_PER_JOB = 5


def compute_basket_rank(
    basket_items: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute ``total_weight`` and ``score`` per ``item`` from distinct (``basket``, ``item``, ``size``) rows."""
    item_type = dict(basket_items.dtypes)["item"]
    tiles = materialize(_build_tiles(basket_items.dropna(subset="item"), item_type))

    def flatten_column(table: pa.Table, name: str) -> np.ndarray:
        return pc.list_flatten(table[name]).to_numpy()

    def build_replies(messages: pa.Table, values: np.ndarray) -> pa.Table:
        end_offsets = np.cumsum(pc.list_value_length(messages["numbers"]).to_numpy())
        return messages.set_column(
            2, "numbers", pa.ListArray.from_arrays(np.append(0, end_offsets), values)
        )

    def compute_scores(
        partition: pa.Table, messages: pa.Table
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        items = pc.list_flatten(partition["items"]).combine_chunks().dictionary_encode()
        weights, sums = (
            np.bincount(items.indices, x)
            for x in (
                flatten_column(partition, "weights"),
                flatten_column(messages, "numbers"),
            )
        )
        return (
            items,
            weights,
            np.where(np.isnan(sums), 1.0, 1 - damping + damping * sums),
        )

    def scatter_contribs(partition: pa.Table, messages: pa.Table) -> pa.Table:
        items, weights, scores = compute_scores(partition, messages)
        return build_replies(messages, (scores / weights)[items.indices.to_numpy()])

    def gather_contribs(block: pa.Table, messages: pa.Table) -> pa.Table:
        counts = flatten_column(block, "counts")
        baskets = flatten_column(block, "baskets")
        contribs = np.repeat(flatten_column(messages, "numbers"), counts)
        return build_replies(
            messages,
            np.add.reduceat(
                np.bincount(baskets, contribs)[baskets] - contribs,
                np.cumsum(counts) - counts,
            ),
        )

    def build_result(partition: pa.Table, messages: pa.Table) -> pa.Table:
        items, weights, scores = compute_scores(partition, messages)
        return pa.table(
            {
                "item": items.dictionary,
                "total_weight": weights.astype(np.int64),
                "score": scores,
            }
        )

    def process_messages(
        messages: DataFrame, group_key: str, func, schema: str = _MESSAGE_SCHEMA
    ) -> DataFrame:
        columns = [
            "block",
            "home",
            *(("items", "weights") if group_key == "home" else ("counts", "baskets")),
        ]
        cogrouped = (
            tiles.select(*columns)
            .toDF(*columns)
            .groupBy(group_key)
            .cogroup(messages.groupBy(group_key))
        )
        order = [("block", "ascending"), ("home", "ascending")]
        return cogrouped.applyInArrow(
            lambda left, right: func(left.sort_by(order), right.sort_by(order)), schema
        )

    # NaN marks that no contributions have been received yet, which gives an initial score of 1.
    contrib_sums = tiles.selectExpr(
        "block", "home", "array_repeat(double('NaN'), size(counts)) AS numbers"
    )
    for iteration in range(1, iterations + 1):
        contrib_sums = process_messages(
            process_messages(contrib_sums, "home", scatter_contribs),
            "block",
            gather_contribs,
        )
        if iteration % _ITERATIONS_PER_JOB == 0:
            contrib_sums = materialize(contrib_sums)
    return materialize(
        process_messages(
            contrib_sums,
            "home",
            build_result,
            f"item {item_type}, total_weight bigint, score double",
        )
    )


def _build_tiles(basket_items: DataFrame, item_type: str) -> DataFrame:
    """Build one row per tile with its ``items``, their ``weights``, basket ``counts`` and flattened ``baskets``.

    ``baskets`` is grouped by item and holds zero-based basket indices that are local to the block.
    """

    def pack_block(block: pa.Table) -> pa.Table:
        indexed = block.append_column(
            "number", block["basket"].combine_chunks().dictionary_encode().indices
        )
        per_item = indexed.group_by(["home", "item"], use_threads=False).aggregate(
            [("weight", "sum"), ("number", "list")]
        )
        per_item = per_item.sort_by([("home", "ascending"), ("item", "ascending")])
        partition_ids, starts = np.unique(
            per_item["home"].to_numpy(), return_index=True
        )
        offsets = np.append(starts, len(per_item))
        baskets = per_item["number_list"].combine_chunks()
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(partition_ids)),
                "home": partition_ids,
                "items": pa.ListArray.from_arrays(
                    offsets, per_item["item"].combine_chunks()
                ),
                "weights": pa.ListArray.from_arrays(
                    offsets, per_item["weight_sum"].combine_chunks()
                ),
                "counts": pa.ListArray.from_arrays(offsets, baskets.value_lengths()),
                "baskets": pa.ListArray.from_arrays(
                    baskets.offsets.take(offsets), baskets.values
                ),
            }
        )

    num_blocks = get_block_count(basket_items.count())
    with_block_ids = basket_items.withColumns(
        {
            "block": get_block_id("basket", num_blocks),
            "home": get_block_id("item", num_blocks),
        }
    )
    array_fields = f"items array<{item_type}>, weights array<bigint>, counts array<int>, baskets array<int>"
    return (
        with_block_ids.selectExpr(
            "block", "home", "basket", "item", "size - 1 AS weight"
        )
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, f"block int, home int, {array_fields}")
    )
