"""Shared helpers for similarity joins: splitting skewed cells into tiles and finding connected components.

A join assigns each point to cells, as a member (``resident``) or as a probe, so that any two similar points share a
cell in which at least one is a member. Pairs are never shuffled: each tile emits only a spanning forest of its edges.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize


def replicate_to_tiles(points: DataFrame, tile_size: int | Column) -> DataFrame:
    """Replicate ``points`` (``cell``, ``node``, ``resident``, ...) to tiles of about ``tile_size`` squared comparisons.

    A cell's comparisons form a matrix with a row for each ``resident`` point and a column for every point. Each
    entry belongs to exactly one ``tile``, where its points are flagged ``is_row`` and ``is_column``. This spreads even
    a heavily skewed cell across tasks. Cells with nothing to compare are dropped. ``tile_size`` may be an
    expression over ``cell``.
    """
    member_count = F.count_if("resident")
    point_count = F.count("*")
    grid_shapes = points.groupBy("cell").agg(
        F.ceil(member_count / tile_size).alias("height"),
        F.when(point_count > 1, F.ceil(point_count / tile_size)).alias("width"),
    )
    height = F.col("height")
    width = F.col("width")
    tile = F.col("tile")
    points_with_grid = skew_join(
        points,
        materialize(grid_shapes.filter((height > 0) & (width > 0))),
        ["cell"],
        "inner",
    )

    row_start = F.pmod(F.xxhash64("node"), height) * width
    column_idx = F.pmod(F.xxhash64("node"), width)
    column_tiles = F.sequence(column_idx, column_idx + (height - 1) * width, width)
    row_tiles = F.sequence(row_start, row_start + width - 1)
    tiles = F.when(F.col("resident"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return points_with_grid.withColumn("tile", F.explode(tiles)).select(
        *points.columns,
        tile,
        (F.col("resident") & tile.between(row_start, row_start + width - 1)).alias(
            "is_row"
        ),
        (tile % width == column_idx).alias("is_column"),
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union ``src[i]`` with ``dst[i]``, updating ``roots`` in place to map each index to its component's smallest index."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's ``first_id`` with ``component_id``, the minimum ``first_id`` in its connected component."""
    components = connected_components(edges).select("node", "component")
    connected_nodes = materialize(
        skew_join(nodes.select("node", "first_id"), components, ["node"], "inner")
    )
    component_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    node_labels = skew_join(
        connected_nodes, component_ids, ["component"], "inner"
    ).select("node", "component_id")
    labelled_nodes = skew_join(nodes, node_labels, ["node"])
    return labelled_nodes.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    ).drop("first_id")
