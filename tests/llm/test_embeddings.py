import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    MULTI_PARTITION_SETTINGS,
    assert_conflicting_columns_preserved,
    reference_component_ids,
    add_conflicting_columns,
)
from tests.support import create_df, collect_rows, settings
from tillhouse.llm.cell_joins import replicate_to_tiles
from tillhouse.llm.embeddings import link_similar_vectors

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_components(vectors: np.ndarray, min_cosine: float) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    component_ids = reference_component_ids(
        range(len(vectors)), zip(*adjacency.nonzero())
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in component_ids.items()
    ]


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "pivots"), [(4, 0.99, 60), (24, 0.95, 12)]
)
def test_finds_each_similar_pair_once_across_cells_and_tiles(
    spark, dimensions, min_cosine, pivots
):
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.normal(size=(300, dimensions))
    near_duplicates = base_vectors[:200] + rng.normal(
        size=(200, dimensions)
    ) * math.sqrt(2 - 2 * min_cosine)
    cluster = base_vectors[0] + rng.normal(size=(250, dimensions)) * math.sqrt(
        1 - min_cosine
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                cluster,
                cluster[:20],
                3 * base_vectors[:20],
            ]
        )
    )
    vectors_df = create_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    with settings(spark, MULTI_PARTITION_SETTINGS):
        linked_df = link_similar_vectors(vectors_df, min_cosine, pivots, tile_side=80)
        assert collect_rows(linked_df, *RESULT_COLUMNS) == brute_force_components(
            vectors, min_cosine
        )


def test_resolves_near_threshold_cosines_beyond_single_precision(spark):
    rng = np.random.default_rng(0)
    planes, _ = np.linalg.qr(rng.normal(size=(2500, 64, 2)))
    cosines = 0.95 + rng.choice([-1e-9, 1e-9], size=(2500, 1))
    vectors = np.vstack(
        [
            planes[..., 0],
            cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1],
        ]
    )
    linked_df = link_similar_vectors(
        create_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    )
    assert collect_rows(linked_df, *RESULT_COLUMNS) == brute_force_components(
        vectors, 0.95
    )


def test_handles_edge_case_vectors_and_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
    ]
    rows += [(24, [0.0, 5.0]), (24, [0.0, 5.0]), (None, [-0.0, 5.0]), (None, [9.0])]
    linked_df = link_similar_vectors(
        add_conflicting_columns(
            create_df(spark, VECTOR_SCHEMA, rows), "kept", "n_links", "copies"
        )
    )
    assert collect_rows(linked_df, *RESULT_COLUMNS) == [
        (None, 0, None, False),
        (None, 2, 24, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        *[(24, 2, 24, True)] * 2,
    ]
    assert_conflicting_columns_preserved(linked_df)


def test_cosine_threshold_is_inclusive(spark):
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.000000001])],
    )
    assert collect_rows(link_similar_vectors(vectors_df, 0.8), *RESULT_COLUMNS) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_handles_empty_input(spark):
    assert link_similar_vectors(create_df(spark, VECTOR_SCHEMA, [])).isEmpty()


def test_splits_skewed_cell_into_small_tiles_covering_each_pair_once(spark):
    points_df = spark.range(90).select(
        F.lit(7).alias("cell"), F.col("id").alias("node"), F.expr("id < 50 AS resident")
    )
    agg_exprs = (
        F.collect_list(F.when(F.col(flag), F.col("node")))
        for flag in ("is_row", "is_column")
    )
    tiles_df = replicate_to_tiles(points_df, 10).groupBy("tile").agg(*agg_exprs)
    tiles = [(rows, columns) for _, rows, columns in tiles_df.collect()]
    compared_pairs = sorted(
        (row, column)
        for rows, columns in tiles
        for row in rows
        for column in columns
        if row < column
    )
    assert compared_pairs == [
        (left, right) for left, right in combinations(range(90), 2) if left < 50
    ]
    assert max(len(side) for tile in tiles for side in tile) <= 20
