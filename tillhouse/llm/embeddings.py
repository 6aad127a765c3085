"""Near-duplicate vector detection using an exact metric range join.

For unit vectors, a cosine similarity of at least ``c`` equals a distance of at most ``r = sqrt(2 - 2c)``. A vector's
home cell is the Voronoi cell of its nearest pivot. The segment between vectors in different cells crosses the boundary
between their pivots, so by the triangle inequality their distances to that boundary sum to at most ``r``, and one is
within ``r / 2`` of it. Each vector is therefore replicated to every cell whose boundary is that close (the ``visits``
column), and each cell is joined independently.

Pivots only affect partitioning, never the result. They prune well on clustered data. On uniformly distributed
high-dimensional vectors no exact method prunes much, so the work stays quadratic, split into evenly sized tiles.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tillhouse.llm.cell_joins import (
    replicate_to_tiles,
    union_components,
    with_component_ids,
)
from tillhouse.llm.columns import left_join_results
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize, materialize_measured

# The minimum ensures that small tables are still partitioned. The maximum caps the size of the pivot broadcast.
MIN_PIVOTS, MAX_PIVOTS = 8, 4096
# Limits per tile side: the vector count bounds run time, and the total number of vector components bounds memory.
SIDE_VECTORS, SIDE_COMPONENTS = 1 << 15, 1 << 21
# Number of cells whose home vectors fill one tile side. More pivots prune more pairs but replicate more vectors.
CELLS_PER_SIDE = 4
# Exceeds any floating-point error. Widens the replication margin; cosines this close to the threshold are recomputed.
TOLERANCE = 1e-7
_ROWS_AT_ONCE, _COLUMNS_AT_ONCE = 256, 2048


def link_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    pivots: int | None = None,
    tile_side: int | None = None,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to a DataFrame with ``vec_id`` and ``embedding`` columns.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``. ``n_links`` counts
    directly linked rows, ``component_id`` is the smallest id in the connected component, and ``kept`` flags the row
    with that id. ``pivots`` (the pivot count) and ``tile_side`` default to values derived from the number and
    dimensionality of the vectors, and do not affect the result.

    Vectors that are null, empty, all zero or contain a null or non-finite value are never linked, nor are vectors of
    different dimensions. Duplicate rows are all returned and count as links of each other. A row with a null id is
    linked as usual but never kept. Other columns are preserved unless they share a name with an output column.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(
        embedding, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists(embedding, lambda value: value != 0)
    by_embedding = vectors.filter(is_valid).groupBy("embedding")
    distinct = by_embedding.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    n_cells_expr = F.greatest(
        F.ceil(F.sum(CELLS_PER_SIDE / _compute_tile_side(F.size(embedding)))),
        F.lit(MIN_PIVOTS),
    )
    nodes, n_cells = materialize_measured(
        distinct.withColumn("node", F.monotonically_increasing_id()), n_cells_expr
    )

    radius = math.sqrt(max(2 - 2 * min_cosine, 0))
    pivot_vectors = _choose_pivots(nodes, min(pivots or n_cells, MAX_PIVOTS), radius)
    side_length = tile_side or _compute_tile_side(F.floor(F.col("cell") / MAX_PIVOTS))
    tiles = replicate_to_tiles(
        _assign_cells(nodes.drop("first_id"), pivot_vectors, radius), side_length
    )
    tile_results = materialize(
        tiles.groupBy("cell", "tile").applyInArrow(
            lambda tile: _join_tile(tile, min_cosine),
            "node long, root long, partners long",
        )
    )

    # Replace each vector with a 128-bit digest so the remaining joins do not have to carry the embeddings.
    digest = F.struct(
        F.xxhash64(embedding).alias("low"),
        F.xxhash64(F.size(embedding), embedding).alias("high"),
    )
    digests = nodes.withColumn("digest", digest).drop("embedding")
    link_counts = tile_results.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = skew_join(
        with_component_ids(digests, tile_results.select("node", "root")),
        link_counts,
        ["node"],
    )
    n_links = (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    linked = left_join_results(
        vectors,
        components.select("digest", n_links, "component_id"),
        digest=F.when(is_valid, digest),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return linked.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": component_id,
            "kept": F.coalesce(F.col("vec_id") == component_id, F.lit(False)),
        }
    )


def _compute_tile_side(dimensions: Column) -> Column:
    """Return the number of vectors per tile side for the given dimensionality."""
    return F.least(F.ceil(SIDE_COMPONENTS / dimensions), F.lit(SIDE_VECTORS))


def _choose_pivots(nodes: DataFrame, count: int, radius: float) -> np.ndarray:
    """Sample ``count`` unit vectors by hash, dropping any close to an earlier one to avoid splitting a cluster."""
    sample = (
        nodes.select("embedding")
        .orderBy(F.xxhash64("embedding"))
        .limit(count)
        .toArrow()
    )
    if not sample.num_rows:
        return np.ones((1, 1))
    candidates = _l2_normalize(_to_scaled_matrix(sample["embedding"].combine_chunks()))
    is_too_close = np.tril(
        2 - 2 * candidates @ candidates.T <= 4 * radius**2 + TOLERANCE, -1
    ).any(axis=1)
    return candidates[~is_too_close]


def _assign_cells(nodes: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Return one row for each vector's home cell and one for each cell it is replicated to."""
    schema = (
        StructType([*nodes.schema])
        .add("home", IntegerType())
        .add("visits", ArrayType(IntegerType()))
    )
    pivots_bc = nodes.sparkSession.sparkContext.broadcast(pivots)
    assigned = materialize(
        nodes.mapInArrow(
            partial(_assign_cells_in_batches, pivots=pivots_bc, radius=radius), schema
        )
    )
    is_home_cell = F.col("pivot") == F.col("home")
    return assigned.withColumn(
        "pivot", F.explode(F.array_append("visits", F.col("home")))
    ).withColumns(
        {
            "cell": F.size("embedding").cast("long") * MAX_PIVOTS + F.col("pivot"),
            "resident": is_home_cell,
            "visits": F.when(is_home_cell, F.col("visits")).otherwise(F.array()),
        }
    )


def _assign_cells_in_batches(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast, radius: float
) -> Iterator[pa.RecordBatch]:
    pivot_vectors = pivots.value
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            chunk = batch.slice(start, _ROWS_AT_ONCE)
            unit_vectors = _l2_normalize(_to_scaled_matrix(chunk["embedding"]))
            n_dims = min(unit_vectors.shape[1], pivot_vectors.shape[1])
            similarities = unit_vectors[:, :n_dims] @ pivot_vectors[:, :n_dims].T
            home = similarities.argmax(axis=1)
            # Distance to a boundary is the home pivot's similarity margin divided by the distance between the pivots.
            margins = similarities.max(axis=1, keepdims=True) - similarities
            pivot_distances = np.sqrt(
                np.maximum(2 - 2 * pivot_vectors[home] @ pivot_vectors.T, 0)
            )
            replica_mask = margins <= pivot_distances * radius / 2 + TOLERANCE
            replica_mask[np.arange(len(home)), home] = False
            offsets = np.r_[0, replica_mask.sum(axis=1).cumsum()]
            replica_cells = pa.ListArray.from_arrays(
                offsets, replica_mask.nonzero()[1].astype(np.int32)
            )
            yield chunk.append_column("home", pa.array(home, pa.int32())).append_column(
                "visits", replica_cells
            )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the tile-local linked row count and component root for each linked vector in a tile."""
    node_ids, copies, home = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    rows, columns = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("is_row", "is_column")
    )
    tile_pivot = tile["pivot"][0].as_py()
    replica_cells = tile["visits"].combine_chunks()
    byte, bit = np.divmod(replica_cells.flatten().to_numpy(), 8)
    replica_bits = np.zeros((tile.num_rows, MAX_PIVOTS // 8), np.uint8)
    np.bitwise_or.at(
        replica_bits,
        (pc.list_parent_indices(replica_cells).to_numpy(), byte),
        (1 << bit).astype(np.uint8),
    )

    roots = np.arange(tile.num_rows)
    link_counts = np.zeros(tile.num_rows, np.int64)
    for left, right in _find_similar_pairs(
        _to_scaled_matrix(tile["embedding"].combine_chunks()), rows, columns, min_cosine
    ):
        # Deduplicate pairs. A pair appears twice if its vectors share a home cell or are replicated to each other's.
        right_home = home[right]
        is_duplicate = (right_home < tile_pivot) & (
            (replica_bits[left, right_home >> 3] >> (right_home & 7)) & 1 == 1
        )
        keep_mask = np.where(
            right_home == tile_pivot, node_ids[left] < node_ids[right], ~is_duplicate
        )
        left, right = left[keep_mask], right[keep_mask]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_components(roots, left, right)
    return pa.table(
        {"node": node_ids, "root": node_ids[roots], "partners": link_counts}
    ).filter(link_counts > 0)


def _find_similar_pairs(
    vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of pairs with similarity of at least ``min_cosine``, one block at a time."""
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = _l2_normalize(vectors)
    for row_block, column_block in _find_candidate_blocks(
        unit_vectors.astype(np.float32), rows, columns, min_cosine
    ):
        cosines = unit_vectors[row_block] @ unit_vectors[column_block].T
        row, column = (cosines >= min_cosine - TOLERANCE).nonzero()
        left = row_block[row]
        right = column_block[column]
        is_similar = cosines[row, column] >= min_cosine + TOLERANCE
        for pair in np.flatnonzero(~is_similar):
            a, b = left[pair], right[pair]
            is_similar[pair] = (
                math.fsum(vectors[a] * vectors[b]) / (norms[a] * norms[b]) >= min_cosine
            )
        yield left[is_similar], right[is_similar]


def _find_candidate_blocks(
    unit_vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the rows and columns of each block that pass a fast prefilter at the precision of ``unit_vectors``."""
    # Lower the threshold by twice the worst-case rounding error in the dot product of two unit vectors.
    threshold = (
        min_cosine - (unit_vectors.shape[1] + 2) * np.finfo(unit_vectors.dtype).eps
    )
    for column_block in np.split(
        columns, range(_COLUMNS_AT_ONCE, len(columns), _COLUMNS_AT_ONCE)
    ):
        column_vectors = unit_vectors[column_block].T
        for row_block in np.split(rows, range(_ROWS_AT_ONCE, len(rows), _ROWS_AT_ONCE)):
            is_candidate = unit_vectors[row_block] @ column_vectors >= threshold
            if is_candidate.any():
                yield row_block[is_candidate.any(axis=1)], column_block[
                    is_candidate.any(axis=0)
                ]


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Build a zero-padded matrix, scaling each row by a power of two to avoid overflow or underflow when squaring."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
