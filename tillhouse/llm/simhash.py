"""Detect near-duplicate texts using SimHash fingerprints and a grid range join on their segment popcounts.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. Flipping a bit changes one
coordinate by one, so the Manhattan distance between points is a lower bound on the fingerprints' Hamming distance.

The coordinates are partitioned across enough grids that points within the distance threshold are at most one step apart
in at least one grid. In each grid, a point is assigned to its own cell and replicated to the next cell along each axis.
Candidate pairs are filtered by Manhattan distance and verified by exact Hamming distance, so there are no false
negatives or false positives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.cell_joins import (
    replicate_to_tiles,
    union_components,
    with_component_ids,
)
from tillhouse.llm.columns import (
    left_join_results,
    document_key,
    unique_column_name,
    make_rowwise_arrow_udf,
)
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

BITS = 64
SEED = 42
_SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a signed long. Null text and text without words hash to zero.

    Text is split on ASCII whitespace with A-Z lowercased. A shingle is ``shingle_words`` consecutive words joined by
    spaces, or all the words of a shorter text. A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    return make_rowwise_arrow_udf(
        partial(_simhash, shingle_words=shingle_words), "long"
    )(text.cast("binary"))


def group_similar_texts(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    segment_bits: int = 2,
    tile_side: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is identified by its
    smallest document id. ``segment_bits`` and ``tile_side`` only affect performance.

    Null and empty texts have fingerprint zero and are linked as usual. Duplicate rows are all returned. Rows with a
    null id are also linked, and a component containing only such rows has a null id. Other columns are ignored.
    """
    return _group_fingerprints(
        docs, shingle_words, max_distance, segment_bits, tile_side
    ).drop("variant")


def drop_similar_texts(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    segment_bits: int = 2,
    tile_side: int = 1024,
) -> DataFrame:
    """Keep the document with the smallest id in each ``group_similar_texts`` component, preserving all columns.

    Exact duplicates of that row are reduced to one. Distinct texts sharing that id are all kept, as are those in a
    component with only null ids. Texts without words form a single component. Empty input yields empty output.
    """
    grouped = _group_fingerprints(
        docs, shingle_words, max_distance, segment_bits, tile_side
    )
    join_keys = document_key()
    count_col = unique_column_name(docs, "times")
    canonical_rows = grouped.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    canonical_counts = materialize(
        canonical_rows.groupBy(*join_keys).agg(F.count("*").alias(count_col))
    )
    canonical_docs = left_join_results(docs, canonical_counts, **join_keys).filter(
        F.col(count_col).isNotNull()
    )
    # Duplicate rows are rare, so restrict the expensive full-text comparison to them.
    duplicates = left_join_results(
        docs, materialize(canonical_counts.filter(F.col(count_col) > 1)), **join_keys
    ).filter(F.col(count_col).isNotNull())
    return (
        canonical_docs.filter(F.col(count_col) == 1)
        .union(duplicates.dropDuplicates(["doc_id", "text"]))
        .drop(count_col)
    )


def encode_segment_popcounts(fingerprints: Column, segment_bits: int) -> Column:
    """Replace each segment with the unary encoding of its popcount.

    The Hamming distance between two encoded values equals the Manhattan distance between their points.
    """
    one = F.lit(1).cast("long")

    def encode_segment(low: int) -> Column:
        popcount = F.bit_count(
            fingerprints.bitwiseAND(_bit_mask(low, low + segment_bits))
        )
        return F.shiftleft(F.call_function("shiftleft", one, popcount) - 1, low)

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(encode_segment, range(0, BITS, segment_bits))
    )


def _group_fingerprints(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    segment_bits: int,
    tile_side: int,
) -> DataFrame:
    n_grids = max_distance // 2 + 1
    if (
        segment_bits not in (2, 4, 8, 16, 32)
        or not 1 <= n_grids <= BITS // segment_bits
    ):
        raise ValueError(
            f"segments of {segment_bits} bits cannot serve a distance of {max_distance}"
        )

    keyed_docs = docs.select("doc_id", "text").withColumns(document_key())
    fingerprints = materialize(
        keyed_docs.withColumn("node", fingerprint(F.col("text"), shingle_words)).drop(
            "text"
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    popcounts = encode_segment_popcounts(F.col("node"), segment_bits).alias("counts")
    # The table of occupied cells grows with the corpus, so always use a sort-merge join rather than a broadcast.
    points = _assign_cells(nodes.select("node", popcounts), segment_bits, n_grids).hint(
        "merge"
    )

    tiles = (
        replicate_to_tiles(points, tile_side)
        .select("*", popcounts)
        .groupBy("cell", "tile")
    )
    points_by_tile = tiles.agg(
        F.collect_list(F.struct("node", "counts", "is_row", "is_column")).alias(
            "points"
        )
    )
    edges = points_by_tile.select("points").mapInArrow(
        partial(_join_tiles, max_distance=max_distance), "node long, root long"
    )
    grouped = skew_join(
        fingerprints, with_component_ids(nodes, edges), ["node"], "inner"
    )
    return grouped.withColumnRenamed("node", "fingerprint")


def _assign_cells(points: DataFrame, segment_bits: int, n_grids: int) -> DataFrame:
    """For each point and grid, emit one row for its home cell and one for the next cell along each axis."""
    popcounts = F.col("counts")
    n_segments = BITS // segment_bits
    boundaries = [
        grid * n_segments // n_grids * segment_bits for grid in range(n_grids + 1)
    ]

    def make_cell(grid: int, coords: Column, is_home: bool) -> Column:
        return F.struct(
            F.xxhash64(F.lit(grid), coords).alias("cell"),
            F.lit(is_home).alias("resident"),
        )

    cells = []
    for grid, (start, end) in enumerate(pairwise(boundaries)):
        home_coords = popcounts.bitwiseAND(_bit_mask(start, end))
        cells.append(make_cell(grid, home_coords, True))
        for low in range(start, end, segment_bits):
            incremented = (
                F.shiftleft(popcounts, 1)
                .bitwiseOR(_bit_mask(low, low + 1))
                .bitwiseAND(_bit_mask(low, low + segment_bits))
            )
            next_coords = home_coords.bitwiseOR(incremented)
            cells.append(
                F.when(next_coords != home_coords, make_cell(grid, next_coords, False))
            )
    return points.select("node", F.inline(F.array(*cells))).filter(
        F.col("cell").isNotNull()
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the matching fingerprint pairs within each tile."""
    for batch in batches:
        points = batch["points"].flatten()
        node, popcounts, is_row, is_column = (
            field.to_numpy(zero_copy_only=False) for field in points.flatten()
        )
        fingerprints = node.view(np.uint64)
        popcounts = popcounts.view(np.uint64)
        root = node.copy()
        for start, end in pairwise(
            np.r_[0, batch["points"].value_lengths().to_numpy().cumsum()].tolist()
        ):
            rows = is_row[start:end].nonzero()[0]
            columns = is_column[start:end].nonzero()[0]
            manhattan = np.bitwise_count(
                popcounts[start + rows, None] ^ popcounts[start + columns]
            )
            row, column = (manhattan <= max_distance).nonzero()
            left, right = rows[row], columns[column]
            is_match = (
                np.bitwise_count(
                    fingerprints[start + left] ^ fingerprints[start + right]
                )
                <= max_distance
            )
            roots = np.arange(end - start)
            union_components(roots, left[is_match], right[is_match])
            root[start:end] = node[start + roots]
        yield pa.record_batch({"node": node, "root": root}).filter(node != root)


def _simhash(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _bit_mask(low: int, high: int) -> Column:
    """Return a signed 64-bit mask with bits ``low`` (inclusive) to ``high`` (exclusive) set."""
    mask = (1 << high) - (1 << low)
    return F.lit(mask - (1 << BITS) if high == BITS else mask).cast("long")
