"""Benchmark decontamination: detect and remove test items that have leaked into training data.

The hashes of all benchmark windows (word n-grams) are broadcast. Each document window is looked up map-side, and
each hash match is verified word by word. The corpus is never shuffled.

A word is a run of digits, letters a-z and non-ASCII characters, after lowercasing A-Z.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import make_rowwise_arrow_udf, expand_struct
from tillhouse.llm.spans import SPANS_TYPE, merge_spans, remove_spans
from tillhouse.sources.scratch import materialize

# Maximum bytes of benchmark text per broadcast. The index takes about five times as much memory.
SHARD_BYTES = 16 << 20

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISED = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_BUCKETS = 1 << 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Scan the ``text`` column for benchmark overlap and add ``n_words``, ``hit_spans`` and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is any ``window`` consecutive words of an item, or
    the whole item if it is shorter. ``hit_spans`` holds the word ranges covered by matching windows, and
    ``item_ids`` holds the ids of the matched items as sorted strings.

    The benchmark size is computed first. If it exceeds ``shard_bytes``, the benchmark is broadcast in shards, with
    one pass over the documents per shard. Sharding does not affect the result.

    Null texts have no words, and items without words match nothing. Rows that share an item id are one item. An item
    with a null id contributes to ``hit_spans`` but not to ``item_ids``. All documents are returned, including
    duplicates, and other columns are preserved unless they share a name with an output column.
    """
    result_type = f"n_words long, hit_spans {SPANS_TYPE}, item_ids array<string>"
    scanned = docs.withColumns(
        {
            "hit_spans": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    index = None
    for shard in _shard_benchmark(benchmark, shard_bytes):
        if index is not None:
            scanned = materialize(scanned)
            index.destroy()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(shard.collect(), window)
        )
        scan_udf = make_rowwise_arrow_udf(partial(_scan_text, index=index), result_type)
        scanned = expand_struct(
            scanned, scan_udf(F.col("text").cast("binary"), "hit_spans", "item_ids")
        )
    return scanned


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows flagged by ``find_contamination``, preserving the input columns. Rows with null text are kept."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return (
        find_contamination(packed, benchmark, window)
        .filter(F.size("hit_spans") == 0)
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Run ``find_contamination`` and remove each hit span from ``text``, from its first word through its last."""
    scanned = find_contamination(docs, benchmark, window)
    contaminated_text = F.when(F.size("hit_spans") > 0, F.col("text").cast("binary"))
    cleaned_text = make_rowwise_arrow_udf(_remove_word_spans, "binary")(
        contaminated_text, "hit_spans"
    )
    return scanned.withColumn("text", F.coalesce(cleaned_text.cast("string"), "text"))


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[DataFrame]:
    """Yield benchmark shards of at most ``shard_bytes``, unless a single hash bucket exceeds that limit."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    ).dropna(subset="text")
    items = materialize(items.distinct())
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(_BUCKETS))
    start_bucket, current_bytes = 0, 0
    for bucket_id, bucket_bytes in sorted(
        items.groupBy(bucket).agg(F.sum(F.length("text") + 1)).collect()
    ):
        if current_bytes and current_bytes + bucket_bytes > shard_bytes:
            yield items.filter(bucket.between(start_bucket, bucket_id - 1))
            start_bucket, current_bytes = bucket_id, 0
        current_bytes += bucket_bytes
    yield items.filter(bucket >= start_bucket)


def _build_index(items: list[tuple[str | None, bytes]], window: int) -> dict:
    """Build the lookup index: assign token ids starting at 1, and sort the windows of each length by hash."""
    vocabulary: dict[bytes, int] = {}
    token_ids = []
    item_ends = []
    starts_by_length = {}
    for _, text in items:
        words = _tokenize(text)
        if length := min(window, len(words)):
            starts_by_length.setdefault(length, []).append(
                len(token_ids) + np.arange(len(words) - length + 1)
            )
        token_ids += [
            vocabulary.setdefault(word, len(vocabulary) + 1) for word in words
        ]
        item_ends.append(len(token_ids))

    tokens = np.array(token_ids, np.uint32)
    factors = np.random.default_rng(0).integers(2**64, size=window, dtype=np.uint64)
    windows = {}
    for length, start_arrays in starts_by_length.items():
        starts = np.concatenate(start_arrays)
        hashes = _window_hashes(tokens, factors[:length])[starts]
        order = hashes.argsort()
        windows[length] = hashes[order], starts[order]
    return {
        "vocabulary": vocabulary,
        "tokens": tokens,
        "factors": factors,
        "windows": windows,
        "item_ends": np.array(item_ends, np.int64),
        "item_ids": [item_id for item_id, _ in items],
    }


def _scan_text(
    text: bytes | None, spans: list[dict], item_ids: list[str], index: Broadcast
) -> dict:
    """Scan a text against one benchmark shard and merge the matches with the existing ``spans`` and ``item_ids``."""
    words = _tokenize(text or b"")
    tokens = np.fromiter(
        map(index.value["vocabulary"].get, words, repeat(0)), np.uint32, len(words)
    )
    intervals = [(span["start"], span["end"]) for span in spans]
    matched_ids = set(item_ids)
    for length, starts, item_indices in _find_window_matches(tokens, index.value):
        intervals += [(start, start + length) for start in starts.tolist()]
        matched_ids.update(
            index.value["item_ids"][item_index] for item_index in item_indices.tolist()
        )
    return {
        "n_words": len(words),
        "hit_spans": merge_spans(intervals),
        "item_ids": sorted(matched_ids - {None}),
    }


def _find_window_matches(
    tokens: np.ndarray, index: dict
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the length, start offsets and benchmark item indices of each benchmark window found in ``tokens``."""
    for length, (index_hashes, index_starts) in index["windows"].items():
        if len(tokens) < length:
            continue
        hashes = _window_hashes(tokens, index["factors"][:length])
        hits = np.flatnonzero(
            index_hashes.take(index_hashes.searchsorted(hashes), mode="clip") == hashes
        )
        starts_by_ngram: dict[bytes, list[int]] = {}
        for hit in hits.tolist():
            starts_by_ngram.setdefault(tokens[hit : hit + length].tobytes(), []).append(
                hit
            )
        for starts in starts_by_ngram.values():
            ngram = tokens[starts[0] : starts[0] + length]
            key = hashes[starts[0]]
            candidates = index_starts[
                index_hashes.searchsorted(key) : index_hashes.searchsorted(key, "right")
            ]
            verified = candidates[
                (sliding_window_view(index["tokens"], length)[candidates] == ngram).all(
                    axis=1
                )
            ]
            if len(verified):
                yield length, np.array(starts), index["item_ends"].searchsorted(
                    verified, "right"
                )


def _window_hashes(tokens: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Hash each sliding window of ``len(factors)`` tokens as its dot product with ``factors``, modulo 2 ** 64."""
    return np.correlate(tokens.astype(np.uint64), factors)


def _tokenize(text: bytes) -> list[bytes]:
    return bytes(text).translate(_NORMALISED).split()


def _remove_word_spans(text: bytes | None, spans: list[dict]) -> bytes | None:
    if text is None:
        return None
    word_offsets = [match.span() for match in _WORD.finditer(text)]
    return remove_spans(
        text,
        [
            (word_offsets[span["start"]][0], word_offsets[span["end"] - 1][1])
            for span in spans
        ],
    )
