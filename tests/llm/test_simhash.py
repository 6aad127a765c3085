import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    MULTI_PARTITION_SETTINGS,
    assert_conflicting_columns_preserved,
    random_text,
    reference_component_ids,
    add_conflicting_columns,
    words,
)
from tests.support import create_df, collect_rows, settings
from tillhouse.llm.simhash import (
    drop_similar_texts,
    fingerprint,
    group_similar_texts,
    encode_segment_popcounts,
)


def plain_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, 1))
        if tokens
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(
    texts: dict[int, str | None], max_distance: int = 3
) -> dict[int, int]:
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_component_ids(fingerprints, edges)


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "Two\x0bWORDS",
        "a b c d",
        "Ä\xa0b\x1cc d e f",
        "a a a a a b",
    ]
    texts.append(random_text(random.Random(0), 70_000))
    fingerprints_df = create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts))).select(
        "doc_id", fingerprint(F.col("text"))
    )
    assert [value % 2**64 for _, value in collect_rows(fingerprints_df)] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("segment_bits", [2, 8, 32])
def test_encoded_hamming_distance_equals_popcount_manhattan_distance(
    spark, segment_bits
):
    def segment_popcounts(value: int) -> list[int]:
        return [
            (value >> shift & (1 << segment_bits) - 1).bit_count()
            for shift in range(0, 64, segment_bits)
        ]

    values_df = spark.range(-1, 30).select(
        F.when(F.col("id") > 0, F.xxhash64("id")).otherwise(F.col("id")).alias("value")
    )
    encoded_rows = collect_rows(
        values_df.select(
            "value",
            encode_segment_popcounts(F.col("value"), segment_bits).alias("point"),
        )
    )
    for (left, left_encoded), (right, right_encoded) in combinations(encoded_rows, 2):
        manhattan = sum(
            abs(a - b)
            for a, b in zip(segment_popcounts(left), segment_popcounts(right))
        )
        assert (
            ((left_encoded ^ right_encoded) % 2**64).bit_count()
            == manhattan
            <= ((left ^ right) % 2**64).bit_count()
        )


@pytest.mark.parametrize(("max_distance", "segment_bits"), [(3, 2), (5, 8)])
def test_groups_match_brute_force(spark, max_distance, segment_bits):
    rng, texts = random.Random(max_distance), []
    for cluster_id in range(120):
        original = words(rng, 120)
        for _ in range(150 if cluster_id == 0 else rng.randint(1, 4)):
            edited = original.copy()
            edited[rng.randrange(120)] = rng.choice(original)
            texts.append(" ".join(edited))
    texts = dict(enumerate(rng.sample(texts + texts[:40], len(texts) + 40)))
    with settings(spark, MULTI_PARTITION_SETTINGS):
        grouped_df = group_similar_texts(
            create_df(spark, DOCUMENT_SCHEMA, list(texts.items())),
            3,
            max_distance,
            segment_bits,
            8,
        )
        assert dict(
            collect_rows(grouped_df, "doc_id", "component_id")
        ) == brute_force_groups(texts, max_distance)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (random_text(random.Random(seed), 50) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a.replace("a", "A")),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (None, text_c),
    ]
    rows += [(7, ""), (6, None), (8, " ")]
    docs_df = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "fingerprint", "component_id"
    )
    deduplicated_df = drop_similar_texts(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (None, text_c),
        (3, text_a.replace("a", "A")),
        (4, text_b),
        (6, None),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert drop_similar_texts(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()


def test_rejects_too_few_segments_for_max_distance(spark):
    with pytest.raises(ValueError, match="cannot serve"):
        group_similar_texts(
            create_df(spark, DOCUMENT_SCHEMA, []), max_distance=4, segment_bits=32
        )
