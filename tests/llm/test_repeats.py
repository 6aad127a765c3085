import random
from itertools import groupby

import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    MULTI_PARTITION_SETTINGS,
    assert_conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.support import create_df, collect_rows, settings
from tillhouse.llm.repeats import remove_repeats


def brute_force_remove_repeats(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each text, tracking every sliding window in memory."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removed_mask.__getitem__
            )
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return results


def make_overlapping_texts(rng: random.Random, window: int) -> dict[int, str]:
    """Generate texts sharing substrings of random length and offset, with periodic patterns and a frequent passage."""
    common_passage = random_text(rng, window // 4)
    texts = [random_text(rng, 100), "a" * (3 * window), "ab" * window, "é" * window]
    for _ in range(70):
        parts = []
        for _ in range(rng.randint(1, 5)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            substring = source[start : start + rng.randint(window // 2, 3 * window)]
            parts += [
                rng.choice([substring, substring, substring * 2, common_passage]),
                random_text(rng, rng.randint(0, 12)),
            ]
        texts.append("".join(parts))
    texts += texts[:10]
    return dict(zip(rng.sample(range(-50, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("window", "anchors"), [(100, None), (100, ()), (67, (5,)), (9, None)]
)
def test_remove_repeats_matches_brute_force(spark, window, anchors):
    texts = make_overlapping_texts(random.Random(window), window)
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [*texts.items(), *list(texts.items())[20:30]]
    ).repartition(3)
    with settings(spark, MULTI_PARTITION_SETTINGS):
        rows = remove_repeats(docs_df, window, anchors).collect()
    assert len(rows) == len(texts) + 10
    expected = brute_force_remove_repeats(texts, window)
    for row in rows:
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == expected[
            row.doc_id
        ]


def test_handles_edge_case_rows_and_split_multibyte_characters(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 40_000)
    ascii_99 = "".join(rng.choices("abcdef", k=99))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, f"<{long_text}>"),
        (None, long_text),
    ]
    rows += [(5, f"{ascii_99}é"), (6, f"{ascii_99}è"), (7, f"{ascii_99}!")]
    rows += [(8, ascii_99[:50]), (9, f"{ascii_99[50:]}é")]
    cleaned_df = remove_repeats(
        add_conflicting_columns(
            create_df(spark, DOCUMENT_SCHEMA, rows), "n_bytes", "kept_bytes"
        )
    )
    assert collect_rows(cleaned_df, "doc_id", "text") == [
        (None, long_text),
        *rows[:4],
        (4, "<>"),
        rows[6],
        (6, "\N{REPLACEMENT CHARACTER}"),
        *rows[8:],
    ]
    assert_conflicting_columns_preserved(cleaned_df)


def test_handles_empty_input(spark):
    assert remove_repeats(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()


def test_rejects_anchor_longer_than_window(spark):
    with pytest.raises(ValueError, match="anchor"):
        remove_repeats(create_df(spark, DOCUMENT_SCHEMA, []), 10, [11])
