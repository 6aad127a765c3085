import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
    words,
)
from tests.support import create_df, get_physical_plan, collect_rows
from tillhouse.llm import contamination
from tillhouse.llm.contamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven"


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(
    texts: dict[int, str | None], items: list[tuple]
) -> dict[int, tuple[int, set[int], list[str]]]:
    """Return each document's word count, contaminated word positions and matching benchmark item IDs."""
    item_ids_by_ngram: dict[tuple, set[str]] = {}
    for item_id, text in items:
        tokens = reference_tokenize(text)
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            item_ids_by_ngram.setdefault(tuple(tokens[start : start + 10]), set()).add(
                str(item_id)
            )
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = {}
    for doc_id, text in texts.items():
        tokens = reference_tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        results[doc_id] = len(tokens), matched_positions, sorted(matched_item_ids)
    return results


def assert_matches_brute_force(spark, **options) -> None:
    rng = random.Random(0)
    items = [
        (item_id, random_text(rng, rng.choice([1, 3, 9, 10, 11, 30])))
        for item_id in range(40)
    ]
    items += [
        (100, items[5][1]),
        (5, BENCHMARK_TEXT),
        (101, None),
        (102, " ?! "),
        items[6],
    ]
    texts = {0: None, 1: "", 2: " ".join([BENCHMARK_TEXT] * 5000)}
    for doc_id in range(3, 150):
        leaked_tokens = (rng.choice(items)[1] or "").split()[
            rng.randint(0, 2) : rng.randint(8, 30)
        ]
        tokens = (
            words(rng, rng.randint(0, 9))
            + leaked_tokens
            + words(rng, rng.randint(0, 9))
        )
        mixed_case_tokens = (rng.choice([word, word.title()]) for word in tokens)
        texts[doc_id] = "".join(
            word + rng.choice([" ", ", ", "_", "\n"]) for word in mixed_case_tokens
        )
    result_df = find_contamination(
        create_df(spark, DOCUMENT_SCHEMA, list(texts.items())),
        create_df(spark, BENCHMARK_SCHEMA, items),
        **options,
    )
    assert {
        row.doc_id: (
            row.n_words,
            {position for span in row.hit_spans for position in range(*span)},
            row.item_ids,
        )
        for row in result_df.collect()
    } == brute_force_contamination(texts, items)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1200])
def test_contamination_matches_brute_force(spark, shard_bytes):
    assert_matches_brute_force(spark, shard_bytes=shard_bytes)


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        contamination,
        "_window_hashes",
        lambda tokens, factors: np.correlate(tokens.astype(np.uint64), factors) % 5,
    )
    assert_matches_brute_force(spark)


def test_removes_spans_or_documents_without_shuffle(spark):
    rows = [
        (1, f"Größe: {BENCHMARK_TEXT.upper()}! And (short item)."),
        (2, None),
        *[(None, "one two three")] * 2,
    ]
    docs = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "hit_spans", "item_ids", "n_words"
    )
    benchmark_df = add_conflicting_columns(
        create_df(spark, BENCHMARK_SCHEMA, [(7, BENCHMARK_TEXT), (None, "Short item")])
    )
    cleaned_df = remove_contaminated_spans(docs, benchmark_df)
    filtered_df = drop_contaminated(docs, benchmark_df)
    assert collect_rows(cleaned_df, "doc_id", "text", "item_ids")[2:] == [
        (1, "Größe: ! And ().", ["7"]),
        (2, None, []),
    ]
    assert collect_rows(filtered_df, "doc_id", "hit_spans") == [
        (None, "hit_spans"),
        (None, "hit_spans"),
        (2, "hit_spans"),
    ]
    assert filtered_df.columns == docs.columns
    assert_conflicting_columns_preserved(cleaned_df)
    assert "Exchange" not in get_physical_plan(cleaned_df) + get_physical_plan(
        filtered_df
    )


def test_handles_empty_input(spark):
    docs = create_df(spark, DOCUMENT_SCHEMA, [(1, BENCHMARK_TEXT)])
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_TEXT)])
    assert drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, [])).count() == 1
    assert remove_contaminated_spans(
        create_df(spark, DOCUMENT_SCHEMA, []), benchmark_df
    ).isEmpty()
