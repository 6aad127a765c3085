"""Validate the corpus queries on sample tables against reference SQL, brute-force results or held-out labels."""

import hashlib
import html
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.test_repeats import brute_force_remove_repeats
from tests.llm.test_simhash import plain_fingerprint, brute_force_groups
from tests.support import assert_matches_sql, database, collect_rows
from tillhouse.llm import queries, queries_sql


@pytest.fixture(scope="module")
def corpus(data_root):
    return data_root / "sf0.001"


def query_as_dict(data_dir, sql: str) -> dict:
    return dict(database(data_dir).cursor().sql(sql).fetchall())


@pytest.mark.parametrize(
    "name", ["similar_embeddings", "texts_without_boilerplate", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, corpus, name):
    assert_matches_sql(
        getattr(queries, name)(spark, str(corpus)),
        getattr(queries_sql, name.upper()),
        corpus,
    )


def test_simhash_groups(spark, corpus):
    texts = query_as_dict(corpus, "SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, f"{plain_fingerprint(texts[doc_id]):016x}", group_id)
        for doc_id, group_id in brute_force_groups(texts).items()
    ]
    assert collect_rows(queries.simhash_groups(spark, str(corpus))) == sorted(expected)


def test_repeated_passages(spark, corpus):
    texts = query_as_dict(corpus, "SELECT doc_id, text FROM documents")
    expected = []
    for doc_id, (spans, kept_bytes) in brute_force_remove_repeats(texts, 100).items():
        n_bytes = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert collect_rows(queries.repeated_passages(spark, str(corpus))) == expected


def test_page_texts_extracts_article_text(spark, data_root):
    data_dir = data_root / "sf0.1"
    pages = query_as_dict(data_dir, "SELECT page_id, html FROM pages")
    actual = collect_rows(queries.page_texts(spark, str(data_dir)))
    assert len(actual) == len(pages)
    for page_id, _, text, n_chars in actual:
        article = re.search("<article>(.*)</article>", pages[page_id], re.DOTALL)[1]
        assert (text, n_chars) == (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split()),
            len(text),
        )


def test_source_mix_allocates_corpus_size_across_sources(spark, data_root):
    rows = queries.source_mix(spark, str(data_root / "sf0.1")).collect()
    target_sizes = {row.source: row.target for row in rows}
    sampled_sizes = Counter()
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_sizes[row.source] += row.taken
    assert sum(target_sizes.values()) == pytest.approx(sum(row.size for row in rows))
    assert sampled_sizes == pytest.approx(target_sizes, rel=0.25)


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = query_as_dict(data_dir, "SELECT doc_id, toxic FROM labels")
    scores_df = queries.toxicity_scores(spark, str(data_dir))
    rows = [row for row in scores_df.collect() if row.held_out and row.doc_id in labels]
    is_toxic, predicted = np.array(
        [(labels[row.doc_id], row.predicted) for row in rows], bool
    ).T
    assert predicted[is_toxic].mean() > 0.85
    assert predicted[~is_toxic].mean() < 0.01
