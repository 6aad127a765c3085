import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.support import create_df, collect_rows, collect_values
from tillhouse.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COPYRIGHT_NOTICE = "All rights reserved."
# Document IDs of the injected test cases. All other documents are clean.
TOXIC = set(range(0, 120, 10))
ONLY_NOTICE = 201
COPIES = {202, 203}
LEAKED = 204
WORDLESS = (205, 206)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus and return its directory. The invented word "gnarf" marks a document as toxic."""
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = random_text(rng, 15)
    texts = {
        doc_id: f"{random_text(rng, 40)}.{' Gnarf!' * (doc_id in TOXIC)}\n{COPYRIGHT_NOTICE}"
        for doc_id in range(120)
    }
    texts |= {
        201: COPYRIGHT_NOTICE,
        202: texts[1],
        203: texts[2].removesuffix(COPYRIGHT_NOTICE).replace(" ", "  "),
    }
    texts |= {
        204: f"{random_text(rng, 30)} {benchmark_text}",
        205: None,
        206: "",
        207: random_text(rng, 50_000),
    }
    rows = [
        (doc_id, text, None, f"site{doc_id % 13}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": create_df(
            spark,
            DOCUMENT_SCHEMA,
            [*rows, rows[3], (208, random_text(rng, 20), "en", None, None)],
        ),
        "labels": create_df(
            spark,
            "doc_id long, toxic int",
            [(doc_id, int(doc_id in TOXIC)) for doc_id in range(100)],
        ),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, benchmark_text)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus):
    docs = add_conflicting_columns(
        spark.read.parquet(f"{corpus}/documents.parquet"),
        "score",
        "n_removed_lines",
        "hit_spans",
    )
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, corpus))
        assert filtered_df.dtypes == docs.dtypes
        removed_ids.append(
            set(collect_values(docs, "doc_id"))
            - set(collect_values(filtered_df, "doc_id"))
        )
        docs = filtered_df
    assert removed_ids == [TOXIC, {ONLY_NOTICE}, COPIES | {WORDLESS[1]}, {LEAKED}]
    assert collect_values(docs, "doc_id").count(3) == 1
    for text, n_chars in collect_rows(docs.filter("doc_id < 200"), "text", "n_chars"):
        assert (COPYRIGHT_NOTICE in text, n_chars) == (False, len(text))
    assert_conflicting_columns_preserved(corpus_pipeline.mix(spark, docs, corpus))


def test_full_pipeline_mixes_only_documents_that_pass_filters(spark, corpus):
    mixed_df = corpus_pipeline.run(spark, corpus)
    assert mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert not set(collect_values(mixed_df, "doc_id")) & {
        *TOXIC,
        ONLY_NOTICE,
        *COPIES,
        LEAKED,
    }
    assert set(collect_values(mixed_df, "copy")) == {0, 1, 2}


def test_keeps_one_copy_of_article_syndicated_across_all_sources(spark, corpus):
    article = random_text(random.Random(1), 60)
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, article, "en", f"site{doc_id}", len(article))
            for doc_id in range(12)
        ],
    )
    assert collect_rows(
        corpus_pipeline.deduplicate_lines(spark, docs, corpus), "doc_id", "text"
    ) == [(0, article)]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, corpus, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, create_df(spark, DOCUMENT_SCHEMA, []), corpus
    ).isEmpty()
