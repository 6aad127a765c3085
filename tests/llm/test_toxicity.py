import random

import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_rows, collect_values
from tillhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic terms: three whole words and a stem that takes any suffix.
INSULTS = ["gnarf", "zib", "wuxel"]
RUDE_STEM = "splork"


def random_sentences(rng: random.Random, count: int) -> list[str]:
    return [
        random_text(rng, rng.randint(3, 12)).capitalize() + rng.choice(".!?")
        for _ in range(count)
    ]


def make_document(rng: random.Random, is_toxic: bool) -> tuple[str, str | None]:
    """Return a random document and its single toxic sentence (None for a non-toxic document)."""
    sentences = random_sentences(rng, rng.randint(1, 25))
    toxic_sentence = None
    if is_toxic:
        toxic_sentence = f"{random_text(rng, 3)} {rng.choice([*INSULTS, RUDE_STEM + random_text(rng, 1)]).title()}, {random_text(rng, 2)}!"
        sentences.insert(rng.randint(0, len(sentences)), toxic_sentence)
    return " ".join(sentences), toxic_sentence


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(0)
    texts = [make_document(rng, doc_id % 6 == 0)[0] for doc_id in range(600)]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]
    # Near-duplicates of one toxic document must not cause its benign words to be learned as toxic.
    labels += [(doc_id, 1) for doc_id in range(600, 800)]
    texts += [f"{texts[6]} {random_text(rng, 1)}" for _ in range(200)]
    docs_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [*enumerate(texts), (900, None), (901, ""), (None, "gnarf"), (1, texts[1])],
    )
    edge_case_labels = [(900, 1), (901, 0), (None, 0), (2, None), (0, 1), (999, 1)]
    return train_toxicity(
        add_conflicting_columns(docs_df, "toxic"),
        add_conflicting_columns(
            create_df(spark, LABEL_SCHEMA, labels + edge_case_labels), "text"
        ),
    )


def test_classifies_unseen_documents_and_locates_toxic_sentence(spark, model):
    rng = random.Random(1)
    unseen_docs = [make_document(rng, doc_id % 2 == 0) for doc_id in range(300)]
    docs_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text) for doc_id, (text, _) in enumerate(unseen_docs)],
    )
    for row in score_toxicity(docs_df, model).collect():
        toxic_sentence = unseen_docs[row.doc_id][1]
        assert (row.score >= 0.5) == bool(toxic_sentence)
        assert [row.text[span.start : span.end] for span in row.offending] == [
            toxic_sentence
        ] * bool(toxic_sentence)


def test_classifies_long_documents_correctly(spark, model):
    long_text = " ".join(random_sentences(random.Random(2), 20_000))
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [(1, long_text), (2, f"{long_text} You gnarf")]
    )
    assert collect_values(drop_toxic(docs_df, model), "doc_id") == [1]


def test_sentence_scores_combine_by_noisy_or(spark):
    fixed_model = ToxicityModel({"zib": 0.5, "splo*": 0.5}, leak=0.2)
    docs_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "Zibs"), (2, "zib zib"), (3, "Zib.\nFine. Splorky")],
    )
    assert collect_values(
        score_toxicity(docs_df, fixed_model), "score"
    ) == pytest.approx([0.2, 0.6, 0.8])


def test_scores_edge_case_rows_without_shuffle(spark, model):
    docs_df = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [(1, None), (2, ""), *[(None, "...")] * 2]),
        "score",
        "offending",
    )
    scored_df = score_toxicity(docs_df, model)
    filtered_df = drop_toxic(docs_df, model)
    assert collect_values(scored_df, "score") == pytest.approx([model.leak] * 4)
    assert_conflicting_columns_preserved(scored_df)
    assert collect_rows(filtered_df) == collect_rows(docs_df)
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_df = create_df(spark, DOCUMENT_SCHEMA, [])
    empty_model = train_toxicity(empty_df, create_df(spark, LABEL_SCHEMA, []))
    assert (
        drop_toxic(
            create_df(spark, DOCUMENT_SCHEMA, [(1, "gnarf")]), empty_model
        ).count()
        == 1
    )
    assert score_toxicity(empty_df, empty_model).isEmpty()
