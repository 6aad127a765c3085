"""Toxicity detection with multiple-instance learning: learn sentence-level scores from document-level labels.

A document is toxic if at least one of its sentences is, so one insult counts as much in a long text as in a short one.
Sentences are scored on word and word-prefix features (cues). There is no built-in lexicon: Spark selects candidate
features from the labelled documents, and a noisy-OR fit keeps those that explain the labels.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import make_rowwise_arrow_udf, expand_struct
from tillhouse.llm.noisy_or import Bags, fit_noisy_or
from tillhouse.sources.scratch import materialize, materialize_measured

# Matches a sentence and its closing punctuation, never across a line break. Behaves the same in Python and Spark.
SENTENCE = re.compile("[^.!?。！？\n]+[.!?。！？]*")
WORD = re.compile(r"\w+")
STEM_LENGTHS = (4, 5, 6, 7)
# Minimum ratio of a candidate feature's frequency in toxic documents to its frequency in other documents.
MIN_ENRICHMENT = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights (``abcd*`` denotes a word prefix) and the leak, the score of a text that matches no feature."""

    strengths: Mapping[str, float]
    leak: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 4_000,
) -> ToxicityModel:
    """Train a model on the ``text`` of ``docs`` and the ``toxic`` flag (0 or 1) of ``labels``, joined on ``doc_id``.

    Training samples at most ``max_examples`` labelled documents by id hash and encodes them as indices of the top
    ``max_features`` candidate features. Scores depend only on the text.

    Null ids, texts and labels are ignored. Identical texts are deduplicated into one example, which is toxic if any of
    its labels is. Without toxic examples the model has no features and flags nothing.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    candidates = _select_candidate_features(examples, max_features)
    feature_ids = _index_by_prefix(
        {feature: index for index, feature in enumerate(candidates)}
    )
    bag_udf = make_rowwise_arrow_udf(
        lambda text: sorted(
            ids for _, ids in _match_sentence_features(text, feature_ids)
        ),
        "array<array<int>>",
    )
    bags = (
        examples.select(bag_udf("text").alias("bag"), "is_positive")
        .groupBy("bag", "is_positive")
        .count()
    )
    sorted_bags = (
        bags.withColumn("order", F.xxhash64("bag", "is_positive"))
        .toArrow()
        .sort_by("order")
    )
    strengths, leak = fit_noisy_or(
        Bags.from_table(sorted_bags), np.array([*candidates.values()])
    )
    return ToxicityModel(
        {
            feature: strength
            for feature, strength in zip(candidates, strengths.tolist())
            if strength
        },
        leak,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.2
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1 and the ``offending`` sentences for each ``text``.

    Offending sentences score at least ``min_sentence_score``. Each has ``start`` and ``end`` offsets in code points
    and its own ``score``. A null or empty text scores the model's leak. All rows are returned, including duplicates,
    and existing columns are preserved unless they share a name with an output column.
    """
    score_fn = partial(
        _score_text,
        strengths=_index_by_prefix(model.strengths),
        leak=model.leak,
        least=min_sentence_score,
    )
    result_type = (
        "score double, offending array<struct<start: long, end: long, score: double>>"
    )
    return expand_struct(
        docs, make_rowwise_arrow_udf(score_fn, result_type)(_sanitize_text())
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, with their original columns."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return (
        score_toxicity(packed, model).filter(F.col("score") < threshold).select("row.*")
    )


def _sanitize_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.dropna(subset=["doc_id", "toxic"])
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("is_positive")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    # Broadcast the sample (at most ``max_examples`` ids) so the corpus is scanned but not shuffled.
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return materialize(
        texts.groupBy(_sanitize_text().alias("text")).agg(
            F.bool_or("is_positive").alias("is_positive")
        )
    )


def _select_candidate_features(
    examples: DataFrame, max_features: int
) -> dict[str, float]:
    """Return the support of the features most enriched in suspect sentences, i.e. those found only in toxic documents.

    Sentence counts are log-scaled so that near-duplicates of a toxic text do not promote all of its words. Ties are
    broken in favour of the more specific feature.
    """
    sentence = F.explode(
        F.regexp_extract_all("text", F.lit(SENTENCE.pattern), 0)
    ).alias("sentence")
    weight = 1 + F.log(F.count("*"))
    is_suspect = F.bool_and("is_positive")
    sentence_weights = (
        examples.select(sentence, "is_positive")
        .groupBy("sentence")
        .agg(
            F.when(is_suspect, weight)
            .otherwise(0)
            .cast("decimal(4,2)")
            .alias("suspect"),
            F.when(~is_suspect, weight)
            .otherwise(0)
            .cast("decimal(4,2)")
            .alias("clean"),
        )
    )
    totals = [
        F.coalesce(F.sum(name).cast("double"), F.lit(0.0)).alias(name)
        for name in ("suspect", "clean")
    ]
    sentences, (total_suspect, total_clean) = materialize_measured(
        sentence_weights, F.array(*totals)
    )
    features_udf = make_rowwise_arrow_udf(
        lambda text: list(_extract_features(WORD.findall(text.lower()))),
        "array<string>",
    )
    occurrences = sentences.withColumn("cues", features_udf("sentence")).withColumn(
        "cue", F.explode("cues")
    )

    suspect, clean = F.col("suspect"), F.col("clean")
    enrichment = (suspect / (total_suspect + 1)) / ((clean + 0.5) / (total_clean + 1))
    is_candidate = (suspect >= 2) & ((enrichment >= MIN_ENRICHMENT) | (clean == 0))
    candidates = occurrences.groupBy("cue").agg(*totals).filter(is_candidate)
    tie_breakers = F.col("cue").endswith("*"), F.desc("cue")
    top_features = candidates.orderBy(
        F.desc(suspect * F.log1p(enrichment)), *tie_breakers
    ).limit(max_features)
    return dict(top_features.select("cue", "suspect").collect())


def _extract_features(words: list[str]) -> set[str]:
    return {
        *words,
        *(
            f"{word[:length]}*"
            for word in words
            for length in STEM_LENGTHS
            if length <= len(word)
        ),
    }


def _index_by_prefix(values: Mapping[str, float]) -> dict[str, dict[str, float]]:
    """Index features by prefix so that nearly all words can be skipped after a single lookup."""
    prefix_index: dict[str, dict[str, float]] = {}
    for feature, value in values.items():
        prefix_index.setdefault(feature[: STEM_LENGTHS[0]], {})[feature] = value
    return prefix_index


def _match_sentence_features(
    text: str, prefix_index: dict[str, dict[str, float]]
) -> Iterator[tuple[re.Match, list[float]]]:
    """Yield each sentence that contains indexed features, along with the sorted values of those features."""
    prefix_length = STEM_LENGTHS[0]
    for sentence in SENTENCE.finditer(text):
        if words := [
            word
            for word in WORD.findall(sentence[0].lower())
            if word[:prefix_length] in prefix_index
        ]:
            values = (
                prefix_index[feature[:prefix_length]].get(feature)
                for feature in _extract_features(words)
            )
            if matched_values := sorted(value for value in values if value is not None):
                yield sentence, matched_values


def _noisy_or(probabilities: Iterable[float]) -> float:
    return 1 - math.prod(1 - probability for probability in probabilities)


def _score_text(
    text: str, strengths: dict[str, dict[str, float]], leak: float, least: float
) -> dict:
    scored = [
        (sentence, _noisy_or(weights))
        for sentence, weights in _match_sentence_features(text, strengths)
    ]
    return {
        "score": _noisy_or([leak, *(score for _, score in scored)]),
        "offending": [
            (sentence.end() - len(sentence[0].lstrip()), sentence.end(), score)
            for sentence, score in scored
            if score >= least
        ],
    }
