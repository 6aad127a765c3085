"""Fit a noisy-OR model to bags of sentences using only bag-level labels (multiple-instance learning).

Each cue makes its sentence positive with its own probability, the cue's strength. A bag is positive if any of its
sentences is, or otherwise with a small leak probability that covers causes no cue explains. A sentence without cues is
never positive, so text length alone does not increase the score.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEPS = 20
# Fraction of one sentence's expected count subtracted from each cue per selection step, to prune weakly supported cues.
DISCOUNT = 0.75
# Negative occurrences added to every cue as smoothing, so rare cues cannot reach a probability of one.
NEGATIVE_PSEUDOCOUNT = 0.5
# Prior on the leak probability, as pseudocounts of positive bags and total bags.
PRIOR_LEAKS, PRIOR_BAGS = 0.1, 10


class Bags(NamedTuple):
    """Labelled bags as flat arrays that map each cue occurrence to its sentence and each sentence to its bag."""

    cue: np.ndarray
    sentence_of_cue: np.ndarray
    bag_of_sentence: np.ndarray
    is_positive: np.ndarray
    count: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "Bags":
        """Build from a table with columns ``bag`` (a list of cue ids per sentence), ``is_positive`` and ``count``."""
        bags = table["bag"].combine_chunks()
        sentences = bags.flatten()
        columns = (
            sentences.flatten(),
            pc.list_parent_indices(sentences),
            pc.list_parent_indices(bags),
        )
        return cls(
            *(
                column.to_numpy()
                for column in (*columns, table["is_positive"], table["count"])
            )
        )


def fit_noisy_or(bags: Bags, support: np.ndarray) -> tuple[np.ndarray, float]:
    """Estimate sparse cue strengths and the leak probability by expectation maximisation.

    Each step distributes responsibility for every positive bag among its cues, then sets each cue's strength to its
    expected count per occurrence. The first phase applies a discount to select cues; the second refits the selected
    cues without it. ``support`` is the number of independent positive sentences per cue, which keeps duplicates from
    diluting the discount.
    """
    bag_indices = bags.bag_of_sentence[bags.sentence_of_cue]

    def sum_by_cue(bag_values: np.ndarray) -> np.ndarray:
        return np.bincount(bags.cue, bag_values[bag_indices], len(support))

    positive_counts = bags.count * bags.is_positive
    occurrences = sum_by_cue(bags.count) + NEGATIVE_PSEUDOCOUNT
    strengths = 0.5 * _distinct_cue_mask(bags, len(support))
    leak = PRIOR_LEAKS / PRIOR_BAGS
    for discount in [DISCOUNT * sum_by_cue(positive_counts) / support] * STEPS + [
        0
    ] * STEPS:
        no_activation_prob = np.exp(
            np.bincount(bag_indices, np.log1p(-strengths)[bags.cue], len(bags.count))
        )
        bag_weights = positive_counts / (1 - (1 - leak) * no_activation_prob)
        strengths = (
            np.maximum(strengths * sum_by_cue(bag_weights) - discount, 0) / occurrences
        )
        leak = (leak * bag_weights.sum() + PRIOR_LEAKS) / (
            bags.count.sum() + PRIOR_BAGS
        )
    return strengths, float(leak)


def _distinct_cue_mask(bags: Bags, n_cues: int) -> np.ndarray:
    """Return a mask keeping the first of any cues found in exactly the same sentences, e.g. a word and its prefixes."""
    random_weights = np.random.default_rng(0).random(len(bags.bag_of_sentence))
    signatures = np.bincount(bags.cue, random_weights[bags.sentence_of_cue], n_cues)
    return np.isin(np.arange(n_cues), np.unique(signatures, return_index=True)[1])
