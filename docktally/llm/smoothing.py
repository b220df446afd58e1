"""Good-Turing discounts and normalising weights for Katz backoff (Katz, 1987)."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_FALLBACK_DISCOUNT = 0.5


def good_turing_counts(count_of_counts: Mapping[int, int]) -> np.ndarray:
    """Return Good-Turing adjusted counts indexed by raw count, given the number of n-grams with each count.

    Duplicates in the corpus, or too little text, can produce invalid discounts. The discounting cutoff
    is then lowered, and as a last resort a count of 1 is adjusted to 0.5.
    """
    frequencies = np.array(
        [count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)],
        float,
    )
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if (
            not frequencies[1 : cutoff + 2].all()
            or (cutoff + 1) * frequencies[cutoff + 1] >= frequencies[1]
        ):
            continue
        counts = np.arange(1, cutoff + 1)
        correction = (cutoff + 1) * frequencies[cutoff + 1] / frequencies[1]
        adjusted = (
            (counts + 1) * frequencies[counts + 1] / frequencies[counts]
            - counts * correction
        ) / (1 - correction)
        if ((adjusted > 0) & (adjusted < counts)).all():
            return np.append(0.0, adjusted)
    return np.array([0.0, _FALLBACK_DISCOUNT])


def discount_mass(counts: np.ndarray, adjusted_counts: np.ndarray) -> np.ndarray:
    """Return the mass each count reserves for unseen events, given the output of ``good_turing_counts``."""
    return np.append(np.arange(len(adjusted_counts)) - adjusted_counts, 0.0)[
        np.minimum(counts, len(adjusted_counts))
    ]


def context_weights(
    total: np.ndarray, reserved_mass: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's denominator and the backoff weight that makes its probabilities sum to one.

    ``lower_mass`` is the lower-order probability of the words observed after this context. A context with
    no discounted counts would reserve no mass for unseen words, so it gets one pseudocount for them.
    """
    pseudocount = reserved_mass == 0
    return total + pseudocount, (reserved_mass + pseudocount) / (
        total + pseudocount
    ) / (1 - lower_mass)


def estimate_unseen_words(count_of_counts: Mapping[int, int]) -> float:
    """Return the Chao1 estimate of the number of unseen words, which share the reserved probability mass."""
    singletons = count_of_counts.get(1, 0)
    doubletons = count_of_counts.get(2, 0)
    return max(1.0, singletons * (singletons - 1) / (2 * (doubletons + 1)))
