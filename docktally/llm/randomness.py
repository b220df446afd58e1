"""Statistical tests of whether a string could have been sampled uniformly at random from its alphabet."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from statistics import fmean, pvariance
from string import ascii_lowercase, ascii_uppercase, digits

# Common key encodings and their character classes, in ascending order of alphabet size.
ENCODINGS = (
    ("decimal", (digits,)),
    ("hex", (digits, "abcdef")),
    ("hex", (digits, "ABCDEF")),
    ("base32", (ascii_uppercase, "234567")),
    ("base32", (ascii_lowercase, "234567")),
    ("base36", (digits, ascii_uppercase)),
    ("base36", (digits, ascii_lowercase)),
    ("base62", (ascii_uppercase, ascii_lowercase, digits)),
    ("base64", (ascii_uppercase, ascii_lowercase, digits, "+/")),
    ("base64url", (ascii_uppercase, ascii_lowercase, digits, "-_")),
)

# The twelve letters that make up most English text and source code identifiers.
_COMMON_LETTERS = "etaoinsrldcm"


@dataclass(frozen=True)
class RandomnessResult:
    """A string's encoding, and the p-value of the hypothesis that it is random in that encoding."""

    encoding: str
    p_value: float


def infer_encoding(token: str) -> tuple[str, tuple[str, ...]] | None:
    """Return the smallest encoding that contains every character of the token, or None.

    Alphabetic tokens are treated as base62, so ordinary words fail the tests for lacking digits or mixed case.
    """
    required_chars = set(token) | (set("zZ") if token.isalpha() else set())
    return next(
        (
            encoding
            for encoding in ENCODINGS
            if required_chars <= set("".join(encoding[1]))
        ),
        None,
    )


def _normal_upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def chi_squared_tail(statistic: float, dof: float) -> float:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    z = (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
    return _normal_upper_tail(z)


def _two_sided_p_value(z: float) -> float:
    return 2 * _normal_upper_tail(abs(z))


def symbol_uniformity(values: list[int], size: int) -> float:
    """Return the p-value of Pearson's chi-squared test that all symbols are equally likely."""
    statistic = size * sum(count * count for count in Counter(values).values()) / len(
        values
    ) - len(values)
    return chi_squared_tail(statistic, size - 1)


def class_uniformity_p_value(token: str, classes: tuple[str, ...]) -> float:
    """Run Pearson's test on character classes, which retains power on strings shorter than the alphabet."""
    expected_per_symbol = len(token) / sum(map(len, classes))
    statistic = sum(
        (
            sum(character in char_class for character in token)
            - expected_per_symbol * len(char_class)
        )
        ** 2
        / (expected_per_symbol * len(char_class))
        for char_class in classes
    )
    return chi_squared_tail(statistic, len(classes) - 1)


def _word_likeness(symbol: str) -> int:
    return symbol.isalpha() + symbol.islower() + (symbol.lower() in _COMMON_LETTERS)


@cache
def _word_likeness_moments(alphabet: str) -> tuple[float, float]:
    scores = list(map(_word_likeness, alphabet))
    return fmean(scores), pvariance(scores)


def letter_uniformity_p_value(token: str, alphabet: str) -> float:
    """Test for the bias of ordinary words towards letters, lowercase and common letters."""
    mean, variance = _word_likeness_moments(alphabet)
    return _normal_upper_tail(
        (sum(map(_word_likeness, token)) - mean * len(token))
        / math.sqrt(variance * len(token))
    )


def case_runs_p_value(token: str, alphabet: str) -> float:
    """Test for an excess of adjacent lowercase pairs, which words show however they are concatenated."""
    p_lower = sum(map(str.islower, alphabet)) / len(alphabet)
    n_pairs = len(token) - 1
    p_both_lower = p_lower * p_lower
    excess = (
        sum(a.islower() and b.islower() for a, b in pairwise(token))
        - p_both_lower * n_pairs
    )
    variance = n_pairs * p_both_lower * (1 - p_both_lower) + 2 * (
        n_pairs - 1
    ) * p_both_lower * (p_lower - p_both_lower)
    return _normal_upper_tail((excess - 1) / math.sqrt(variance))


def runs(values: list[int], size: int) -> float:
    """Return the runs test p-value. In a random string, half of the adjacent pairs cross the alphabet's midpoint."""
    crossings = sum((2 * a < size) != (2 * b < size) for a, b in pairwise(values))
    n_pairs = len(values) - 1
    return _two_sided_p_value((2 * crossings - n_pairs) / math.sqrt(n_pairs))


def serial_correlation(values: list[int], size: int) -> float:
    """Return the p-value of a lag-1 autocorrelation test on the symbols' alphabet indices."""
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    lagged_product_sum = sum((a - mean) * (b - mean) for a, b in pairwise(values))
    return _two_sided_p_value(
        lagged_product_sum / variance / math.sqrt(len(values) - 1)
    )


def run_randomness_tests(token: str) -> RandomnessResult | None:
    """Run all tests in the token's inferred encoding and combine the p-values with Simes's method.

    Return None if no encoding matches. Uniformity is also tested on the differences between
    adjacent symbols, which detects counting sequences.
    """
    if not (encoding := infer_encoding(token)):
        return None
    name, classes = encoding
    alphabet = "".join(classes)
    size = len(alphabet)
    values = [alphabet.index(character) for character in token]
    p_values = [
        test(values, size) for test in (symbol_uniformity, runs, serial_correlation)
    ]
    p_values.append(
        symbol_uniformity([(b - a) % size for a, b in pairwise(values)], size)
    )
    if len(classes) > 1:
        p_values += [
            class_uniformity_p_value(token, classes),
            letter_uniformity_p_value(token, alphabet),
        ]
    if ascii_lowercase in classes and ascii_uppercase in classes:
        p_values.append(case_runs_p_value(token, alphabet))
    return RandomnessResult(
        name,
        min(p * len(p_values) / rank for rank, p in enumerate(sorted(p_values), 1)),
    )
