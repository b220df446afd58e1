"""Match text passages against licence templates by cosine similarity of sparse TF-IDF vectors.

A passage is a line, a paragraph, a block delimited by empty lines (such as a comment header), or a whole
licence file. Its terms are word unigrams and bigrams. An upper bound on the similarity to any template prunes
nearly all passages with no false negatives; only the remaining candidates are scored individually.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from docktally.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffers,
    combine_hashes,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from docktally.llm.license_templates import (
    RIGHTS_RESERVED,
    TAG,
    TEMPLATES,
    TITLE,
    UNKNOWN,
    Template,
)
from docktally.llm.text import (
    SLICE_BYTES,
    CharacterTable,
    decode_code_points,
    hash_ranges,
    is_utf8_start_byte,
)

# Minimum fraction of a template's squared weight that a passage must cover, for templates without required phrases.
MIN_COVERAGE = 0.8

_BLANK, _SYMBOL, _LETTER, _DIGIT = range(4)
_CHARACTER_CLASSES = CharacterTable(
    lambda c: (
        _LETTER if c.isalpha() else _DIGIT if c.isdigit() else int(not c.isspace())
    )
)
_LINE, _PARAGRAPH, _BLOCK = 1, 2, 3
_WORD_BOUNDARY = re.compile(rb"[a-z]\s")


class LicenseMatch(NamedTuple):
    """A detected licence and the cosine similarity of the matching passage."""

    license: str
    cosine: float | None


class _Words(NamedTuple):
    """Tokenized texts: word hashes, the largest passage level each word starts (``opens``), and text offsets."""

    hashes: np.ndarray
    opens: np.ndarray
    bounds: np.ndarray


class _TermVectors(NamedTuple):
    """Each passage's distinct terms, as indices into ``vocabulary``, with their sublinear term frequencies."""

    vocabulary: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray
    bounds: np.ndarray


def _tokenize_chunk(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, boundary level and byte offset of each word or number; 2.0 is normalized to 2."""
    code_points = decode_code_points(data)
    classes = _CHARACTER_CLASSES(code_points).astype(np.uint8)
    classes[1:-1][
        (code_points[1:-1] == ord("."))
        & (classes[:-2] == _DIGIT)
        & (classes[2:] == _DIGIT)
    ] = _DIGIT
    runs = run_offsets(classes)
    word_runs = np.flatnonzero(classes[runs[:-1]] >= _LETTER)
    byte_offsets = np.append(np.flatnonzero(is_utf8_start_byte(data)), len(data))
    starts = byte_offsets[runs[word_runs]]
    ends = byte_offsets[runs[word_runs + 1]]
    ends -= 2 * (
        (ends - starts > 2)
        & (data[ends - 2] == ord("."))
        & (data[ends - 1] == ord("0"))
    )

    # A line with no words ends a paragraph; a fully blank line (not even a comment marker) ends a block.
    newlines = np.flatnonzero(code_points == ord("\n"))
    next_word = np.searchsorted(runs[word_runs], newlines)
    levels = (
        np.bincount(next_word, minlength=len(word_runs) + 1)
        .clip(max=_PARAGRAPH)
        .astype(np.uint8)
    )
    levels[
        next_word[1:][
            np.diff(np.cumsum(classes != _BLANK, dtype=np.int32)[newlines]) == 0
        ]
    ] = _BLOCK
    return hash_ranges(data, starts, ends), levels[:-1], starts


def _split(texts: pa.Array) -> _Words:
    normalized = pc.replace_substring(pc.utf8_lower(texts), "licenc", "licens")
    empty_line, separator = (pa.scalar(value, texts.type) for value in ("\n\n", ""))
    data, byte_bounds = to_byte_buffers(
        pc.binary_join_element_wise(empty_line, normalized, separator)
    )
    chunks, start = [], 0
    while start < len(data):
        boundary = _WORD_BOUNDARY.search(data, start + SLICE_BYTES)
        stop = boundary.start() + 1 if boundary else len(data)
        hashes, levels, offsets = _tokenize_chunk(data[start:stop])
        chunks.append((hashes, levels, start + offsets))
        start = stop
    hashes, levels, offsets = map(np.concatenate, zip(*chunks))
    return _Words(hashes, levels, np.searchsorted(offsets, byte_bounds))


def _vectorize_ranges(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> _TermVectors:
    """Build a term frequency vector for each range of words."""
    words = hashes[concat_ranges(starts, stops - starts)]
    passage_ids = parent_indices(sizes_to_offsets(stops - starts))
    same_passage = passage_ids[1:] == passage_ids[:-1]
    keys, vocabulary = pd.factorize(
        np.concatenate([words, combine_hashes([words[:-1], words[1:]])[same_passage]])
    )
    keys |= np.concatenate([passage_ids, passage_ids[1:][same_passage]]) << 32
    keys.sort()
    runs = run_offsets(keys)
    unique_keys = keys[runs[:-1]]
    bounds = np.searchsorted(unique_keys, np.arange(len(starts) + 1) << 32)
    return _TermVectors(
        vocabulary, unique_keys & 0xFFFFFFFF, 1 + np.log(np.diff(runs)), bounds
    )


def _vectorize_texts(texts: Iterable[str]) -> _TermVectors:
    words = _split(pa.array(texts, pa.string()))
    return _vectorize_ranges(words.hashes, words.bounds[:-1], words.bounds[1:])


def _iter_passage_ranges(
    words: _Words, is_license_file: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word ranges at each passage level, skipping ranges already yielded at a finer level."""
    prev_edges = np.empty(0, np.int64)
    for level in (_LINE, _PARAGRAPH, _BLOCK):
        edges = np.append(np.flatnonzero(words.opens >= level), len(words.opens))
        is_new = np.diff(np.searchsorted(prev_edges, edges)) != 1
        yield edges[:-1][is_new], edges[1:][is_new]
        prev_edges = edges
    is_new = is_license_file & (np.diff(np.searchsorted(prev_edges, words.bounds)) > 1)
    yield words.bounds[:-1][is_new], words.bounds[1:][is_new]


class TemplateIndex:
    """An inverted index of L2-normalized TF-IDF vectors, built from templates or (licence, text) pairs.

    The index is serialized with each task. Out-of-vocabulary terms, such as an author's name or the name of
    another licence, get the IDF of the rarest term.
    """

    def __init__(
        self,
        templates: Iterable[Template | tuple[str, str]] = TEMPLATES,
        min_cosine: float = 0.5,
    ):
        self.templates = [Template(*template) for template in templates]
        if not self.templates or min_cosine <= 0:
            raise ValueError(
                "matching needs at least one template, and a cosine above 0"
            )
        self._needed = np.array(
            [template.min_cosine or min_cosine for template in self.templates]
        )
        self._marks = [
            _vectorize_texts(t.marks).vocabulary if t.marks else None
            for t in self.templates
        ]

        vectors = _vectorize_texts(template.text for template in self.templates)
        self._vocabulary = pd.Index(vectors.vocabulary)
        # Reserve a final entry for out-of-vocabulary terms, which lookups map to index -1.
        self._n_holders = np.bincount(
            vectors.terms, minlength=len(self._vocabulary) + 1
        )
        self._idf = 1 + np.log(
            (1 + len(self.templates)) / (1 + self._n_holders.clip(min=1))
        )
        template_ids = parent_indices(vectors.bounds)
        weights = vectors.frequencies * self._idf[vectors.terms]
        weights /= np.sqrt(segment_sums(weights**2, vectors.bounds))[template_ids]
        term_order = np.argsort(vectors.terms)
        self._holders = template_ids[term_order]
        self._weights = weights[term_order]
        self._first = sizes_to_offsets(self._n_holders)
        self._reach = np.zeros(len(self._idf))
        np.maximum.at(self._reach, vectors.terms, weights / self._needed[template_ids])

    def cosines(self, passage: str) -> np.ndarray:
        """Return the cosine similarity between a passage and each template."""
        terms, weights = self._weighted(_vectorize_texts([passage]))
        return self._compare(terms, weights)[0]

    def licenses(
        self, texts: pa.Array, is_license_file: np.ndarray
    ) -> list[LicenseMatch | None]:
        """Return the licence declared in each text. Licence files with no match get ``UNKNOWN``.

        For licence files, a whole-text match takes precedence, then the earliest match, because licences
        often mention other licences later on. For other files, an SPDX tag takes precedence, then the most
        similar match. Ties are broken by licence name.
        """
        words, best_by_text = _split(texts), {}
        for starts, stops in _iter_passage_ranges(words, is_license_file):
            for passage_idx, template, cosine in self._matches(
                _vectorize_ranges(words.hashes, starts, stops)
            ):
                start = starts[passage_idx]
                stop = stops[passage_idx]
                text_idx = np.searchsorted(words.bounds, start, "right") - 1
                # Short templates match on a few words, which could occur anywhere in a multi-block passage.
                is_short = bool(template.marks or template.min_cosine)
                if is_short and _BLOCK in words.opens[start + 1 : stop]:
                    continue
                is_rights_reserved = template.license == RIGHTS_RESERVED
                is_unknown = template.license == UNKNOWN
                if is_license_file[text_idx] and is_unknown:
                    # Rank an unknown licence after any licence recognized within the same passage.
                    priority = stop - 1
                elif is_license_file[text_idx]:
                    is_whole_text = (
                        stop - start
                        == words.bounds[text_idx + 1] - words.bounds[text_idx]
                    )
                    priority = -1 if is_whole_text and not is_short else start
                elif template.kind == TITLE:
                    continue
                else:
                    priority = -1 if template.kind == TAG else 0
                rank = (
                    is_rights_reserved,
                    priority,
                    is_unknown,
                    -cosine,
                    LicenseMatch(template.license, cosine),
                )
                best_by_text[text_idx] = min(best_by_text.get(text_idx, rank), rank)
        defaults = (
            LicenseMatch(UNKNOWN, None) if is_license else None
            for is_license in is_license_file
        )
        return [
            best_by_text[text_idx][-1] if text_idx in best_by_text else default
            for text_idx, default in enumerate(defaults)
        ]

    def _weighted(self, vectors: _TermVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return the passages' term ids in the index vocabulary and their L2-normalized TF-IDF weights."""
        terms = self._vocabulary.get_indexer(vectors.vocabulary)[vectors.terms]
        weights = vectors.frequencies * self._idf[terms]
        return terms, weights / np.repeat(
            np.sqrt(segment_sums(weights**2, vectors.bounds)), np.diff(vectors.bounds)
        )

    def _compare(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one passage's cosine similarity to each template and its coverage of each template."""
        postings = concat_ranges(self._first[terms], self._n_holders[terms])
        template_ids = self._holders[postings]
        template_weights = self._weights[postings]
        products = (
            template_weights * np.repeat(weights, self._n_holders[terms]),
            template_weights**2,
        )
        return tuple(
            np.bincount(template_ids, product, len(self.templates)).round(6)
            for product in products
        )

    def _matches(self, vectors: _TermVectors) -> Iterator[tuple[int, Template, float]]:
        """Yield (passage index, template, cosine) for similar pairs that pass the required-term or coverage check."""
        terms, weights = self._weighted(vectors)
        is_candidate = (
            segment_sums(weights * self._reach[terms], vectors.bounds).round(3) >= 1
        )
        for passage_idx in np.flatnonzero(is_candidate).tolist():
            span = slice(*vectors.bounds[passage_idx : passage_idx + 2])
            cosines, coverage = self._compare(terms[span], weights[span])
            for template_idx in np.flatnonzero(cosines >= self._needed).tolist():
                required_terms, passage_terms = (
                    self._marks[template_idx],
                    vectors.vocabulary[vectors.terms[span]],
                )
                if (
                    coverage[template_idx] >= MIN_COVERAGE
                    if required_terms is None
                    else all(term in passage_terms for term in required_terms)
                ):
                    yield passage_idx, self.templates[template_idx], float(
                        cosines[template_idx]
                    )
