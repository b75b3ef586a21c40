"""Detect licenses using a positional inverted index of the templates' rarest words.

A first pass computes the document frequency of each template word. The index then maps the words
with the highest inverse document frequency (IDF) to their templates and positions. When a document
contains one of these anchor words, each posting aligns its template with the text. The remaining
template words are compared at their relative positions, and the key phrases are verified. Every
anchor belongs to a required key phrase, so looking up only rare words introduces no false
negatives. No text is shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from lendflow.llm.corpus import select_texts
from lendflow.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from lendflow.llm.words import (
    ASCII_PUNCTUATION,
    Words,
    build_list_array,
    chunk_text_batches,
)

_MATCH_SCHEMA = "struct<label string, first_word long, last_word long, score double>"
_OOV_WORD_ID = -1
_HIT_BATCH_SIZE = 10_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
    min_score: float = 0.6,
    max_shift: int = 2,
) -> DataFrame:
    """Return ``doc_id, n_words, matches`` for each input row. Ids are passed through unchanged.

    Text is tokenized on ASCII punctuation and whitespace, with A-Z lowercased and zero-based word
    positions. A match has its template's ``label``, the ``first_word`` and ``last_word`` of its key
    phrases, and a ``score``: the IDF-weighted fraction of template words found within ``max_shift``
    words of their expected position. All matches that reach ``min_score`` are listed in text order.
    """
    texts = select_texts(docs)
    vocabulary = _split([template.wording for template in templates]).values.unique()
    index = LicenseIndex(templates, vocabulary, compute_idf(texts, vocabulary))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words = Words.split(chunk["text"], ASCII_PUNCTUATION)
            matches = index.matches(words, min_score, max_shift)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_words": words.counts, "matches": matches}
            )

    return texts.mapInArrow(
        scan_batches, f"doc_id long, n_words long, matches array<{_MATCH_SCHEMA}>"
    )


def compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each word in ``vocabulary`` over all documents."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(
            vocab_size + 1, np.int64
        )  # The last entry counts all documents.
        for chunk in chunk_text_batches(batches):
            words = Words.split(chunk["text"], ASCII_PUNCTUATION)
            ids = _encode_words(words, vocabulary)
            positions = np.flatnonzero(ids != _OOV_WORD_ID)
            doc_word_ids = (
                np.unique(words.text_of(positions) * vocab_size + ids[positions])
                % vocab_size
            )
            doc_freqs += np.append(
                np.bincount(doc_word_ids, minlength=vocab_size), len(chunk)
            )
        yield pa.record_batch(
            {"word": np.arange(vocab_size + 1), "documents": doc_freqs}
        )

    totals = (
        texts.mapInArrow(count_doc_freqs, "word long, documents long")
        .groupBy("word")
        .sum("documents")
    )
    doc_freqs = np.zeros(vocab_size + 1)
    for word_id, total in totals.collect():
        doc_freqs[word_id] = total
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


@dataclass(frozen=True)
class _Posting:
    """An index entry for a template, keyed by the word at position ``anchor``."""

    label: str
    words: np.ndarray
    weights: np.ndarray
    key_phrases: list[tuple[int, int]]
    anchor: int

    def verify(
        self, context: np.ndarray, max_shift: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score the context window around each anchor hit, returning 0 if a key phrase is missing.

        Also returns the offsets of the first and last key phrase words, relative to each hit.
        """
        shifts = np.array(sorted(range(-max_shift, max_shift + 1), key=abs))
        aligned = sliding_window_view(context, len(self.words), axis=1)[
            :, shifts + max_shift
        ]
        is_word_match = aligned == self.words
        score = 1 - (~is_word_match.any(axis=1) * self.weights).sum(axis=1)
        first_offsets, last_offsets = [], []
        for start, end in self.key_phrases:
            is_phrase_match = is_word_match[:, :, start:end].all(axis=2)
            if start <= self.anchor < end:
                is_phrase_match = is_phrase_match[
                    :, :1
                ]  # Require zero shift to avoid duplicates.
            score *= is_phrase_match.any(axis=1)
            offset = shifts[is_phrase_match.argmax(axis=1)] - self.anchor
            first_offsets.append(start + offset)
            last_offsets.append(end - 1 + offset)
        return score, np.min(first_offsets, axis=0), np.max(last_offsets, axis=0)


class LicenseIndex:
    """An inverted index of templates, keyed by the highest-IDF word in their key phrases."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        vocabulary: pa.Array,
        idf: np.ndarray,
    ):
        self.vocabulary = vocabulary
        self.postings: dict[int, list[_Posting]] = defaultdict(list)
        for template in templates:
            segments = _split(re.split(r"[\[\]]", template.wording))
            word_ids = _encode_words(segments, vocabulary)
            key_phrases = list(pairwise(segments.bounds))[1::2]
            if not key_phrases or any(start == end for start, end in key_phrases):
                raise ValueError(
                    f"the template {template.label!r} needs a key phrase in brackets"
                )
            phrase_positions = np.concatenate(
                [np.arange(start, end) for start, end in key_phrases]
            )
            anchor = phrase_positions[idf[word_ids[phrase_positions]].argmax()]
            weights = idf[word_ids] / idf[word_ids].sum()
            posting = _Posting(template.label, word_ids, weights, key_phrases, anchor)
            self.postings[word_ids[anchor]].append(posting)

    def matches(self, words: Words, min_score: float, max_shift: int) -> pa.ListArray:
        """Return the list of license matches for each text."""
        results = sorted(self._search(words, min_score, max_shift))
        starts, ends, labels, scores = zip(*results) if results else ((), (), (), ())
        starts = np.array(starts, np.int64)
        ends = np.array(ends, np.int64)
        text_start = words.bounds[words.text_of(starts)]
        fields = {
            "label": pa.array(labels, pa.string()),
            "first_word": starts - text_start,
            "last_word": ends - text_start,
            "score": pa.array(scores, pa.float64()),
        }
        entries = pa.record_batch(fields).to_struct_array()
        return build_list_array(entries, np.searchsorted(starts, words.bounds))

    def _search(
        self, words: Words, min_score: float, max_shift: int
    ) -> Iterator[tuple]:
        ids = _encode_words(words, self.vocabulary)
        positions = np.flatnonzero(ids != _OOV_WORD_ID)
        for anchor_word_id, postings in self.postings.items():
            all_hits = positions[ids[positions] == anchor_word_id]
            for start in range(0, len(all_hits), _HIT_BATCH_SIZE):
                hits = all_hits[start : start + _HIT_BATCH_SIZE]
                for posting in postings:
                    offsets = (
                        np.arange(-max_shift, len(posting.words) + max_shift)
                        - posting.anchor
                    )
                    context = words.around(ids, hits, offsets, _OOV_WORD_ID)
                    score, first, last = posting.verify(context, max_shift)
                    for i in np.flatnonzero((score >= min_score) & (score > 0)):
                        yield hits[i] + first[i], hits[i] + last[
                            i
                        ], posting.label, score[i]


def _split(texts: list[str]) -> Words:
    return Words.split(pa.array(texts, pa.string()), ASCII_PUNCTUATION)


def _encode_words(words: Words, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words.values, vocabulary).fill_null(_OOV_WORD_ID).to_numpy()
