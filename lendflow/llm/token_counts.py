"""Compute exact token counts for every prefix of a text using dynamic programming.

A token sequence is the byte-pair encoding (BPE) of its text if and only if every adjacent pair is
the encoding of its own text (Berglund and van der Merwe, 2023). Each prefix therefore ends in the
unique vocabulary piece that can follow the last token of the prefix before that piece, and has one
more token than that prefix. Once the counts are stored, truncation and token budget checks are
array lookups in Spark.
"""

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendflow.llm.corpus import select_texts
from lendflow.llm.words import (
    flatten_bytes,
    build_list_array,
    sizes_to_offsets,
    chunk_text_batches,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
# The tokenizer prepends a space to each text. A newline after it never merges with other tokens.
_SEPARATOR = "\n"
_MAX_CACHE_ENTRIES = 500_000
_PROBE_TEXT = "  Unbelievable,\tthe Ａ résumés\n\n of 2024 \U0001f9ee "


def compute_prefix_token_counts(
    docs: DataFrame, model_file: str | None = None
) -> DataFrame:
    """Return ``doc_id, text, prefix_tokens`` for each input row. IDs are only passed through.

    ``prefix_tokens[k]`` is the token count of the first ``k`` characters encoded on their own,
    without special tokens; an empty text gives ``[0]``. ``model_file`` is a SentencePiece BPE
    model with byte fallback and no normalization, and defaults to the one in ``$TOKENIZER_DIR``.
    It is read on the driver and sent to the executors.
    """
    model = Path(
        model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    PrefixTokenCounter(model).check_model()

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixTokenCounter(model)
        for chunk in chunk_text_batches(batches):
            yield chunk.append_column("prefix_tokens", counter.counts(chunk["text"]))

    return select_texts(docs).mapInArrow(
        count_tokens, "doc_id long, text string, prefix_tokens array<int>"
    )


def get_total_tokens() -> Column:
    """Return the full text's token count from the output of :func:`compute_prefix_token_counts`."""
    return F.element_at("prefix_tokens", -1).cast("long")


def get_prefix_token_count(n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` characters, or the full text if shorter."""
    last_index = F.size("prefix_tokens") - 1
    return F.get("prefix_tokens", F.least(n_chars, last_index).cast("int")).cast("long")


def get_max_prefix_length(budget: int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    Counts are not monotonic, because an extra character can merge two tokens. The longest prefix
    within the budget may therefore be longer than the first one that exceeds it.
    """
    if budget < 0:
        raise ValueError(f"a token budget cannot be negative, as {budget} is")
    within_budget = F.reverse(
        F.transform("prefix_tokens", lambda n_tokens: n_tokens <= budget)
    )
    position_from_end = F.when(get_total_tokens() <= budget, 1).otherwise(
        F.array_position(within_budget, True)
    )
    return F.size("prefix_tokens") - position_from_end


def truncate_to_budget(counts_df: DataFrame, budget: int) -> DataFrame:
    """Truncate texts to at most ``budget`` tokens; return ``doc_id, text, n_tokens, truncated``."""
    return counts_df.withColumn("n_kept", get_max_prefix_length(budget)).select(
        "doc_id",
        F.left("text", F.col("n_kept").cast("int")).alias("text"),
        get_prefix_token_count(F.col("n_kept")).alias("n_tokens"),
        (get_total_tokens() > budget).alias("truncated"),
    )


class PrefixTokenCounter:
    """Compute prefix token counts within one Spark task using dynamic programming.

    No piece has a space after a non-space character, so a text splits into independent segments,
    each a word with its leading spaces. Results are cached per segment.
    """

    def __init__(self, model: bytes):
        self._tokenizer = tokenizer = SentencePieceProcessor(model_proto=model)
        self._pieces = ahocorasick.Automaton()
        special_token_checks = (
            tokenizer.is_byte,
            tokenizer.is_control,
            tokenizer.is_unknown,
        )
        for token_id in range(tokenizer.get_piece_size()):
            if not any(is_special(token_id) for is_special in special_token_checks):
                piece = tokenizer.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
                self._pieces.add_word(piece, piece)
        self._pieces.make_automaton()
        self._known_segments: dict[str, bytes] = {}
        self._known_pairs: dict[tuple[str, str], bool] = {}

    def check_model(self) -> None:
        """Raise ``ValueError`` if counts for this model would differ from the tokenizer's."""
        prefixes = [_PROBE_TEXT[:length] for length in range(len(_PROBE_TEXT) + 1)]
        expected = [
            len(tokens) for tokens in self._tokenizer.encode(prefixes, num_threads=1)
        ]
        spans_segments = any(
            " " in p.lstrip(" ") or _SEPARATOR in p for p in self._pieces.values()
        )
        if spans_segments or self.counts(pa.array([_PROBE_TEXT])).to_pylist() != [
            expected
        ]:
            raise ValueError(
                "expected a word-level BPE model with byte fallback, not normalizing"
            )

    def counts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token count of every prefix of each text, from empty to full length."""
        normalized = pc.replace_substring(texts, _SPACE_MARKER, " ")
        segments = _split_segments(
            pc.binary_replace_slice(normalized, 0, 0, " ")
        ).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._known_segments.get
        segment_deltas = pa.array(
            [get_cached(s) or self._solve(s) for s in distinct], pa.large_binary()
        )
        deltas, _ = flatten_bytes(segment_deltas.take(segments.indices))
        for cache in (self._known_segments, self._known_pairs):
            if len(cache) > _MAX_CACHE_ENTRIES:
                cache.clear()

        sizes = pc.utf8_length(texts).to_numpy() + 1
        offsets = sizes_to_offsets(sizes)
        running_totals = sizes_to_offsets(np.frombuffer(deltas, np.int8))
        counts = running_totals[1:] - np.repeat(running_totals[offsets[:-1]], sizes)
        counts[offsets[:-1]] = 0  # The prepended space represents the empty prefix.
        return build_list_array(counts.astype(np.int32), offsets)

    def _solve(self, segment: str) -> bytes:
        """Return the token count delta for each character of a segment, as signed bytes."""
        counts, last_pieces = [0], [""]

        def apply_byte_fallback(stop: int) -> None:
            for character in segment[len(counts) - 1 : stop]:
                counts.append(counts[-1] + len(character.encode()))
                last_pieces.append("")

        for end, piece in self._pieces.iter(segment):
            if end + 1 < len(counts):
                continue
            if end >= len(counts):
                apply_byte_fallback(end)
            start = end + 1 - len(piece)
            pair = last_pieces[start], piece
            is_valid_pair = self._known_pairs.get(pair)
            if is_valid_pair is None:
                is_valid_pair = self._known_pairs[pair] = self._can_follow(*pair)
            if is_valid_pair:
                counts.append(counts[start] + 1)
                last_pieces.append(piece)
        apply_byte_fallback(len(segment))
        deltas = bytes(
            [(current - previous) & 0xFF for previous, current in pairwise(counts)]
        )
        self._known_segments[segment] = deltas
        return deltas

    def _can_follow(self, prev_piece: str, piece: str) -> bool:
        """Check that two pieces stay separate when encoded together; ``prev_piece`` may be empty."""
        pieces = self._tokenizer.encode(_SEPARATOR + prev_piece + piece, out_type=str)[
            2:
        ]
        return len(pieces) == 1 + bool(prev_piece) and len(pieces[-1]) == len(piece)


def _split_segments(texts: pa.Array) -> pa.Array:
    """Split space-prefixed texts before every space that follows a non-space character."""
    data, offsets = flatten_bytes(texts)
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(segment_offsets) - 1, buffers)
