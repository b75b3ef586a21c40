"""Vectorized word splitting and hashing for Arrow batches of text."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_ALL_BYTES = bytes(range(256))
WHITESPACE = b" \t\n\v\f\r"
# All ASCII characters except digits and lowercase letters.
ASCII_PUNCTUATION = re.sub(rb"[0-9a-z]", b"", _ALL_BYTES[:128])

_CHUNK_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about 2 MB of ``text`` to bound memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(sizes) - sizes) // _CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all values, with their start offsets and the end offset."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive slice sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts; text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Lowercase A-Z and split texts into maximal runs of bytes not in ``separators``."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        word_byte_table = bytes(byte not in separators for byte in _ALL_BYTES)
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        buffers = [sizes_to_offsets(ends - starts), data.translate(None, separators)]
        values = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
        return cls(values, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
        return hashes[encoded.indices.to_numpy()]

    def around(
        self,
        word_values: np.ndarray,
        positions: np.ndarray,
        offsets: np.ndarray,
        fill_value: int,
    ) -> np.ndarray:
        """Gather ``word_values`` at offsets from each position, or ``fill_value`` outside its text."""
        text_indices = self.text_of(positions)[:, None]
        word_indices = positions[:, None] + offsets
        in_bounds = (word_indices >= self.bounds[text_indices]) & (
            word_indices < self.bounds[text_indices + 1]
        )
        return np.where(
            in_bounds, word_values.take(word_indices, mode="clip"), fill_value
        )


def compute_pattern_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the word hashes at ``offsets`` from each position, ignoring text boundaries."""
    padded = np.concatenate((hashes, np.zeros(max(offsets), np.uint64)))
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined += padded[offset : offset + len(hashes)]
        combined *= _HASH_MULTIPLIER + np.uint64(2 * offset)
    return combined ^ (combined >> np.uint64(32))
