"""Build shingle sets for a corpus and count the shingles shared between documents.

A document's shingle set contains its distinct word n-grams (n = ``width``), or the whole word
sequence if it is shorter. Text is split on ASCII whitespace with A-Z lowercased, and each shingle
is stored as a 64-bit hash.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lendflow.llm.words import (
    WHITESPACE,
    Words,
    flatten_bytes,
    build_list_array,
    sizes_to_offsets,
    compute_pattern_hashes,
    chunk_text_batches,
)

_SHINGLES_PER_BUCKET = 2_000_000
_PACKET_SCHEMA = (
    "lane int, owners array<long>, counts array<int>, tokens binary, repeated binary"
)


def build_shingle_sets(
    texts: DataFrame, width: int, with_shingles: bool = True
) -> DataFrame:
    """Return ``doc_id, size, digest`` per shingle set, optionally with its sorted ``shingles``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            shingles, offsets = _compute_sorted_shingles(chunk["text"], width)
            digests = [
                xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
            ]
            columns = {
                "doc_id": chunk["doc_id"],
                "size": np.diff(offsets),
                "digest": digests,
            }
            if with_shingles:
                columns["shingles"] = build_list_array(shingles, offsets)
            yield pa.record_batch(columns)

    shingles_field = ", shingles array<long>" if with_shingles else ""
    return texts.mapInArrow(
        shingle_batches, f"doc_id long, size long, digest binary{shingles_field}"
    )


def count_shared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return ``doc_id, shared``: an upper bound on the shingles shared with other documents.

    Shingles are hash-partitioned into buckets of bounded size (the ``lane`` column) and packed into
    four bytes each for the shuffle; a hash collision can only increase a count. A shingle repeated
    within a chunk is already known to be shared and is sent to its bucket only once, so very common
    shingles do not cause skew.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, -(-total_shingles // _SHINGLES_PER_BUCKET))

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            shingles, offsets = _compute_sorted_shingles(chunk["text"], width)
            if len(shingles):
                doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
                yield from _build_packets(shingles, doc_ids, num_buckets)

    # Sort so that a retried task builds the same chunks and sends each bucket the same packets.
    return (
        texts.sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(bucket_shingles, _PACKET_SCHEMA)
        .repartitionById(num_buckets, "lane")
        .mapInArrow(_find_docs_with_shared_shingles, "doc_id long, shared int")
        .groupBy("doc_id")
        .agg(F.sum("shared").alias("shared"))
    )


def _compute_sorted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as one flat array with per-text offsets."""
    words = Words.split(texts, WHITESPACE)
    hashes = words.hashes()
    shingles = compute_pattern_hashes(hashes, range(width)).view(np.int64)
    doc_shingles = []
    for start, end in pairwise(words.bounds.tolist()):
        if 0 < end - start < width:
            doc_shingles.append(
                compute_pattern_hashes(hashes[start:end], range(end - start))[:1].view(
                    np.int64
                )
            )
        else:
            doc_shingles.append(np.sort(shingles[start : max(start, end - width + 1)]))
    flattened = np.concatenate(doc_shingles)
    offsets = sizes_to_offsets([len(doc) for doc in doc_shingles])
    is_first = np.ones(len(flattened) + 1, bool)
    is_first[1:-1] = flattened[1:] != flattened[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first[:-1])
    return flattened[first_indices], np.searchsorted(first_indices, offsets)


def _build_packets(
    shingles: np.ndarray, doc_ids: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's packets: one per bucket, plus one with null tokens for known shared shingles.

    A packet's ``tokens`` are grouped by document: ``counts[i]`` of them belong to ``owners[i]``.
    """
    bucket_ids = ((shingles >> 32) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    shingles = shingles[order]
    doc_ids = doc_ids[order]
    is_repeated = _is_duplicated(shingles)
    used_buckets = np.unique(bucket_ids).astype(np.int32)
    bucket_edges = np.append(used_buckets, num_buckets)

    singleton_buckets = bucket_ids[~is_repeated]
    singleton_docs = doc_ids[~is_repeated]
    is_run_start = np.ones(len(singleton_buckets), bool)
    is_run_start[1:] = (singleton_buckets[1:] != singleton_buckets[:-1]) | (
        singleton_docs[1:] != singleton_docs[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    run_offsets = np.searchsorted(singleton_buckets[run_starts], bucket_edges)
    repeated_indices = np.flatnonzero(is_repeated)
    deduped_indices = repeated_indices[
        np.sort(np.unique(shingles[repeated_indices], return_index=True)[1])
    ]
    columns = {
        "lane": used_buckets,
        "owners": build_list_array(singleton_docs[run_starts], run_offsets),
        "counts": build_list_array(
            np.diff(run_starts, append=len(is_run_start)).astype(np.int32), run_offsets
        ),
        "tokens": _pack_shingles(
            shingles[~is_repeated], np.searchsorted(singleton_buckets, bucket_edges)
        ),
        "repeated": _pack_shingles(
            shingles[deduped_indices],
            np.searchsorted(bucket_ids[deduped_indices], bucket_edges),
        ),
    }
    packets = pa.record_batch(columns)
    yield packets
    shared_doc_ids, counts = np.unique(doc_ids[repeated_indices], return_counts=True)
    arbitrary_bucket = int(shingles[0] % num_buckets)
    yield pa.record_batch(
        [[arbitrary_bucket], [shared_doc_ids], [counts.tolist()], [None], [b""]],
        packets.schema,
    )


def _find_docs_with_shared_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_ids = [np.empty(0, np.int64)]
    tokens = []
    repeated = []
    for batch in batches:
        known_shared = batch.filter(batch["tokens"].is_null())
        token_packets = batch.drop_null()
        yield pa.record_batch(
            {
                "doc_id": known_shared["owners"].flatten(),
                "shared": known_shared["counts"].flatten(),
            }
        )
        if len(token_packets):
            counts = token_packets["counts"].flatten().to_numpy()
            doc_ids.append(
                np.repeat(token_packets["owners"].flatten().to_numpy(), counts)
            )
            tokens.append(flatten_bytes(token_packets["tokens"])[0])
            repeated.append(flatten_bytes(token_packets["repeated"])[0])
    doc_ids = np.concatenate(doc_ids)
    is_shared = _is_duplicated(np.frombuffer(b"".join(tokens + repeated), np.uint32))
    shared_doc_ids = doc_ids[is_shared[: len(doc_ids)]]
    yield pa.record_batch(
        {"doc_id": shared_doc_ids, "shared": np.ones(len(shared_doc_ids), np.int32)}
    )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values whose low 32 bits match those of another value."""
    sorted_keys = np.sort((values.astype(np.int64) << 32) | np.arange(len(values)))
    match_indices = np.flatnonzero(np.diff(sorted_keys >> 32) == 0)
    mask = np.zeros(len(values), bool)
    mask[sorted_keys[match_indices] & 0xFFFFFFFF] = mask[
        sorted_keys[match_indices + 1] & 0xFFFFFFFF
    ] = True
    return mask


def _pack_shingles(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = (4 * offsets).astype(np.int32), shingles.astype(np.uint32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
