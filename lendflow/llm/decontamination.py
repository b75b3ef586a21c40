"""Detect benchmark contamination in training text using spaced seeds, allowing word substitutions.

A seed is the hash of the words a mask selects from a span of text; skipped positions are wildcards.
Benchmark and corpus seeds are joined, and the words around each hit are compared. Before the join,
a size-bounded Bloom filter drops nearly all corpus seeds map-side, so shuffle volume scales with
the amount of contamination rather than with corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.llm.corpus import stored, select_texts, exclude_doc_ids
from lendflow.llm.words import (
    ASCII_PUNCTUATION,
    Words,
    build_list_array,
    compute_pattern_hashes,
    chunk_text_batches,
)
from lendflow.operators.skew import salted_join

_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7f\p{L}\p{N}\p{M}]"
_BLOOM_BITS_PER_SEED = 256
# 32 MB. Larger benchmarks produce more false positives, which the join discards.
_MAX_BLOOM_BITS = 1 << 28
# Right shifts applied to a seed's hash to derive its Bloom filter bit positions.
_BLOOM_HASH_SHIFTS = (0, 18, 36)
_PASS_ALL_FILTER = np.array([-1], np.int64)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    A mask selects the positions marked ``#``. Together the masks must detect every such overlap,
    wherever the substitutions occur. Items shorter than the window must match exactly and in full.
    Items shorter than every mask are too short to indicate contamination and are ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###--#-###", "#-#-###--##")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.patterns
            for shift in range(self.window - offsets[-1])
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"no mask finds an overlap with substitutions at {mismatch_positions}"
                )

    @property
    def patterns(self) -> list[list[int]]:
        """The word offsets selected by each mask."""
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - 1 - min(offsets[-1] for offsets in self.patterns)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per passage shared by a document and a benchmark item (``item_id, text``).

    Output columns are ``doc_id, item_id, first_word, item_first_word, n_words, n_substituted``.
    Words are case-insensitive alphanumeric sequences, indexed from 0. Rows with the same id,
    including null, are reported together, and a passage at the same position is listed once.
    """
    items = select_texts(benchmark.selectExpr("item_id AS doc_id", "text"))
    item_seeds = stored(
        _extract_seeds(items, rule).toDF(
            "seed", "item_id", "item_place", "item_words", "item_nearby"
        )
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    doc_seeds = stored(_extract_seeds(select_texts(docs), rule, bloom_filter))
    hits = salted_join(doc_seeds, item_seeds, ["seed"], "inner")
    return stored(_merge_windows(_verify_windows(hits, rule)))


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, longest_overlap, closest_item`` for each input row.

    The closest item has the longest overlap in words, with ties broken by smallest id.
    Rows with the same id get the same result, and rows with a null id are never flagged.
    """
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.expr("count(DISTINCT item_id) AS n_items"),
            F.expr("min(struct(-n_words AS lack, item_id)) AS closest"),
        )
    )
    return (
        docs.select("doc_id")
        .join(overlap_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "closest IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(-closest.lack, 0L) AS longest_overlap",
            "closest.item_id AS closest_item",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that :func:`build_contamination_report` flags as contaminated."""
    return exclude_doc_ids(docs, find_benchmark_overlaps(docs, benchmark, rule))


def _extract_seeds(
    texts: DataFrame, rule: OverlapRule, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract seeds that pass the Bloom filter, with word hashes for their surrounding windows."""
    context_offsets = np.arange(-rule.lead, rule.window)

    def hash_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            lowercased = pc.utf8_lower(chunk["text"])
            normalized = pc.replace_substring_regex(
                lowercased, _NON_ASCII_PUNCTUATION_PATTERN, " "
            )
            words = Words.split(normalized, ASCII_PUNCTUATION)
            hashes = words.hashes()
            for offsets in rule.patterns:
                seeds = compute_pattern_hashes(hashes, offsets).view(np.int64)
                positions = _probe_bloom_filter(
                    seeds, bloom_filter.value if bloom_filter else _PASS_ALL_FILTER
                )
                positions = positions[
                    positions + offsets[-1] < words.bounds[words.text_of(positions) + 1]
                ]
                if not len(positions):
                    continue
                doc_indices = words.text_of(positions)
                context_hashes = words.around(
                    hashes, positions, context_offsets, 0
                ).astype(np.int32)
                columns = {
                    "seed": seeds[positions],
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "place": positions - words.bounds[doc_indices],
                    "words": words.counts[doc_indices],
                    "nearby": build_list_array(
                        context_hashes.ravel(),
                        np.arange(len(positions) + 1) * len(context_offsets),
                    ),
                }
                yield pa.record_batch(columns)

    schema = "seed long, doc_id long, place long, words long, nearby array<int>"
    return texts.mapInArrow(hash_seeds, schema)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    target_bits = max(64, seeds.count() * _BLOOM_BITS_PER_SEED)
    num_bits = min(1 << (target_bits - 1).bit_length(), _MAX_BLOOM_BITS)
    bit_exprs = ", ".join(
        f"shiftright(seed, {shift}) & {num_bits - 1}" for shift in _BLOOM_HASH_SHIFTS
    )
    nonzero_slots = (
        seeds.selectExpr(f"explode(array({bit_exprs})) AS bit")
        .groupBy(F.shiftright("bit", 6).alias("slot"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    return bitset


def _probe_bloom_filter(seeds: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    positions = np.arange(len(seeds))
    for shift in _BLOOM_HASH_SHIFTS:
        bit_indices = (seeds >> shift) & (64 * len(bitset) - 1)
        hit_indices = np.flatnonzero(
            (bitset[bit_indices >> 6] >> (bit_indices & 63)) & 1 != 0
        )
        positions = positions[hit_indices]
        seeds = seeds[hit_indices]
    return positions


def _verify_windows(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the windows around each hit that fit in both texts and meet the substitution limit."""
    mismatches_expr = (
        f"filter(transform(nearby, (word, i) -> if(word = item_nearby[i], NULL, "
        f"place - {rule.lead} + i)), at -> at IS NOT NULL)"
    )
    return (
        hits.withColumns(
            {
                "differing": F.expr(mismatches_expr),
                "length": F.least("item_words", F.lit(rule.window)),
                "shift": F.expr("place - item_place"),
            }
        )
        .withColumn("start", F.explode(F.expr(f"sequence(place - {rule.lead}, place)")))
        .filter(
            "start >= greatest(0, shift) AND start + length <= least(words, item_words + shift)"
        )
        .selectExpr(
            "doc_id",
            "item_id",
            "shift",
            "start",
            "start + length AS end",
            "filter(differing, at -> at >= start AND at < start + length) AS substituted",
        )
        .filter(
            f"size(substituted) <= if(end - start = {rule.window}, {rule.substitutions}, 0)"
        )
        .distinct()
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping windows with the same alignment into passages."""
    alignment_keys = ["doc_id", "item_id", "shift"]
    window_spec = Window.partitionBy(*alignment_keys).orderBy("start", "end")
    return (
        windows.withColumn("is_new", F.col("start") > F.lag("end").over(window_spec))
        .withColumn("passage", F.count_if("is_new").over(window_spec))
        .groupBy(*alignment_keys, "passage")
        .agg(
            F.expr("min(start) AS first_word"),
            F.expr("min(start) - shift AS item_first_word"),
            F.expr("max(end) - min(start) AS n_words"),
            F.expr(
                "size(array_distinct(flatten(collect_list(substituted)))) AS n_substituted"
            ),
        )
        .drop("shift", "passage")
    )
