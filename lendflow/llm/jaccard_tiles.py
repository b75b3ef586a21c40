"""Compare the shingle sets of a cell in bounded-size tiles, using a bitmap prefilter.

A set's signature has one bit set for each of its shingles. Each bit that differs between two
signatures implies a shingle found in only one set, so the Hamming distance gives an upper bound on
the overlap (Sandes et al., 2020). Only pairs that pass this filter are intersected exactly.

The input is one row per cell member: ``cell, doc_id, size, shingles, is_guest``. Replicas from the
next size band (``is_guest``) are compared with the other members, but not with each other.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.words import sizes_to_offsets
from lendflow.operators.skew import salted_join, estimate_partition_count

_SHINGLES_PER_TILE = 500_000
_BITS_PER_SHINGLE = 2
_EDGE_COLUMNS = ["src", "dst", "n_common", "n_union"]


def assign_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each cell into tiles, adding ``tile`` and the cell's ``open_tiles, tiles``.

    Members marked ``settled`` need no comparison with each other. They go in the last tiles, and
    the rest in the first ``open_tiles``. Cells with no pair to compare are dropped.
    """

    def build_count_sql(predicate: str) -> str:
        tiles_by_shingles = f"sum(if({predicate}, size, 0)) / {_SHINGLES_PER_TILE}"
        required_tiles = (
            f"ceil(greatest(count_if({predicate}) / {tile_size}, {tiles_by_shingles}))"
        )
        return f"least(count_if({predicate}), {required_tiles})"

    tile_counts = (
        members.groupBy("cell")
        .agg(
            F.expr(f"{build_count_sql('NOT settled')} AS open_tiles"),
            F.expr(
                f"{build_count_sql('NOT settled')} + {build_count_sql('settled')} AS tiles"
            ),
            F.expr(
                "count(*) > 1 AND NOT every(is_guest) AND NOT every(settled) AS has_pair"
            ),
        )
        .filter("has_pair")
        .drop("has_pair")
    )
    hash_sql = "xxhash64(cell, doc_id)"
    tile_sql = f"if(settled, open_tiles + pmod({hash_sql}, tiles - open_tiles), pmod({hash_sql}, open_tiles))"
    return salted_join(members, tile_counts, ["cell"], "inner").withColumn(
        "tile", F.expr(tile_sql)
    )


def assign_diagonal_tile_pairs(tiled: DataFrame) -> DataFrame:
    """Assign each member only to the pair that compares its tile with itself."""
    return tiled.withColumns({"low": F.col("tile"), "high": F.col("tile")})


def assign_all_tile_pairs(tiled: DataFrame) -> DataFrame:
    """Replicate each member to every pair involving its tile, unless both tiles are ``settled``."""
    other_tiles = F.expr("explode(sequence(0, if(settled, open_tiles, tiles) - 1))")
    return tiled.withColumn("other", other_tiles).withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )


def compare_tiles(
    members: DataFrame, sets: DataFrame, threshold: Fraction, span: bool
) -> DataFrame:
    """Return ``src, dst, n_common, n_union`` for similar sets in each tile pair, ``src < dst``.

    With ``span``, skip members that have the same ``label`` or are already connected. This yields a
    spanning forest per tile pair: the same components, with fewer edges than members.
    """

    def compare_tile_pair(group: pa.Table) -> pa.Table:
        edges = np.array(
            list(_generate_similarity_edges(group, threshold, span)), np.int64
        ).reshape(-1, 4)
        return pa.table(dict(zip(_EDGE_COLUMNS, edges.T)))

    group_keys = ["cell", "low", "high"]
    return (
        members.select(*group_keys, "doc_id", "tile", "is_guest", "label")
        .join(sets.select("doc_id", "size", "shingles"), "doc_id")
        .repartition(estimate_partition_count(sets), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(
            compare_tile_pair, ", ".join(f"{name} long" for name in _EDGE_COLUMNS)
        )
    )


def build_bitmap_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a uint64 bitmap row for each of the concatenated sets, sized for the largest set."""
    num_bits = 64 * -(-_BITS_PER_SHINGLE * int(sizes.max()) // 64)
    bitmaps = np.zeros((len(sizes), num_bits), bool)
    bitmaps[np.repeat(np.arange(len(sizes)), sizes), shingles % num_bits] = True
    return np.packbits(bitmaps, axis=1).view(np.uint64)


def _generate_similarity_edges(
    members: pa.Table, threshold: Fraction, span: bool
) -> Iterator[tuple]:
    ids, sizes, tiles, is_replica = (
        members[name].to_numpy() for name in ("doc_id", "size", "tile", "is_guest")
    )
    labels = members["label"].to_numpy().copy()
    shingles = members["shingles"].combine_chunks().flatten().to_numpy()
    offsets = sizes_to_offsets(sizes)
    signatures = build_bitmap_signatures(shingles, sizes)
    low = members["low"][0].as_py()
    high = members["high"][0].as_py()
    sorted_idx = np.argsort(ids)
    left = sorted_idx[tiles[sorted_idx] == low]
    right = sorted_idx[tiles[sorted_idx] == high]

    def meets_threshold(
        overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    for position, i in enumerate(left):
        candidates = right[position + 1 :] if low == high else right
        candidates = candidates[
            ~(is_replica[candidates] & is_replica[i])
            & (labels[candidates] != labels[i])
        ]
        size_sum = sizes[candidates] + sizes[i]
        hamming = np.bitwise_count(signatures[candidates] ^ signatures[i]).sum(
            1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size_sum - hamming) // 2, np.minimum(sizes[candidates], sizes[i])
        )
        left_set = shingles[offsets[i] : offsets[i + 1]]
        for j in candidates[meets_threshold(max_overlap, size_sum)]:
            if labels[j] == labels[i]:
                continue
            right_set = shingles[offsets[j] : offsets[j + 1]]
            overlap = np.count_nonzero(
                left_set.take(left_set.searchsorted(right_set), mode="clip")
                == right_set
            )
            if meets_threshold(overlap, len(left_set) + len(right_set)):
                yield *sorted((ids[i], ids[j])), overlap, len(left_set) + len(
                    right_set
                ) - overlap
                if span:
                    labels[labels == labels[j]] = labels[i]
