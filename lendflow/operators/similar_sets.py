"""Near-duplicate set detection using MinHash (Broder, 1997) with exact verification."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.operators.pairs import pairs_in_blocks
from lendflow.operators.skew import salted_join
from lendflow.sources.storage import materialize

# False-negative probability for a pair exactly at the threshold. It drops quickly above it.
_MISS_PROBABILITY = 1e-4
# Minimum probability that such a pair collides in one band. Determines the hashes per band.
_BAND_AGREEMENT = 0.3


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``set_id_1, set_id_2, shared, similarity`` where Jaccard similarity >= ``threshold``.

    ``sets`` must have a unique ``set_id`` and non-empty, duplicate-free ``items``. Only sets that
    match on a whole LSH band of their MinHash signatures are compared, so a frequent item alone
    never pairs up all the sets that contain it. The returned metrics are exact.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    lsh_threshold = min(threshold, 0.95)
    band_size = max(int(math.log(_BAND_AGREEMENT) / math.log(lsh_threshold)), 1)
    num_bands = math.ceil(
        math.log(_MISS_PROBABILITY) / math.log(1 - lsh_threshold**band_size)
    )
    minhash_sql = f"""transform(sequence(1, {band_size}), row ->
        array_min(transform(hashes, hash -> xxhash64(hash, band, row))))"""
    buckets = sets.selectExpr(
        "set_id", "transform(items, x -> xxhash64(x)) AS hashes"
    ).selectExpr(
        "set_id AS id",
        f"explode(transform(sequence(1, {num_bands}), band -> xxhash64(band, {minhash_sql}))) AS block",
    )
    candidates = pairs = materialize(
        pairs_in_blocks(materialize(buckets)).toDF("set_id_1", "set_id_2")
    )
    for side in (1, 2):
        set_items = sets.selectExpr(
            f"set_id AS set_id_{side}", f"items AS items_{side}"
        )
        pairs = salted_join(pairs, set_items, [f"set_id_{side}"], "inner", candidates)
    return pairs.selectExpr(
        "set_id_1",
        "set_id_2",
        "size(array_intersect(items_1, items_2)) AS shared",
        "shared / (size(items_1) + size(items_2) - shared) AS similarity",
    ).filter(F.col("similarity") >= threshold)
