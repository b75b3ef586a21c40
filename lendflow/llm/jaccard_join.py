"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Shingle sets are compared in size-banded tiles, first by bitmap signature and then by exact
intersection. Candidate generation has three steps, none of which introduces false negatives:

1. Exact deduplication: documents with equal sets form an equivalence class, represented by its
   smallest id.
2. Overlap pruning: a set is dropped if too few of its shingles occur elsewhere to reach the
   threshold.
3. Prefix filtering: similar sets share one of their rarest shingles (Chaudhuri et al., 2006). The
   sets indexed under each such shingle form a block, and blocks with the same smallest id merge.

Each block is then split into size bands, so that similar sets fall in the same or adjacent bands.

Rows with a null id are excluded from the join and retained by filters. Rows that share an id count
as one document, represented by their largest set. A text without words matches nothing.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.llm.corpus import to_exact_fraction, stored, select_texts, exclude_doc_ids
from lendflow.llm.jaccard_tiles import (
    assign_all_tile_pairs,
    compare_tiles,
    assign_diagonal_tile_pairs,
    assign_tiles,
)
from lendflow.llm.shingles import count_shared_shingles, build_shingle_sets
from lendflow.operators.graph import connected_components
from lendflow.operators.skew import salted_join, with_group_size

TILE_SIZE = 1000


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, class_id`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``class_id`` the smallest id
    with an identical shingle set. To avoid all-pairs comparison in large clusters, each tile is
    first compared with itself. Only members left outside the cell's largest component are then
    compared with the other tiles.
    """
    threshold = to_exact_fraction(similarity)
    classes, sets, members = _prepare_similarity_join(docs, width, threshold)
    tiled = stored(assign_tiles(members, tile_size))
    components = connected_components(
        compare_tiles(assign_diagonal_tile_pairs(tiled), sets, threshold, span=True)
    )
    multi_tile_members = tiled.filter("tiles > 1").select(
        "cell", "doc_id", "size", "is_guest"
    )
    if not multi_tile_members.isEmpty():
        retiled = assign_tiles(
            _mark_largest_component(multi_tile_members, components), tile_size
        )
        new_edges = compare_tiles(
            assign_all_tile_pairs(retiled), sets, threshold, span=True
        )
        components = connected_components(
            new_edges.select("src", "dst").union(components)
        )
    return salted_join(
        classes, components.toDF("class_id", "root"), ["class_id"]
    ).selectExpr(
        "doc_id", "n_shingles", "coalesce(root, class_id) AS component_id", "class_id"
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, tile_size: int = TILE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of equivalence classes.

    Returns the edges (``src, dst, n_common, n_union``, with ``src < dst``) and the class
    assignments (``doc_id, n_shingles, class_id``).
    """
    threshold = to_exact_fraction(similarity)
    classes, sets, members = _prepare_similarity_join(docs, width, threshold)
    tile_pair_members = assign_all_tile_pairs(assign_tiles(members, tile_size))
    return (
        compare_tiles(tile_pair_members, sets, threshold, span=False).distinct(),
        classes,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the smallest id in each connected component."""
    clusters = cluster_near_duplicates(docs, width, similarity)
    return exclude_doc_ids(
        docs, stored(clusters.filter("doc_id != component_id").select("doc_id"))
    )


def _prepare_similarity_join(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the equivalence classes, the candidate shingle sets and their cell assignments."""
    if width < 1:
        raise ValueError(f"a shingle has at least one word, not {width}")
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    fingerprints = stored(build_shingle_sets(texts, width, with_shingles=False))
    classes = _assign_equivalence_classes(fingerprints)
    total_shingles = fingerprints.selectExpr("coalesce(sum(size), 0)").first()[0]
    candidates = stored(
        classes.filter("doc_id = class_id")
        .join(count_shared_shingles(texts, width, total_shingles), "doc_id")
        .filter(
            f"shared * {threshold.denominator} >= n_shingles * {threshold.numerator}"
        )
        .select("doc_id", "digest")
    )
    sets = stored(
        build_shingle_sets(texts.join(candidates, "doc_id", "left_semi"), width)
        .join(candidates, ["doc_id", "digest"], "left_semi")
        .dropDuplicates(["doc_id", "digest"])
    )
    members = _assign_size_bands(_build_candidate_blocks(sets, threshold), threshold)
    return classes.select("doc_id", "n_shingles", "class_id"), sets, members


def _assign_equivalence_classes(fingerprints: DataFrame) -> DataFrame:
    documents = stored(
        fingerprints.groupBy("doc_id")
        .agg(F.expr("max(struct(size AS n_shingles, digest)) AS largest"))
        .select("doc_id", "largest.*")
    )
    duplicate_groups = (
        documents.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("smallest"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return stored(
        salted_join(documents, duplicate_groups, ["digest"]).selectExpr(
            "doc_id", "n_shingles", "digest", "coalesce(smallest, doc_id) AS class_id"
        )
    )


def _build_candidate_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``leader, doc_id, size``, where any two similar sets share a ``leader`` blocking key.

    Uses prefix filtering: a set that must share ``k`` shingles can skip its ``k - 1`` most
    frequent ones.
    """
    postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("sets"), "shingle")
    prefix_postings = stored(
        with_group_size(postings, ["shingle"], "sets", at_least=2)
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(f"place * {threshold.denominator}L >= size * {threshold.numerator}")
        .select("shingle", "doc_id", "size")
    )
    blocking_keys = (
        prefix_postings.groupBy("shingle")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    block_members = salted_join(prefix_postings, blocking_keys, ["shingle"], "inner")
    return stored(block_members.select("leader", "doc_id", "size").distinct())


def _assign_size_bands(block_members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to its size band's cell and replicate it to the band below (``is_guest``)."""
    band_width = math.log(1 / threshold) + 0.001
    return block_members.withColumn(
        "is_guest", F.explode(F.lit([False, True]))
    ).selectExpr(
        f"xxhash64(leader, floor(ln(size) / {band_width}D) - int(is_guest)) AS cell",
        "doc_id",
        "size",
        "is_guest",
        "doc_id AS label",
        "false AS settled",
    )


def _mark_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    labelled_members = stored(
        members.join(components.toDF("doc_id", "root"), "doc_id", "left")
        .withColumn("label", F.coalesce("root", "doc_id"))
        .drop("root")
    )
    largest_components = (
        labelled_members.groupBy("cell", "label")
        .count()
        .groupBy("cell")
        .agg(F.expr("max(struct(count, label)).label AS largest"))
    )
    joined = salted_join(labelled_members, largest_components, ["cell"])
    return stored(joined.withColumn("settled", F.col("label") == F.col("largest")))
