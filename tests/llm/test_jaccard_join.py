import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lendflow.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from lendflow.llm.jaccard_tiles import build_bitmap_signatures
from lendflow.llm.queries import similar_document_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    generate_random_words,
)
from tests.support.tables import assert_matches_spec, assert_same_rows


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_jaccard_pairs(
    shingle_sets: dict[int, frozenset], threshold: float
) -> list[tuple]:
    return [
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(sorted(shingle_sets.items()), 2)
        if a & b and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate edited copies, a transitive chain, a dense cluster, texts with shared
    boilerplate and pairs near the similarity threshold."""
    rng = random.Random(4)
    texts = []
    for length in (1, 3, 6, 20, 45, 120, 400):
        base = generate_random_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(length // 15 + 2))
            for _ in range(12)
        ]
    chain_base = generate_random_words(rng, 200)
    cluster_base = generate_random_words(rng, 90)
    boilerplate = generate_random_words(rng, 60)
    texts += [chain_base[start : start + 80] for start in range(0, 120, 5)]
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(6)) for _ in range(90)
    ]
    texts += [
        boilerplate + generate_random_words(rng, rng.randrange(30)) for _ in range(30)
    ]
    for prefix_length, full_length in ((20, 23), (20, 24), (20, 25)):
        words = generate_random_words(rng, full_length)
        texts += [words[:prefix_length], words]
    rng.shuffle(texts)
    return (
        [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2 + ["ONE", "É", "é"]
    )


def test_query_matches_sql(spark, small_source):
    groups = similar_document_groups(spark, small_source)
    assert_matches_spec(groups, small_source, "similar_document_groups")


def test_connected_components_match_brute_force_across_many_tiles(
    spark, large_data_plans
):
    texts = make_near_duplicate_texts()
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in enumerate(texts)}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id, *_ in brute_force_jaccard_pairs(shingle_sets, 0.85):
        min_root, max_root = sorted((roots[left_id], roots[right_id]))
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
    groups = cluster_near_duplicates(
        make_corpus(spark, enumerate(texts)), 4, 0.85, tile_size=4
    )
    assert_same_rows(
        groups.drop("class_id"),
        [(doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets],
    )


@pytest.mark.parametrize("width, similarity", [(5, 0.8), (2, 0.5)])
def test_pairs_match_brute_force(spark, width, similarity):
    texts = make_near_duplicate_texts()
    min_id_by_shingles = {
        shingles(text, width): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    pairs, _ = find_similar_pairs(
        make_corpus(spark, enumerate(texts)), width, similarity, tile_size=16
    )
    assert_same_rows(
        pairs,
        brute_force_jaccard_pairs(
            {doc_id: shingle_set for shingle_set, doc_id in min_id_by_shingles.items()},
            similarity,
        ),
    )


def test_near_dedup_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = " ".join(generate_random_words(random.Random(1), 60_000))
    retained_rows = [
        (1, long_text),
        (1, long_text),
        (1, "short"),
        (None, long_text),
        (3, None),
        (4, None),
        (5, "a b"),
    ]
    docs = make_corpus(
        spark,
        [
            *retained_rows,
            (2, long_text + " tail"),
            (2, long_text + " tail"),
            (6, "A\nb"),
        ],
    )
    assert_same_rows(drop_near_duplicates(docs), make_corpus(spark, retained_rows))


def test_bitmap_signatures_give_upper_bound_on_overlap():
    rng = np.random.default_rng(0)
    for num_shared, num_unique in ((0, 5), (10, 0), (100, 30), (1000, 500)):
        hashes = rng.integers(-(2**62), 2**62, num_shared + 2 * num_unique)
        size = num_shared + num_unique
        left_bitmap, right_bitmap = build_bitmap_signatures(
            np.r_[hashes[:size], hashes[-size:]], np.array([size] * 2)
        )
        upper_bound = (
            2 * size - int(np.bitwise_count(left_bitmap ^ right_bitmap).sum())
        ) // 2
        assert num_shared <= upper_bound <= num_shared + 0.6 * num_unique
