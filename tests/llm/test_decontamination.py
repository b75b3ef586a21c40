import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from lendflow.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    build_contamination_report,
    drop_contaminated,
)
from lendflow.llm.queries import check_benchmark_contamination
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_random_words
from tests.support.tables import assert_same_rows, create_df, read_records

ITEM = [f"item{i}" for i in range(40)]


def benchmark(spark, *items):
    return create_df(spark, "item_id long, text string", items)


def find_overlapping_items(text: str, items: list[list[str]]) -> set[int]:
    """Return the indices of items with a 13-gram matching the text in at least 11 positions."""
    words = re.findall(r"[^\W_]+", text.lower())
    matched_ids = set()
    positions_by_word = defaultdict(list)
    for text_pos, word in enumerate(words):
        positions_by_word[word].append(text_pos)
    for item_id, item in enumerate(items):
        matches_by_offset = defaultdict(list)
        for item_pos, word in enumerate(item):
            for text_pos in positions_by_word[word]:
                matches_by_offset[text_pos - item_pos].append(item_pos)
        for offset, positions in matches_by_offset.items():
            starts = range(max(0, -offset), min(len(item), len(words) - offset) - 12)
            if len(positions) >= 11 and any(
                sum(start <= item_pos < start + 13 for item_pos in positions) >= 11
                for start in starts
            ):
                matched_ids.add(item_id)
    return matched_ids


def test_query_matches_brute_force(spark, small_source):
    items = [
        re.findall(r"[^\W_]+", item["text"].lower())
        for item in read_records(small_source, "benchmark")
    ]
    counts = {
        doc["doc_id"]: len(find_overlapping_items(doc["text"], items))
        for doc in read_records(small_source, "documents")
    }
    assert any(counts.values())
    assert_same_rows(
        check_benchmark_contamination(spark, small_source).select(
            "doc_id", "contaminated", "n_items"
        ),
        [(doc_id, count > 0, count) for doc_id, count in counts.items()],
    )


def test_overlap_tolerates_at_most_two_substitutions(spark, large_data_plans):
    cases = [
        substitutions
        for count in range(4)
        for substitutions in combinations(range(13), count)
    ]
    passages = (
        ["x" if pos in substitutions else ITEM[5 + pos] for pos in range(13)]
        for substitutions in cases
    )
    docs = make_corpus(spark, enumerate(map(" ".join, passages)))
    assert_same_rows(
        find_benchmark_overlaps(docs, benchmark(spark, (7, " ".join(ITEM)))),
        [
            (doc_id, 7, 0, 5, 13, len(substitutions))
            for doc_id, substitutions in enumerate(cases)
            if len(substitutions) < 3
        ],
    )


def test_overlaps_are_merged_and_short_items_require_full_match(spark):
    filler = generate_random_words(random.Random(7), 200_000)
    short_item = "Été one two three four five six seven"
    every_seventh_replaced = [
        "x" if pos % 7 == 3 else word for pos, word in enumerate(ITEM)
    ]
    rows = [
        (1, " ".join([*filler, *every_seventh_replaced, "and", *ITEM[:20]])),
        (2, f"so “{short_item.upper().replace(' ', ', ')}”"),
        (3, short_item.replace("seven", "eight")),
        (4, "too short"),
        (5, " ".join(ITEM[:8])),
        (6, " ".join(ITEM[8:16])),
    ]
    items = benchmark(
        spark, (1, " ".join(ITEM)), (2, short_item), (3, "too short"), (4, None)
    )
    assert_same_rows(
        find_benchmark_overlaps(make_corpus(spark, rows), items),
        [(1, 1, 200_000, 0, 40, 6), (1, 1, 200_041, 0, 20, 0), (2, 2, 1, 0, 8, 0)],
    )


def test_handles_edge_case_rows(spark):
    benchmark_text = " ".join(ITEM)
    retained_rows = [*enumerate(EDGE_CASE_TEXTS), (None, benchmark_text)]
    docs = make_corpus(
        spark, [*retained_rows, (9, benchmark_text), (9, benchmark_text)]
    )
    items = benchmark(
        spark, (2, benchmark_text), (1, benchmark_text), (1, benchmark_text)
    )
    assert_same_rows(drop_contaminated(docs, items), make_corpus(spark, retained_rows))
    assert_same_rows(
        build_contamination_report(docs, items),
        [
            *((doc_id, False, 0, 0, None) for doc_id, _ in retained_rows),
            *[(9, True, 2, 40, 1)] * 2,
        ],
    )
    assert_same_rows(drop_contaminated(docs, benchmark(spark)), docs)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask"):
        OverlapRule(masks=("#######",))
