import random
from collections import Counter

import pytest

from lendflow.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from lendflow.llm.queries import compute_source_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus
from tests.support.tables import assert_same_rows, create_df, read_records


def compute_redistributed_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(uncapped_weights.values())
        capped = [
            name
            for name, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[name]
        ]
        if not capped:
            return targets | {
                name: weight * scale for name, weight in uncapped_weights.items()
            }
        for name in capped:
            targets[name] = 3 * sizes[name]
            del uncapped_weights[name]


def assert_plan_matches_targets(plan_rows: list, input_rows: list[tuple]) -> None:
    word_counts = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in input_rows
    ]
    assert_same_rows(
        [(row.doc_id, row.source, row.size) for row in plan_rows], word_counts
    )
    sizes = Counter()
    for _, source, size in word_counts:
        sizes[source] += size
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        min_copies = target // max(sizes[source], 1)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken in (
                min_copies * row.size,
                min(min_copies + 1, 3) * row.size,
            )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_query_meets_source_targets(spark, small_source):
    docs = read_records(small_source, "documents")
    rows = [(doc["doc_id"], doc["text"], doc["source"]) for doc in docs]
    assert_plan_matches_targets(compute_source_mix(spark, small_source).collect(), rows)


def test_handles_skew_caps_and_edge_cases_regardless_of_row_order(
    spark, large_data_plans
):
    rng = random.Random(10)
    sources = ["hot"] * 900 + ["b"] * 300 + ["Z"] * 90 + ["é"] * 5 + [None] * 50
    rows = [
        (doc_id, "word " * rng.randrange(30), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, text, "b") for text in EDGE_CASE_TEXTS] + [(7, None, "wordless")]
    rows += [(2000, "twice", "hot")] * 2
    docs_df = make_corpus(spark, rows, "source string")
    weights_df = assign_cyclic_weights(docs_df)
    plan_rows = plan_mix(docs_df, weights_df).collect()
    assert_plan_matches_targets(plan_rows, rows)

    mixed_df = mix_sources(make_corpus(spark, rows[::-1], "source string"), weights_df)
    assert mixed_df.columns == docs_df.columns
    expected_ids = [(row.doc_id,) for row in plan_rows for _ in range(row.copies)]
    assert_same_rows(mixed_df.select("doc_id"), expected_ids)


def test_inclusion_odds_are_proportional_to_importance_at_fixed_sample_size(spark):
    rows = [
        (doc_id, "word", "a", (1.0, 9.0, None)[doc_id % 3]) for doc_id in range(6000)
    ]
    docs_df = make_corpus(
        spark, [*rows, (6000, "unweighted", "b", 1.0)], "source string, merit double"
    )
    weights_df = create_df(spark, "source string, weight double", [("a", 1.0)])
    plan_df = plan_mix(
        docs_df, weights_df, MixConfig(total_share=1 / 3, importance="merit")
    )
    sample_counts = Counter(
        row.doc_id % 3 for row in plan_df.filter("copies > 0").collect()
    )
    assert sample_counts.total() == 2000 and not sample_counts[2]
    # Inclusion odds of 1:3 and 3:1 match the 1:9 importance ratio and give the target sample size.
    assert sample_counts[1] == pytest.approx(1500, abs=60)
