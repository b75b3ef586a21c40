import random
from fractions import Fraction

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lendflow.llm.corpus import build_row_key, stored
from lendflow.llm.line_dedup import (
    _generate_candidates,
    _get_first_occurrences,
    _build_line_signatures,
    dedup_lines,
)
from lendflow.llm.queries import dedup_document_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    generate_random_words,
)
from tests.support.tables import assert_same_rows, read_records


def brute_force_line_dedup(texts: list[str | None], similarity: float) -> list[tuple]:
    numerator, denominator = Fraction(str(similarity)).as_integer_ratio()
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = (text or "").split("\n"), []
        for line_no, line in enumerate(lines):
            words = frozenset(line.lower().encode().split())
            sizes = ((len(words & other), len(words) + len(other)) for other in seen)
            if words and any(
                overlap * denominator >= (total - overlap) * numerator
                for overlap, total in sizes
            ):
                removed.append(line_no)
            seen.add(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((doc_id, deduped_text, len(lines), removed))
    return results


def make_similar_lines() -> list[str | None]:
    """Build texts with near-duplicate lines around each mask width, plus one large cluster."""
    rng = random.Random(6)
    lines = [
        generate_random_words(rng, rng.randrange(8), vocabulary=9) for _ in range(150)
    ]
    for length in (4, 5, 9, 30, 64, 72, 80, 82, 150, 165, 330):
        base = generate_random_words(rng, length)
        lines += [
            apply_random_edits(rng, base, rng.randrange(length // 3 + 2))
            for _ in range(10)
        ]
        superset = generate_random_words(rng, length * 5 // 4, vocabulary=10**9)
        lines += [superset, superset[:length]]
    cluster_base = generate_random_words(rng, 25)
    lines += [
        apply_random_edits(rng, cluster_base, rng.randrange(9)) for _ in range(150)
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[i : i + 5])) for i in range(0, len(lines), 5)
    ]
    return [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "B a\r\n\nb\tA a\n"]


@pytest.mark.parametrize("similarity", [0.8, 0.4])
def test_matches_brute_force_with_skewed_tokens(spark, large_data_plans, similarity):
    texts = make_similar_lines()
    deduped_df = dedup_lines(
        make_corpus(spark, enumerate(texts)), similarity, slot_bits=10
    )
    assert_same_rows(deduped_df, brute_force_line_dedup(texts, similarity))


def test_query_matches_brute_force(spark, small_source):
    docs = sorted(
        read_records(small_source, "documents"), key=lambda doc: doc["doc_id"]
    )
    results = brute_force_line_dedup([doc["text"] for doc in docs], 0.8)
    expected = [
        (docs[i]["doc_id"], n, len(removed), text) for i, text, n, removed in results
    ]
    assert_same_rows(dedup_document_lines(spark, small_source), expected)


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_line = " ".join(f"w{i}" for i in range(20_000))
    rows = [
        (None, "b c\nnew"),
        *[(2, "b c")] * 2,
        (3, long_line),
        (4, long_line + " x"),
        (5, "y\n" * 50_000),
    ]
    expected = [
        (None, "new", 2, [0]),
        *[(2, "b c", 1, [])] * 2,
        (3, long_line, 1, []),
        (4, "", 1, [0]),
        (5, "y\n", 50_001, list(range(1, 50_000))),
    ]
    assert_same_rows(dedup_lines(make_corpus(spark, rows), slot_bits=6), expected)


def test_empty_table(spark):
    assert dedup_lines(make_corpus(spark, []), slot_bits=6).isEmpty()


def test_prefix_filter_uses_shorter_prefix_for_longer_length_class(spark):
    words = [f"w{i}" for i in range(70)]
    docs_df = make_corpus(
        spark, enumerate([" ".join(words), " ".join(reversed(words))])
    )
    lines_df = _get_first_occurrences(
        docs_df.select(build_row_key().alias("doc"), "text")
    )
    threshold = Fraction(4, 5)
    candidates_df = _generate_candidates(
        stored(_build_line_signatures(lines_df, threshold, slot_bits=6)), threshold
    )
    # The required overlap allows 8 prefix tokens against a 70-token line, but only 3 against 81.
    assert candidates_df.count() == 2 * (8 + 3)


def test_finds_near_duplicates_across_line_lengths(spark):
    texts = [
        " ".join(f"w{length}_{i}" for i in range(size))
        for length in range(5, 215)
        for size in (length, -(-4 * length // 5))
    ]
    deduped_df = dedup_lines(make_corpus(spark, enumerate(texts)), slot_bits=10)
    assert_same_rows(deduped_df, brute_force_line_dedup(texts, 0.8))


def test_hash_collisions_do_not_merge_distinct_words(spark):
    words_df = spark.range(300_000).select(
        F.md5(F.col("id").cast("string")).alias("word")
    )
    by_hash_df = words_df.groupBy(F.hash("word")).agg(
        F.collect_list("word").alias("twins")
    )
    (a, b), (c, d) = (row.twins for row in by_hash_df.filter("size(twins) = 2").take(2))
    # The first two lines match only if colliding words are counted separately;
    # the last two match only if colliding words are wrongly treated as equal.
    texts = [f"{a} {b} k l m", f"{a} {b} k l", f"{c} x y", f"{d} x y"]
    expected = [
        (0, texts[0], 1, []),
        (1, "", 1, [0]),
        (2, texts[2], 1, []),
        (3, texts[3], 1, []),
    ]
    assert_same_rows(
        dedup_lines(make_corpus(spark, enumerate(texts)), slot_bits=6), expected
    )


def test_distinct_words_are_encoded_as_int32_for_shuffle(spark):
    docs_df = make_corpus(spark, [(1, "a  b\tA\n \n")]).select(
        build_row_key().alias("doc"), "text"
    )
    lines_df = _get_first_occurrences(docs_df)
    assert dict(lines_df.dtypes)["tokens"] == "array<int>"
    assert [len(line.tokens) for line in lines_df.collect()] == [2]


def test_bloom_filter_prunes_texts_before_candidate_join_shuffle(
    spark, large_data_plans, monkeypatch
):
    texts = ["a b c", "c b a", *(f"w{i}" for i in range(50))]
    docs_df = stored(make_corpus(spark, enumerate(texts)))
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    assert_same_rows(
        dedup_lines(docs_df, slot_bits=6), brute_force_line_dedup(texts, 0.8)
    )
    plan_lines = "\n".join(plans).splitlines()
    assert any("might_contain" in line and "text#" in line for line in plan_lines)
