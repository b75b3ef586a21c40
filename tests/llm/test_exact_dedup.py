import hashlib

import pytest

from lendflow.llm.corpus import build_row_key
from lendflow.llm.exact_dedup import (
    DigestCollisionError,
    verify_duplicates,
    drop_exact_duplicates,
    mark_exact_duplicates,
    merge_runs,
)
from lendflow.llm.queries import exact_copies
from tests.llm.corpora import make_corpus
from tests.support.tables import (
    assert_matches_spec,
    assert_same_rows,
    get_executed_plan,
    create_df,
)

LONG_TEXT = "long text " * 200_000
ROWS = [
    (5, "a  b"),
    (3, "a\t\r\n\x0b\x0cb"),
    (None, "a b"),
    (4, " a b"),
    (6, "a b"),
    (8, None),
    (7, ""),
    (9, "twice"),
    (9, "twice"),
    (9, "a b"),
    (10, LONG_TEXT),
    (11, LONG_TEXT + "!"),
    (12, LONG_TEXT),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_matches_sql(spark, small_source):
    assert_matches_spec(exact_copies(spark, small_source), small_source, "exact_copies")


def test_marks_duplicates_in_edge_case_rows(spark):
    expected = [
        (5, 3, 4, False, sha256("a b")),
        (3, 3, 4, True, sha256("a b")),
        (None, 3, 4, False, sha256("a b")),
        (9, 3, 4, False, sha256("a b")),
        (4, 4, 1, True, sha256(" a b")),
        (6, 6, 1, True, sha256("a b")),
        (8, 7, 2, False, sha256("")),
        (7, 7, 2, True, sha256("")),
        *[(9, 9, 2, True, sha256("twice"))] * 2,
        (10, 10, 2, True, sha256(LONG_TEXT)),
        (11, 11, 1, True, sha256(LONG_TEXT + "!")),
        (12, 10, 2, False, sha256(LONG_TEXT)),
    ]
    assert_same_rows(
        mark_exact_duplicates(make_corpus(spark, ROWS), fan_in=2), expected
    )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_corpus(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated, make_corpus(spark, [ROWS[i] for i in (1, 3, 4, 6, 7, 10, 11)])
    )


def test_marks_duplicates_in_skewed_data(spark, large_data_plans):
    docs = make_corpus(
        spark, [(n, "hot" if n % 3 == 0 else f"text {n}") for n in range(1, 301)]
    )
    marked = mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size")
    assert_same_rows(
        marked, [(n, 3, 100) if n % 3 == 0 else (n, n, 1) for n in range(1, 301)]
    )


def test_merges_eight_runs_by_witness_in_three_sort_aggregate_rounds(spark):
    ddl = "run int, digest binary, n_bytes int, witness long, keeper struct<id int>, group_size int"
    entries = create_df(
        spark, ddl, [(run, b"d", 1, run % 2, {"id": 9 - run}, 1) for run in range(8)]
    )
    merged = merge_runs(entries, runs=8, fan_in=2)
    plan = get_executed_plan(merged)
    assert plan.count("Exchange hashpartitioning") == 3
    assert "SortAggregate" in plan and "HashAggregate" not in plan
    assert_same_rows(
        merged.select("witness", "keeper.id", "group_size"), [(0, 3, 4), (1, 2, 4)]
    )


def test_different_texts_in_one_group_raise_collision_error(spark):
    docs = make_corpus(spark, [(1, "this"), (1, "that")])
    members = docs.select(build_row_key().alias("key")).selectExpr(
        "key", "struct(key.doc_id) keeper"
    )
    with pytest.raises(DigestCollisionError):
        verify_duplicates(docs, members)


def test_empty_table(spark):
    assert mark_exact_duplicates(make_corpus(spark, [])).isEmpty()
