import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendflow.llm.queries import count_document_tokens
from lendflow.llm.token_counts import (
    DEFAULT_MODEL,
    PrefixTokenCounter,
    compute_prefix_token_counts,
    get_prefix_token_count,
    get_total_tokens,
    truncate_to_budget,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus
from tests.support.tables import assert_same_rows, read_records

MODEL = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
TOKENIZER = SentencePieceProcessor(model_proto=MODEL)
FRAGMENTS = [
    *"ab .=-\n\r\t▁é漢\U0001f9ee\x00",
    "   ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "====",
    "что",
]


def tokens(text: str | None) -> int:
    return len(TOKENIZER.encode(text or ""))


@pytest.fixture(scope="module")
def counter() -> PrefixTokenCounter:
    return PrefixTokenCounter(MODEL)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_prefix_counts_match_tokenizer(counter, texts):
    expected = [[tokens(text[:end]) for end in range(len(text) + 1)] for text in texts]
    assert counter.counts(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("unit", [" ", "a", "=", "-", "ab", ".", "*"])
def test_long_repeated_runs_merge_left_to_right(counter, unit):
    text = f"x{unit * 70}y"
    expected = [tokens(text[:end]) for end in range(len(text) + 1)]
    assert counter.counts(pa.array([text])).to_pylist() == [expected]


def test_query_matches_tokenizer(spark, small_source):
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            tokens(doc["text"]),
            tokens(doc["text"]) > 4096,
        )
        for doc in read_records(small_source, "documents")
    ]
    counts_df = count_document_tokens(spark, small_source)
    assert_same_rows(counts_df.drop("chars_within_limit"), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x" * 100_000),
        *[(1, "very long " * 300_000)] * 2,
    ]
    counts_df = compute_prefix_token_counts(make_corpus(spark, rows))
    assert_same_rows(
        counts_df.select(
            "doc_id", get_total_tokens(), get_prefix_token_count(F.lit(7))
        ),
        [(doc_id, tokens(text), tokens((text or "")[:7])) for doc_id, text in rows],
    )
    assert compute_prefix_token_counts(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("budget", [0, 3])
def test_truncation_keeps_longest_prefix_within_budget(spark, budget):
    texts = [
        "",
        "short",
        "An international understanding of information",
        "漢\U0001f9ee字 end",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        end = max(end for end in range(len(text) + 1) if tokens(text[:end]) <= budget)
        expected.append((doc_id, text[:end], tokens(text[:end]), end < len(text)))
    counts_df = compute_prefix_token_counts(make_corpus(spark, enumerate(texts)))
    assert_same_rows(truncate_to_budget(counts_df, budget), expected)
