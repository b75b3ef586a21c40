"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row size rank digest score words lines copies origin draw count".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "12345 !!!",
    "naïve Ünïcode 漢字 \U0001f642\x00end",
]


def make_corpus(
    spark: SparkSession, rows: Iterable[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Build a corpus with ``doc_id, text``, ``extra_ddl`` and columns to test name collisions."""
    docs = create_df(
        spark, ", ".join(filter(None, ["doc_id long, text string", extra_ddl])), rows
    )
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def generate_random_words(
    rng: random.Random, length: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(2)
        )
    return words
