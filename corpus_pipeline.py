"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and returns a DataFrame with the same columns as ``docs``.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendflow.llm.corpus import stored
from lendflow.llm.decontamination import drop_contaminated
from lendflow.llm.exact_dedup import drop_exact_duplicates
from lendflow.llm.jaccard_join import drop_near_duplicates
from lendflow.llm.mixing import assign_cyclic_weights, mix_sources
from lendflow.llm.quality import drop_low_quality
from lendflow.llm.queries import train_quality_model, read_table
from lendflow.session import build_session
from lendflow.sources.storage import scratch_space

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the labelled corpus."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the lowest ID."""
    return drop_exact_duplicates(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match cyclic source weights (1, 2, 3, 1, ...)."""
    return mix_sources(docs, assign_cyclic_weights(docs))


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_first_copies),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, and remove its intermediate tables afterwards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder in which to store the mix as Parquet"
    )
    args = parser.parse_args()
    with scratch_space():
        run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
