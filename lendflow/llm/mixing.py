"""Weighted source mixing using Pareto order sampling (Rosén, 1997).

Each source gets a target word count, and is repeated in full as many times as fit into that target.
To fill the remainder, documents are ranked by their random odds divided by their inclusion odds,
and the lowest-ranked ones are selected until their word count is closest to the remainder. The
sample size is therefore fixed: a source misses its target by at most half of one document.

Each source's sample is defined by a rank cutoff. Applying a mix is therefore a join with one row
per source, and shuffles no text unless there are too many sources to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.llm.corpus import evaluate_once, build_row_key, stored, sanitize_text
from lendflow.operators.ordering import assign_keys
from lendflow.operators.skew import salted_join, repartition_small_scan

_RANDOM_BITS = 52


@dataclass(frozen=True)
class MixConfig:
    """Output size and sampling settings for a source mix.

    The mix targets ``total_share`` times the corpus word count, and includes each document at most
    ``max_copies`` times. Inclusion odds are proportional to the column named by ``importance``, or
    to word count by default. Documents with a null or non-positive value are ranked last.
    """

    total_share: float = 1.0
    max_copies: int = 3
    importance: str | None = None
    seed: int = 0

    def __post_init__(self):
        if self.total_share < 0 or self.max_copies < 1:
            raise ValueError("a mix needs a share of at least 0 and at least one copy")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin by code point, nulls last."""
    sort_order = [F.col("source").asc_nulls_last()]
    indexed_sources = assign_keys(
        stored(docs.select("source").distinct()), "place", sort_order, start=0
    )
    weights = F.lit([float(weight) for weight in cycle])
    return indexed_sources.select(
        "source", weights[F.col("place") % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies, taken`` for each input row.

    ``weights`` has columns ``source, weight``. Null is a valid source, and sources without a
    positive weight get a target of zero. Targets are capped at ``max_copies`` times the source's
    word count, and the excess is redistributed by weight. Texts without words are never selected.
    Sampling uses a hash of id and text, so it is deterministic and treats duplicate rows alike.
    """
    return _with_copy_counts(
        docs, F.struct("doc_id", "source"), weights, config
    ).selectExpr(
        "row.*", "size", "source_size", "target", "copies", "copies * size AS taken"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of ``docs`` according to its copy count from :func:`plan_mix`."""
    plan = _with_copy_counts(docs, F.struct("*"), weights, config)
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _with_copy_counts(
    docs: DataFrame, passthrough: Column, weights: DataFrame, config: MixConfig
) -> DataFrame:
    ranked_docs = _assign_sampling_ranks(docs, passthrough, config)
    ranks = stored(ranked_docs.drop("row"))
    targets = _compute_source_targets(ranks, weights, config)
    sources = stored(
        targets.join(_compute_rank_cutoffs(ranks, targets), "origin", "left")
    )
    copy_count = "if(size = 0, 0, whole_copies + if(rank <= cut, 1, 0))"
    return salted_join(ranked_docs, sources, ["origin"], sample_from=ranks).withColumn(
        "copies", F.expr(copy_count)
    )


def _assign_sampling_ranks(
    docs: DataFrame, passthrough: Column, config: MixConfig
) -> DataFrame:
    """Compute each document's Pareto sampling rank, returning ``row, origin, size, rank``.

    ``origin`` wraps the source in a struct to make it a null-safe join key. Inclusion odds are not
    normalized, since a constant factor does not change the order within a source.
    """
    word_count = F.regexp_count(sanitize_text(), F.lit(r"\S+")).cast("long")
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), build_row_key()), 64 - _RANDOM_BITS
    )
    importance = (
        F.col(config.importance).cast("double") if config.importance else F.lit(None)
    )
    odds = F.nanvl("given", F.lit(0.0)) if config.importance else F.col("size")
    rank = F.when(odds > 0, F.col("draw") / (1 - F.col("draw")) / odds).otherwise(
        float("inf")
    )
    return (
        repartition_small_scan(docs)
        .select(
            passthrough.alias("row"),
            F.struct("source").alias("origin"),
            ((random_bits + 0.5) / 2**_RANDOM_BITS).alias("draw"),
            importance.alias("given"),
            evaluate_once(size=word_count),
        )
        .select(
            "row",
            "origin",
            "size",
            F.struct(rank.alias("odds_ratio"), "draw").alias("rank"),
        )
    )


def _compute_source_targets(
    ranks: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target, number of full copies and remaining words to sample."""
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.expr("greatest(max(nanvl(double(weight), 0)), 0) AS weight")
    )
    sources = stored(
        ranks.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .join(source_weights, "origin", "left")
        .fillna({"weight": 0.0})
        .withColumn(
            "most", F.expr(f"if(weight > 0, source_size * {config.max_copies}, 0)")
        )
    )
    target = F.least(
        "most", F.col("weight") * _compute_words_per_weight(sources, config.total_share)
    )
    return sources.withColumn("target", target).selectExpr(
        "origin",
        "documents",
        "source_size",
        "target",
        "int(floor(target / greatest(source_size, 1))) AS whole_copies",
        "target - whole_copies * source_size AS rest",
    )


def _compute_words_per_weight(sources: DataFrame, total_share: float) -> float:
    """Compute words per unit of weight by water-filling, until no more sources reach their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("most") <= F.col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))).cast(
                "double"
            ),
        ).first()
        next_estimate = (
            (total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _compute_rank_cutoffs(ranks: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``origin, cut``: the highest rank with at least half its words within the budget.

    To avoid sorting a whole source in one task, word counts are aggregated into rank bands, whose
    number and size both grow with the square root of the source's document count. Individual ranks
    are sorted only within the band that contains the cutoff.
    """
    # Finite ratios have logs well below 800, so infinite ones sort last, by their random draw.
    log_rank = F.expr("least(ln(greatest(rank.odds_ratio, 1e-300)), 800 + rank.draw)")
    banded_ranks = salted_join(
        ranks.filter("size > 0"), targets, ["origin"], "inner"
    ).select(
        "origin",
        F.floor(log_rank * F.sqrt("documents")).alias("band"),
        "rank",
        "size",
        "rest",
    )
    bands = banded_ranks.groupBy("origin", "rest", "band").agg(
        F.sum("size").alias("size"), F.max("rank").alias("rank")
    )
    bands = stored(_with_remaining_budget(bands, "band").filter("left > 0"))
    cutoff_band = bands.filter("left < size").selectExpr(
        "origin", "band", "left AS rest"
    )
    cutoff_band_ranks = (
        banded_ranks.drop("rest")
        .join(cutoff_band, ["origin", "band"])
        .groupBy("origin", "rest", "rank")
        .agg(F.sum("size").alias("size"))
    )
    return (
        bands.filter("left >= size")
        .select("origin", "rank")
        .union(
            _with_remaining_budget(cutoff_band_ranks, "rank")
            .filter("left >= size / 2")
            .select("origin", "rank")
        )
        .groupBy("origin")
        .agg(F.max("rank").alias("cut"))
    )


def _with_remaining_budget(df: DataFrame, order_by: str) -> DataFrame:
    """Add ``left``: the word budget ``rest`` minus the total size of the source's earlier rows."""
    running_total = F.sum("size").over(Window.partitionBy("origin").orderBy(order_by))
    return df.withColumn("left", F.col("rest") - (running_total - F.col("size")))
