"""Quality classification using a sparse, interpretable rule ensemble over document-level features.

Features and rules are both native Spark expressions, so scoring is a single scan with no shuffle or
Python UDFs. ``print(model)`` lists the rules.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.llm.corpus import evaluate_once, stored, select_texts, sanitize_text
from lendflow.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from lendflow.operators.skew import repartition_small_scan

# Maps each feature name to its (numerator, denominator) SQL expressions.
_FEATURE_RATIOS = {
    "word_count": ("size(words)", "1"),
    "word_length": ("n_chars", "size(words)"),
    "line_length": ("size(words)", "size(lines)"),
    "distinct_words": ("size(array_distinct(words))", "size(words)"),
    "doubled_words": (
        "size(filter(words, (word, i) -> word = get(words, i + 1)))",
        "size(words)",
    ),
    "distinct_lines": ("size(array_distinct(lines))", "size(lines)"),
    "finished_lines": (
        "size(filter(lines, line -> endswith(line, '.') OR endswith(line, '?')))",
        "size(lines)",
    ),
    "full_stops": (
        "octet_length(text) - octet_length(replace(text, '.'))",
        "size(words)",
    ),
    "commas": ("octet_length(text) - octet_length(replace(text, ','))", "size(words)"),
    "capitals": (r"length(regexp_replace(marks, r'\P{Lu}+', ''))", "n_chars"),
    "digits": (r"length(regexp_replace(marks, r'\P{N}+', ''))", "n_chars"),
    "symbols": (
        r"length(regexp_replace(marks, r'[\p{L}\p{N}\p{M}]+', ''))",
        "size(words)",
    ),
}
FEATURE_NAMES = tuple(_FEATURE_RATIOS)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a model of ``labels.quality`` (1 is good) on at most ``max_examples`` labelled documents.

    Training uses the documents with the lowest id hashes. Labels with a null id or value are
    ignored, conflicting labels resolve to the minimum, and examples are deduplicated. If there are
    no training examples, the model scores every text 0.5.
    """
    doc_labels = stored(
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).cast("double").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Prefilter so that only about 2 * max_examples rows are sorted, regardless of the label count.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = doc_labels.filter(sample_key * doc_labels.count() <= 2 * max_examples)
    sampled_labels = stored(
        candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    )
    labelled_docs = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    examples = (
        _with_features(labelled_docs, F.struct("doc_id", "label"))
        .select("row.*", *FEATURE_NAMES)
        .distinct()
        .orderBy("doc_id", *FEATURE_NAMES)
        .limit(max_examples)
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in FEATURE_NAMES}
    return fit_rule_ensemble(features, np.asarray(examples["label"]), penalty=penalty)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the feature values for each input row.

    Empty texts have all-zero features and are scored normally. Ids are passed through unchanged.
    """
    return _with_features(select_texts(docs), F.struct("doc_id")).select(
        "row.doc_id", model.probability().alias("score"), *FEATURE_NAMES
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``."""
    featurized = _with_features(repartition_small_scan(docs), F.struct("*"))
    return featurized.filter(model.probability() >= min_score).select("row.*")


def _with_features(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Return ``passthrough`` as the column ``row``, followed by the feature columns."""
    tokenized = docs.select(
        passthrough.alias("row"), sanitize_text().alias("text")
    ).select(
        "*",
        evaluate_once(
            n_chars=F.length("text"),
            words=F.array_remove(F.split("text", r"\s"), ""),
            lines=F.array_remove(F.split("text", "\n"), ""),
            # Strip the most common prose characters so the character-class counts scan less text.
            marks=F.regexp_replace("text", r"[a-z\s.,]+", ""),
        ),
    )
    features = {
        name: F.expr(f"({numerator}) / greatest({denominator}, 1)")
        for name, (numerator, denominator) in _FEATURE_RATIOS.items()
    }
    return tokenized.select("row", evaluate_once(**features))
