"""Language identification with a bidirectional recurrent network over UTF-8 bytes.

Spark draws a bounded sample of excerpts, the network is trained on it in NumPy, and tasks then run
inference on the full texts. Each text is split into consecutive windows, so that the windows of a
long text can be batched. Every byte gets a probability for each language, and these are mean-pooled
per document. No text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.corpus import stored, select_texts, sanitize_text
from lendflow.llm.gru import PAD_TOKEN_ID, Network, train
from lendflow.llm.words import (
    flatten_bytes,
    build_list_array,
    sizes_to_offsets,
    chunk_text_batches,
)
from lendflow.operators.skew import salted_join

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 128

_WINDOW_BATCH_SIZE = 512


def fit_language_model(
    docs: DataFrame, max_excerpts: int = 16_000, units: int = 8, steps: int = 250
) -> "LanguageModel":
    """Train a classifier for the ``lang`` column on at most ``max_excerpts`` windows of text.

    Sampling is stratified equally by language, with excerpts taken at hash-based offsets. Rows
    without a language or text are ignored; a model with no training data always predicts ``und``.
    """
    labelled_docs = docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", "lang", sanitize_text().cast("binary").alias("bytes")
    )
    language_counts = stored(labelled_docs.groupBy("lang").count())
    samples_per_language = max_excerpts / max(1, language_counts.count())
    rounding_noise = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 50)) / (1 << 50)
    samples_per_doc = F.floor(
        samples_per_language / F.col("count") + rounding_noise
    ).cast("int")
    num_offsets = F.greatest(F.length("bytes") - WINDOW_BYTES + 1, F.lit(1))
    start = (F.pmod(F.xxhash64("doc_id", "pos"), num_offsets) + 1).cast("int")
    excerpts = (
        salted_join(labelled_docs, language_counts, ["lang"], "inner")
        .filter(F.length("bytes") > 0)
        .select("*", F.posexplode(F.array_repeat(F.lit(0), samples_per_doc)))
        .select(
            "lang", F.substring("bytes", start, F.lit(WINDOW_BYTES)).alias("excerpt")
        )
        .orderBy(F.xxhash64("excerpt"), "lang")
        .limit(max_excerpts)
        .toArrow()
    )
    if not excerpts.num_rows:
        return LanguageModel(
            (UNDETERMINED_LANGUAGE,), Network.initial(1, 1, np.random.default_rng(0))
        )
    languages, labels = np.unique(excerpts["lang"].to_numpy(), return_inverse=True)
    windows, _ = build_byte_windows(excerpts["excerpt"].combine_chunks())
    return LanguageModel(tuple(languages), train(windows, labels, units, steps))


def identify_languages(docs: DataFrame, model: "LanguageModel") -> DataFrame:
    """Return ``doc_id, lang_pred, score, probabilities, byte_shares`` for each input row.

    ``score`` is the pooled probability of the predicted language. The two maps give each language's
    pooled probability and its fraction of the bytes, which helps detect mixed-language documents.
    A text with no letters is ``und`` with a score of 0. Ids are passed through unchanged.
    """

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            probabilities, byte_shares = model.pool(chunk["text"])
            offsets = np.arange(len(chunk) + 1) * len(model.languages)
            columns = {
                "doc_id": chunk["doc_id"],
                "has_letter": pc.match_substring_regex(chunk["text"], r"\p{L}"),
                "pooled": build_list_array(probabilities.ravel(), offsets),
                "shares": build_list_array(byte_shares.ravel(), offsets),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, has_letter boolean, pooled array<double>, shares array<double>"
    )
    languages = F.lit(list(model.languages))
    top_language = F.element_at(
        languages, F.array_position("pooled", F.array_max("pooled")).cast("int")
    )
    language = F.when(F.col("has_letter"), top_language).otherwise(
        UNDETERMINED_LANGUAGE
    )
    score = F.when(
        language != UNDETERMINED_LANGUAGE, F.least(F.array_max("pooled"), F.lit(1.0))
    )
    return (
        select_texts(docs)
        .mapInArrow(classify_batches, schema)
        .select(
            "doc_id",
            language.alias("lang_pred"),
            score.otherwise(0.0).alias("score"),
            F.map_from_arrays(languages, "pooled").alias("probabilities"),
            F.map_from_arrays(languages, "shares").alias("byte_shares"),
        )
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: tuple[str, ...]
    network: Network

    def pool(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean byte probability and fraction of bytes assigned, by text and language."""
        windows, text_idx = build_byte_windows(texts)
        sums = np.zeros((2, len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            byte_probs = self.network.probabilities(windows[batch])
            is_predicted = (byte_probs == byte_probs.max(axis=0)) & (byte_probs > 0)
            np.add.at(
                sums[0], text_idx[batch], byte_probs.sum(axis=1, dtype=np.float64).T
            )
            np.add.at(sums[1], text_idx[batch], is_predicted.sum(axis=1).T)
        return tuple(sums / np.maximum(sums.sum(axis=2, keepdims=True), 1e-30))


def build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded, fixed-length byte windows; also return each window's text index."""
    data, offsets = flatten_bytes(texts)
    counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    starts = (
        offsets[text_idx]
        + (np.arange(len(text_idx)) - sizes_to_offsets(counts)[text_idx]) * WINDOW_BYTES
    )
    valid_mask = np.arange(WINDOW_BYTES) < (offsets[text_idx + 1] - starts)[:, None]
    windows = np.full(valid_mask.shape, PAD_TOKEN_ID, np.int16)
    windows[valid_mask] = np.frombuffer(data, np.uint8)
    return windows, text_idx
