"""Near-duplicate line removal across a corpus, using only built-in Spark functions.

This is an exact set-similarity join (Xiao et al., 2008). A line's tokens are its distinct lowercase
words, sorted by ascending frequency. Candidates must pass the prefix filter (a shared prefix
token), the length filter (similar token counts) and the positional filter (enough tokens after the
shared one). They are then verified by exact Jaccard similarity.

We only need to know whether a line has an earlier match, so candidate generation and verification
both use semi joins, which stop at the first match instead of enumerating all pairs in a block.
"""

from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lendflow.llm.corpus import evaluate_once, to_exact_fraction, build_row_key, stored
from lendflow.operators.skew import (
    build_hot_key_predicate,
    salted_join,
    estimate_partition_count,
    repartition_small_scan,
)
from lendflow.session import session_settings

# Lines with up to this many tokens use a 64-bit parity mask. Mask width doubles with line length.
_TOKENS_PER_MASK_WORD = 80
_MAX_LENGTH_CLASS = 6
_SHORT_MASK_WORDS = 4
# A token's sort key is a 32-bit integer: six log-frequency bits followed by this many hash bits.
_KEY_HASH_BITS = 26
_PARTITIONS_PER_COUNT = 8
# Blocks with more lines than this are split across tasks. Does not affect results.
_LARGE_BLOCK_THRESHOLD = 10_000

# Spark sorts primitives much faster than structs, so the document key starts with a hash.
_DOC_KEY = ["doc_hash", "doc"]
# Hashes are nearly unique, so Parquet would build a dictionary only to fall back to plain encoding.
_DISABLE_DICTIONARY_CONF = {"parquet.enable.dictionary": "false"}
# Lets Spark drop non-matching rows before the shuffle, using a fixed-size runtime Bloom filter.
_RUNTIME_BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
}


def dedup_lines(
    docs: DataFrame, similarity: float = 0.8, slot_bits: int = 20
) -> DataFrame:
    """Remove near-duplicate lines, returning ``doc_id, text, n_lines, removed_lines`` for each row.

    Lines are split on line feeds, numbered from 0, and ordered by document id (nulls last) and then
    position. A line is removed if its Jaccard similarity to any earlier line is at least
    ``similarity``, even if that line is also removed. Blank lines are always retained. Rows with
    the same id and text are treated as one document and get the same result.

    Token frequencies are counted over all distinct lines, in ``2 ** slot_bits`` hash buckets that
    are sent to every task. Bucket collisions only make the token ordering less selective.
    """
    threshold = to_exact_fraction(similarity)
    text = F.coalesce("text", F.lit("")).alias("text")
    texts = _with_doc_key(
        repartition_small_scan(docs.select(build_row_key().alias("doc"), text))
    )
    with session_settings(docs.sparkSession, _DISABLE_DICTIONARY_CONF):
        lines = stored(
            _build_line_signatures(_get_first_occurrences(texts), threshold, slot_bits)
        )
        candidates = stored(_generate_candidates(lines, threshold))
        duplicates = _find_duplicate_lines(candidates, lines, texts, threshold)
        retained_lines = stored(_collect_retained_lines(lines, duplicates))
    all_indices = "sequence(0, size(lines) - 1)"
    duplicate_or_blank_indices = f"array_except({all_indices}, nvl(kept, array()))"
    removed_indices = (
        rf"filter({duplicate_or_blank_indices}, i -> lines[i] RLIKE r'\S')"
    )
    retained_indices = f"array_except({all_indices}, removed_lines)"
    return (
        texts.join(retained_lines, _DOC_KEY, "left")
        .select("doc.doc_id", "kept", evaluate_once(lines=F.split("text", "\n")))
        .select("*", evaluate_once(removed_lines=F.expr(removed_indices)))
        .select(
            "doc_id",
            F.array_join(
                F.expr(f"transform({retained_indices}, i -> lines[i])"), "\n"
            ).alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            "removed_lines",
        )
    )


def _with_doc_key(df: DataFrame) -> DataFrame:
    return df.withColumn("doc_hash", F.xxhash64("doc"))


def _group_by_document(lines: DataFrame) -> GroupedData:
    """Repartition, then group by document. Lines are too scattered for map-side aggregation."""
    keyed = _with_doc_key(lines.select("*", "place.*").drop("place"))
    return keyed.repartition(*_DOC_KEY).groupBy(*_DOC_KEY)


def _extract_distinct_words(line: Column) -> Column:
    """Return the distinct words of a lowercase line."""
    # Splitting on a literal is much cheaper than on a regex, and is enough for most lines.
    has_other_whitespace = reduce(or_, (line.contains(char) for char in "\t\v\f\r"))
    words = F.when(has_other_whitespace, F.split(line, r"\s")).otherwise(
        F.split(line, " ")
    )
    return F.array_except(words, F.lit([""]))


def _get_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return ``place`` and hashed ``tokens`` for the first occurrence of each line, ignoring case.

    Each distinct word yields one token. Hash collisions make the filters less selective, but cannot
    cause false negatives.
    """
    numbered_lines = F.posexplode_outer(F.split(F.lower("text"), "\n")).alias(
        "line_no", "line"
    )
    return (
        texts.select("doc", numbered_lines)
        .filter("line != ''")
        .select(
            F.struct("doc", "line_no").alias("place"),
            F.xxhash64("line").alias("digest"),
            F.xxhash64(F.octet_length("line"), "line").alias("second_digest"),
            F.transform(
                _extract_distinct_words(F.col("line")), lambda word: F.hash(word)
            ).alias("tokens"),
        )
        .groupBy("digest", "second_digest")
        .agg(F.expr("min_by(struct(place, tokens), place) AS first"))
        .select(F.explode(F.array("first")).alias("first"))
        .select("first.*")
        .filter("size(tokens) > 0")
    )


def _estimate_log_frequencies(lines: DataFrame, slot_bits: int) -> Column:
    """Return an array of log-scaled token counts per hash bucket, each between -32 and 31."""
    spark = lines.sparkSession
    # Each task emits a partial count for every bucket it sees, so fewer tasks shuffle less data.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_partition_count(lines) // _PARTITIONS_PER_COUNT,
    )
    tokens = lines.coalesce(num_partitions).select(F.explode_outer("tokens"))
    bucket_ids = tokens.selectExpr(f"bigint(col & {(1 << slot_bits) - 1}) AS id")
    counts = bucket_ids.union(spark.range(1 << slot_bits)).groupBy("id").count()
    sorted_buckets = (
        "sort_array(collect_list(id << 6 | least(floor(2 * log2(count)), 63)))"
    )
    return counts.selectExpr(
        f"transform({sorted_buckets}, slot -> tinyint((slot & 63) - 32))"
    ).scalar()


def _build_line_signatures(
    lines: DataFrame, threshold: Fraction, slot_bits: int
) -> DataFrame:
    """Build each line's signature for candidate filtering: ``line_id, place, size, prefix, masks``.

    Tokens are sorted by frequency and then by hash. A line gets a mask for its own length class,
    and for each longer class that could contain a match.
    """
    frequency_bits = f"commonness[token & {(1 << slot_bits) - 1}] << {_KEY_HASH_BITS}"
    # Spark only uses its primitive array sort when the element type is non-nullable.
    sort_key = f"coalesce({frequency_bits} | token & {(1 << _KEY_HASH_BITS) - 1}, 0)"
    max_unmatched_tokens = f"size * {threshold.denominator - threshold.numerator}L div {threshold.denominator}"
    max_match_size = f"size * {threshold.denominator}L div {threshold.numerator}"
    class_range = _build_length_class_sql("size"), _build_length_class_sql(
        max_match_size
    )
    lines_with_size = lines.withColumn("size", F.size("tokens"))
    sorted_tokens = f"sort_array(transform(tokens, token -> {sort_key}))"
    return (
        _with_masks(lines_with_size, *class_range)
        .withColumn("commonness", _estimate_log_frequencies(lines, slot_bits))
        .selectExpr(
            "place",
            "size",
            f"slice({sorted_tokens}, 1, int({max_unmatched_tokens}) + 1) prefix",
            "masks",
        )
        .withColumn("line_id", F.monotonically_increasing_id())
    )


def _with_masks(lines: DataFrame, min_class: str, max_class: str) -> DataFrame:
    """Add ``masks``: a parity bitmask of ``2 ** c`` 64-bit words for each length class ``c``.

    Each token flips one bit. The hashed ``tokens`` are split into four value ranges (quarters). The
    three narrowest masks are XOR-folded from the quarters' parity words, and wider masks subdivide
    each quarter. Most lines need only the narrowest mask, and skip both the sort and the split.
    """

    def build_parity_sql(tokens: str) -> str:
        return f"aggregate({tokens}, 0L, (bits, token) -> bits ^ (1L << token))"

    boundaries = [str(quarter << 30) for quarter in (-1, 0, 1)]
    split_positions = [
        "0",
        *(f"int(array_position(ordered, {b}))" for b in boundaries),
        "size(ordered) + 1",
    ]
    quarters = (
        f"slice(ordered, {low} + 1, {high} - {low} - 1)"
        for low, high in pairwise(split_positions)
    )
    sorted_tokens = f"if(highest = 0, NULL, sort_array(concat(tokens, array({', '.join(boundaries)}))))"
    unsplit_parity = f"array({build_parity_sql('tokens')}, 0L, 0L, 0L)"
    quarter_parities = f"transform(quarters, quarter -> {build_parity_sql('quarter')})"
    folded_masks = (
        "array(array(q[0] ^ q[1] ^ q[2] ^ q[3]), array(q[0] ^ q[1], q[2] ^ q[3]), q)"
    )
    last_part = "((1 << class - 2) - 1)"
    part_parity = build_parity_sql(
        f"filter(quarter, token -> (shiftright(token, 6) & {last_part}) = part)"
    )
    wide_mask = f"transform(quarters, quarter -> transform(sequence(0, {last_part}), part -> {part_parity}))"
    class_mask = f"if(class <= 2, {folded_masks}[class], flatten({wide_mask}))"
    narrow_masks = f"slice({folded_masks}, lowest + 1, highest - lowest + 1)"
    masks = f"if(highest <= 2, {narrow_masks}, transform(sequence(lowest, highest), class -> {class_mask}))"
    return (
        lines.withColumns({"lowest": F.expr(min_class), "highest": F.expr(max_class)})
        .withColumn("ordered", F.expr(sorted_tokens))
        .withColumn("quarters", F.array(*map(F.expr, quarters)))
        .withColumn(
            "q", F.expr(f"if(ordered IS NULL, {unsplit_parity}, {quarter_parities})")
        )
        .withColumn("masks", F.expr(masks))
    )


def _build_length_class_sql(size: str) -> str:
    length_class = f"ceil(log2(({size}) / {_TOKENS_PER_MASK_WORD}))"
    return f"int(least(greatest({length_class}, 0), {_MAX_LENGTH_CLASS}))"


def _build_similarity_predicate(overlap: str, threshold: Fraction) -> str:
    """Build SQL checking that ``overlap`` tokens shared by ``x`` and ``y`` meet the threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (
        f"({overlap}) * {numerator + denominator}L >= (x.size + y.size) * {numerator}L"
    )


def _generate_candidates(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``block, line_id`` for each prefix token on which a line has a candidate match.

    The length and positional filters are combined in ``reach``: the size of the longest line that
    the tokens from this position on could still match. The masks tighten the overlap bound, since
    each differing bit implies a token that appears in only one of the two lines.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    line_masks = lines.select(
        "line_id", "size", "prefix", F.explode("masks").alias("mask")
    )
    # Pairs join in the longer line's class, so the shorter line only needs postings that reach it.
    class_lower_bound = f"size(mask) div 2 * {_TOKENS_PER_MASK_WORD}"
    can_match_in_class = f"greatest(size, reach) > {class_lower_bound}"

    def find_candidates(
        mask_filter: str, mask_columns: dict[str, str], hamming_distance: str
    ) -> DataFrame:
        postings = (
            line_masks.filter(mask_filter)
            .selectExpr("*", "posexplode(prefix) AS (position, token)")
            .selectExpr(
                "*",
                f"(size - position) * {numerator + denominator}L div {numerator} - size AS reach",
            )
            .filter(can_match_in_class)
            .selectExpr(
                "token * 128L + size(mask) AS block",
                "line_id",
                "size",
                "reach",
                *(f"{expr} AS {name}" for name, expr in mask_columns.items()),
            )
        )
        length_condition = "x.size <= y.reach AND y.size <= x.reach"
        mask_condition = _build_similarity_predicate(
            f"x.size + y.size - ({hamming_distance}) >> 1", threshold
        )
        return _find_matches_within_blocks(
            postings, ["size", "reach"], length_condition, mask_condition
        )

    # A lambda in the join condition disables whole-stage codegen, so only long masks use one.
    short_mask_columns = {
        f"part_{i}": f"nvl(get(mask, {i}), 0)" for i in range(_SHORT_MASK_WORDS)
    }
    unrolled_distance = " + ".join(
        f"bit_count(x.{name} ^ y.{name})" for name in short_mask_columns
    )
    array_distance = "reduce(zip_with(x.mask, y.mask, (a, b) -> bit_count(a ^ b)), 0, (a, b) -> a + b)"
    short_candidates = find_candidates(
        f"size(mask) <= {_SHORT_MASK_WORDS}", short_mask_columns, unrolled_distance
    )
    return short_candidates.union(
        find_candidates(
            f"size(mask) > {_SHORT_MASK_WORDS}", {"mask": "mask"}, array_distance
        )
    )


def _find_duplicate_lines(
    candidates: DataFrame, lines: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``place`` of each candidate verified as a near duplicate of an earlier line.

    Similar lines share many prefix tokens, so blocks with the same minimum line id are merged
    before the words are fetched. The result may contain repeated rows.
    """
    representatives = stored(
        candidates.groupBy("block").agg(F.min("line_id").alias("leader"))
    )
    blocks = stored(
        salted_join(candidates, representatives, ["block"], "inner")
        .groupBy("line_id")
        .agg(F.collect_set("leader").alias("blocks"))
    )
    # Spark only builds a runtime Bloom filter from a filtered side, so both joins add a predicate.
    with session_settings(texts.sparkSession, _RUNTIME_BLOOM_FILTER_CONF):
        candidates_by_doc = stored(
            _group_by_document(
                lines.join(blocks.filter("size(blocks) > 0"), "line_id")
            ).agg(F.expr("collect_list(struct(line_no, size, blocks)) AS wanted"))
        )
        candidate_lines = stored(
            texts.join(candidates_by_doc.filter("size(wanted) > 0"), _DOC_KEY)
            .select("doc", "wanted", evaluate_once(lines=F.split("text", "\n")))
            .selectExpr(
                "doc",
                "inline(transform(wanted, w -> struct(w, lower(lines[w.line_no]))))",
            )
            .toDF("doc", "wanted", "line")
        )
    block_members = candidate_lines.select(
        "doc", "wanted.*", _extract_distinct_words(F.col("line")).alias("tokens")
    ).selectExpr(
        "struct(doc, line_no) AS line_id", "size", "tokens", "explode(blocks) AS block"
    )
    length_condition = _build_similarity_predicate("least(x.size, y.size)", threshold)
    is_similar = _build_similarity_predicate(
        "size(array_intersect(x.tokens, y.tokens))", threshold
    )
    match_condition = f"y.line_id < x.line_id AND {is_similar}"
    return _find_matches_within_blocks(
        block_members, ["size"], length_condition, match_condition
    ).selectExpr("line_id AS place")


def _collect_retained_lines(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect ``kept`` per document: the line numbers in ``lines`` but not in ``duplicates``."""
    first_occurrences = lines.selectExpr("place", "false AS is_matched")
    flagged = first_occurrences.union(
        duplicates.selectExpr("place", "true AS is_matched")
    )
    retained_indices = "array_except(collect_list(line_no), collect_list(line_no) FILTER (WHERE is_matched))"
    return _group_by_document(flagged).agg(F.expr(retained_indices).alias("kept"))


def _find_matches_within_blocks(
    df: DataFrame, shape_columns: list[str], prefilter: str, match_condition: str
) -> DataFrame:
    """Return ``block, line_id`` for each row ``x`` that matches another row ``y`` in its block.

    ``prefilter`` is the part of the join condition that uses only ``shape_columns``. Hot blocks are
    split by those columns and salted across all tasks. Each row first probes one salt bucket per
    compatible shape, which almost always finds a match for a near duplicate. Only unmatched rows
    then probe all buckets of those shapes. The result may contain repeated rows.
    """

    def semi_join(probes: DataFrame, index: DataFrame, *extra_keys: str) -> DataFrame:
        keys_equal = " AND ".join(
            f"x.{key} = y.{key}" for key in ("block", *extra_keys)
        )
        join_condition = F.expr(
            f"{keys_equal} AND {prefilter} AND x.line_id != y.line_id AND {match_condition}"
        )
        matches = probes.alias("x").join(
            index.alias("y").hint("merge"), join_condition, "left_semi"
        )
        return matches.select("block", "line_id")

    is_hot = build_hot_key_predicate(df, ["block"], _LARGE_BLOCK_THRESHOLD)
    if is_hot is None:
        return semi_join(df, df)

    regular_rows = df.filter(~is_hot)
    hot_rows = df.filter(is_hot)
    salt = F.pmod(F.xxhash64("line_id"), F.lit(estimate_partition_count(df)))
    salted = hot_rows.withColumns({"shape": F.struct(*shape_columns), "share": salt})
    salts_by_shape = stored(
        salted.groupBy("block", "shape").agg(F.collect_set("share").alias("shares"))
    )

    def probe_buckets(probe_rows: DataFrame, salt_expr: str) -> DataFrame:
        probes = probe_rows.selectExpr("block", "struct(*) AS x")
        target_shapes = salts_by_shape.withColumnRenamed("shape", "y")
        compatible = salted_join(
            probes, target_shapes, ["block"], "inner", sample_from=hot_rows
        ).filter(prefilter)
        salted_probes = compatible.selectExpr(
            "x.*", "y AS shape", f"{salt_expr} AS share"
        )
        return semi_join(salted_probes, salted, "shape", "share")

    first_pass = stored(
        probe_buckets(
            hot_rows, "shares[pmod(hash(x.line_id), size(shares))]"
        ).distinct()
    )
    second_pass = probe_buckets(
        hot_rows.join(first_pass, ["block", "line_id"], "left_anti"), "explode(shares)"
    )
    return semi_join(regular_rows, regular_rows).union(first_pass).union(second_pass)
