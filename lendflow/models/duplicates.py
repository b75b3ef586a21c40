"""Entity resolution model for duplicate customers. SSNs are used for labels, never as features."""

from itertools import combinations, permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.identifiers import (
    is_valid_email,
    is_valid_ssn,
    pseudonymize,
    normalize_ssn,
)
from lendflow.functions.text import clean_upper, extract_digits
from lendflow.models import logistic
from lendflow.operators.ordering import assign_keys
from lendflow.operators.pairs import pairs_in_blocks
from lendflow.session import run_concurrently
from lendflow.sources.catalog import CUSTOMER_MASTER
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Place, Warehouse

MODEL_NAME = "duplicate_match"

_IDENTIFYING_FIELDS = ("birth", "email", "phone", "street")
_LOW_SELECTIVITY_FIELDS = ("given", "family", "zip")
# A pair is a candidate if it matches on every field of any blocking key. No field is used alone or
# with just one name, so placeholders and branch addresses create no oversized blocks at any scale.
_BLOCKING_KEYS = (
    *combinations(_IDENTIFYING_FIELDS, 2),
    *(
        (field, *others)
        for field in _IDENTIFYING_FIELDS
        for others in combinations(_LOW_SELECTIVITY_FIELDS, 2)
    ),
    _LOW_SELECTIVITY_FIELDS,
    ("given", "family", "left(birth, 4)"),
)
# Fuzzy blocking keys: the birth year-month or email matches, and one name may have a typo anywhere.
_TYPO_BLOCKING_KEYS = tuple(
    (field, *names)
    for field in ("left(birth, 7)", "email")
    for names in permutations(("given", "family"))
)
_DETAIL_FIELDS = ("birth", "email", "phone", "street", "zip")
_SIMILARITY_SQL = """1 - levenshtein(first.{0}, second.{0})
    / greatest(length(first.{0}), length(second.{0}), 1)"""
_FEATURES = {
    "given_likeness": _SIMILARITY_SQL.format("given"),
    "family_likeness": _SIMILARITY_SQL.format("family"),
    "birth_near": "int((levenshtein(first.birth, second.birth) <= 2) IS TRUE)",
    # Encode a match as 1 and a mismatch as -1 so that a missing value (0) is neutral.
    **{
        f"{c}_agrees": f"nvl(2 * int(first.{c} = second.{c}) - 1, 0)"
        for c in _DETAIL_FIELDS
    },
}
_IS_HELD_OUT = r"{} RLIKE r'[13579]\z'"


def normalize_customer_records(customers: DataFrame) -> DataFrame:
    """Normalize names and contact details, replacing blank or invalid details with null."""
    ssn = F.col("ssn")
    email = F.col("email")
    phone = extract_digits("phone_primary")
    return customers.select(
        "customer_id",
        F.when(is_valid_ssn(ssn), pseudonymize(normalize_ssn(ssn))).alias("ssn"),
        clean_upper("first_name").alias("given"),
        clean_upper("last_name").alias("family"),
        F.expr("string(date_of_birth) AS birth"),
        F.when(is_valid_email(email), clean_upper(email)).alias("email"),
        F.when(F.length(phone) >= 10, F.right(phone, F.lit(10))).alias("phone"),
        F.nullif(clean_upper("address_line1"), F.lit("")).alias("street"),
        F.nullif(F.left(extract_digits("zip_code"), F.lit(5)), F.lit("")).alias("zip"),
    )


def build_pair_features(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return customer IDs, label, ``held_out`` flag and features for each ``id_1, id_2`` pair."""
    for side, key in (("first", "id_1"), ("second", "id_2")):
        pairs = pairs.join(
            records.selectExpr(f"customer_id AS {key}", f"struct(*) AS {side}"), key
        )
    return pairs.selectExpr(
        "first.customer_id AS customer_id_1",
        "second.customer_id AS customer_id_2",
        "int(first.ssn = second.ssn) AS label",
        f"{_IS_HELD_OUT.format('second.customer_id')} AS held_out",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )


def duplicate_match_model(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    version: str = "v1",
) -> DataFrame:
    """Return predicted duplicate pairs and save precision and recall on the holdout set.

    If ``version`` has no stored weights, train it first. Pairs whose greater ID ends in an odd
    digit are held out of training.
    """
    warehouse = Warehouse(spark, source, target)
    records = materialize(normalize_customer_records(warehouse.read(CUSTOMER_MASTER)))
    candidates, actual_positives = run_concurrently(
        spark,
        lambda: materialize(
            build_pair_features(generate_candidate_pairs(records), records)
        ),
        lambda: _count_held_out_duplicates(records),
    )
    if logistic.load_weights(warehouse, MODEL_NAME, version) is None:
        examples = candidates.union(
            build_pair_features(_sample_shared_value_pairs(records), records)
        )
        training = materialize(examples.filter("label IS NOT NULL AND NOT held_out"))
        weights = logistic.fit_logistic(training, list(_FEATURES), shrinkage=0.002)
        logistic.save_model_values(
            warehouse, logistic.MODEL_WEIGHTS, MODEL_NAME, version, weights
        )

    probability = logistic.probability(
        logistic.load_weights(warehouse, MODEL_NAME, version)
    )
    matches = candidates.withColumn("match_probability", probability).filter(
        "match_probability >= 0.5"
    )
    held_out = matches.filter("held_out")
    predicted_positives, true_positives = held_out.selectExpr(
        "count(label)", "count_if(label = 1)"
    ).first()
    metrics = {
        "precision": (
            true_positives / predicted_positives if predicted_positives else None
        ),
        "recall": true_positives / actual_positives if actual_positives else None,
    }
    logistic.save_model_values(
        warehouse, logistic.MODEL_QUALITY, MODEL_NAME, version, metrics
    )
    return matches.drop(*_FEATURES)


def generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Return the ``id_1, id_2`` pairs that share a blocking key.

    Whether a pair is a candidate depends only on its two records.
    """

    def build_key_sql(*fields: str) -> str:
        return " || '|' || ".join(fields)

    def build_fuzzy_keys_sql(*fields: str) -> str:
        """Build SQL for key variants with at most one character deleted from the last field.

        Values that differ by one typo share at least one variant.
        """
        *exact_fields, fuzzy_field = fields
        variant = f"overlay({fuzzy_field}, '', place, 1)"
        return f"transform(sequence(1, length({fuzzy_field}) + 1), place -> {build_key_sql(*exact_fields, variant)})"

    key_exprs = [f"array({build_key_sql(*fields)})" for fields in _BLOCKING_KEYS]
    key_exprs += [
        f"array_distinct({build_fuzzy_keys_sql(*fields)})"
        for fields in _TYPO_BLOCKING_KEYS
    ]
    block_members = (
        records.selectExpr(
            "customer_id", f"posexplode(array({', '.join(key_exprs)})) AS (kind, keys)"
        )
        .withColumn("key", F.explode("keys"))
        .filter("key IS NOT NULL")
        .selectExpr("customer_id AS id", "xxhash64(kind, key) AS block")
    )
    return pairs_in_blocks(block_members)


def _sample_shared_value_pairs(records: DataFrame) -> DataFrame:
    """Sample one pair for each field value shared by multiple records.

    Nearly all candidate pairs are duplicates, so these supply negative examples: different
    customers with a value in common. The sample size is bounded by the number of distinct values.
    """
    fields_sql = ", ".join(("given", "family", *_DETAIL_FIELDS))
    return (
        records.selectExpr(
            "customer_id", f"posexplode(array({fields_sql})) AS (detail, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("detail", "value")
        .agg(F.min("customer_id").alias("id_1"), F.max("customer_id").alias("id_2"))
        .filter("id_1 < id_2")
    )


def _count_held_out_duplicates(records: DataFrame) -> int:
    """Count held-out pairs that share an SSN, using record ranks to avoid enumerating the pairs."""
    labelled = records.select("ssn", "customer_id").dropna()
    is_held_out = _IS_HELD_OUT.format("customer_id")
    per_ssn = (
        assign_keys(labelled, "rank", ["ssn", "customer_id"])
        .groupBy("ssn")
        .agg(
            F.expr(f"sum(if({is_held_out}, CAST(rank AS decimal(28,0)), 0)) AS ranks"),
            F.expr(
                f"count_if({is_held_out}) * CAST(min(rank) AS decimal(18,0)) AS lowest_ranks"
            ),
        )
    )
    return int(per_ssn.selectExpr("nvl(sum(ranks - lowest_ranks), 0)").first()[0])
