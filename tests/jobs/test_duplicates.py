"""Test duplicate matching against a brute-force pairwise comparison of customers."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from lendflow.customers.persons import (
    customer_clusters,
    compute_customer_exposure,
    build_golden_records,
)
from lendflow.models.duplicates import (
    generate_candidate_pairs,
    normalize_customer_records,
    duplicate_match_model,
)
from lendflow.models.logistic import MODEL_QUALITY
from lendflow.payments.screening import duplicate_payments
from lendflow.sources.catalog import CUSTOMER_MASTER
from lendflow.sources.warehouse import Warehouse
from tests.support.brute_force import jaro_winkler, find_connected_components
from tests.support.records import NOON, TODAY, customer
from tests.support.tables import (
    assert_same_rows,
    read_records,
    collect_rows,
    write_table,
)


class Person(NamedTuple):
    id: str
    name: str
    born: object
    email: str | None
    ssn_ending: str | None
    ssn: str | None


def equal_and_not_null(a: object, b: object) -> bool:
    return a is not None and a == b


def parse_valid_ssn(ssn: str | None) -> str | None:
    parts = re.fullmatch(r"(?a)(\d{3})(\d\d)(\d{4})", (ssn or "").replace("-", ""))
    is_valid = (
        parts
        and all(map(int, parts.groups()))
        and parts[1] != "666"
        and parts[1] < "900"
    )
    return parts[0] if is_valid else None


@pytest.fixture(scope="module")
def people(source) -> list[Person]:
    return sorted(
        Person(
            c["customer_id"],
            f"{c['first_name']} {c['last_name']}".upper(),
            c["date_of_birth"],
            c["email"] and c["email"].lower(),
            c["ssn"][7:] if len(c["ssn"] or "") >= 7 else None,
            parse_valid_ssn(c["ssn"]),
        )
        for c in read_records(source, "customer_master")
    )


@pytest.fixture(scope="module")
def strong_pairs(people) -> list[tuple]:
    pairs = []
    for a, b in combinations(people, 2):
        flags = (
            equal_and_not_null(a.ssn, b.ssn),
            equal_and_not_null(a.email, b.email) and "@" in a.email,
            equal_and_not_null(a.born, b.born) and jaro_winkler(a.name, b.name) > 0.85,
        )
        if any(flags):
            pairs.append((a.id, b.id, *flags, jaro_winkler(a.name, b.name)))
    return pairs


@pytest.fixture(scope="module")
def masters(people, strong_pairs) -> dict[str, str]:
    return {p.id: p.id for p in people} | find_connected_components(
        [pair[:2] for pair in strong_pairs]
    )


@pytest.fixture(scope="module")
def staged_pairs(people) -> dict[tuple, float]:
    """Map each candidate match row to its similarity, which must exceed the threshold to match."""
    pairs = {}
    for a, b in combinations(people, 2):
        flags = (
            equal_and_not_null(a.ssn_ending, b.ssn_ending),
            equal_and_not_null(a.email, b.email),
            a.name == b.name,
        )
        if (similarity := 1 if any(flags) else jaro_winkler(a.name, b.name)) > 0.8:
            match_rule = (
                ("SSN", 0.99)
                if flags[0]
                else ("EMAIL", 0.95) if flags[1] else ("NAME", 0.85)
            )
            flag_strings = [str(flag).lower() for flag in flags]
            details = "SSN={};EMAIL={};NAME={};conf={}".format(
                *flag_strings, match_rule[1]
            )
            pairs[a.id, b.id, *match_rule, details, NOON] = similarity
    return pairs


@pytest.mark.parametrize("crowd", [50, 51, 5000])
def test_misspelled_name_is_candidate_at_any_block_size(spark, tmp_path, crowd):
    shared_fields = {"first_name": "John", "date_of_birth": TODAY}
    records = [
        customer(name, zip_code="12345", **shared_fields) for name in ("Smith", "Smyth")
    ]
    for i in range(crowd - 2):
        surname = "".join(random.Random(i).choices(ascii_lowercase, k=12))
        records.append(customer(surname, zip_code=str(20000 + i), **shared_fields))
    warehouse = Warehouse(spark, write_table(tmp_path, CUSTOMER_MASTER, records))
    candidate_pairs = generate_candidate_pairs(
        normalize_customer_records(warehouse.read(CUSTOMER_MASTER))
    )
    assert_same_rows(candidate_pairs, [("Smith", "Smyth")])


def test_scratch_contains_no_ssns_or_card_numbers(spark, small_source, scratch):
    duplicate_match_model(spark, small_source).collect()
    assert duplicate_payments(spark, small_source).collect()
    pii_values = {
        parse_valid_ssn(row["ssn"])
        for row in read_records(small_source, "customer_master")
    }
    pii_values |= {
        row["reference_num"] for row in read_records(small_source, "incoming_payments")
    }
    stored_values = {
        value.replace("-", "")
        for path in scratch.rglob("*.parquet")
        for row in pq.read_table(path).to_pylist()
        for value in row.values()
        if isinstance(value, str) and len(value) > 8
    }
    assert stored_values and not stored_values & {
        pii.replace("-", "") for pii in pii_values if pii
    }


def test_clusters_match_connected_components(spark, source, masters):
    cluster_sizes = Counter(masters.values())
    expected = [
        (customer_id, master_id, cluster_sizes[master_id])
        for customer_id, master_id in masters.items()
    ]
    assert_same_rows(customer_clusters(spark, source), expected)


def test_exposure_is_aggregated_per_cluster(spark, source, masters):
    sort_columns = "due_date days_past_due outstanding_balance monthly_payment_due customer_id".split()
    bills = sorted(
        read_records(source, "loan_balance"),
        key=lambda bill: [bill[c] for c in sort_columns],
    )
    loans_by_master = defaultdict(list)
    for bill in {
        bill["loan_id"]: bill for bill in bills if bill["due_date"] <= TODAY
    }.values():
        loans_by_master[masters.get(bill["customer_id"])].append(bill)
    expected = [
        (master_id, record_count, len(loans_by_master[master_id]))
        + tuple(
            sum((loan[column] for loan in loans_by_master[master_id]), 0.0)
            for column in sort_columns[2:4]
        )
        + (sum(loan["days_past_due"] > 30 for loan in loans_by_master[master_id]),)
        + (
            max(
                (loan["days_past_due"] for loan in loans_by_master[master_id]),
                default=None,
            ),
        )
        for master_id, record_count in Counter(masters.values()).items()
    ]
    assert_same_rows(compute_customer_exposure(spark, source), expected)


def test_golden_record_keeps_latest_valid_values(spark, tmp_path):
    # The SSNs and addresses are synthetic.
    old_fields = {"last_updated": None}
    new_fields = {"last_name": "Newer", "customer_since": TODAY}
    records = [
        customer(
            "C1",
            ssn="123-45-6789",
            phone_primary="5550100000",
            zip_code="12345",
            **old_fields,
        ),
        customer(
            "C2", ssn="123-45-6789", email="A@example.test", phone_primary="unknown"
        ),
        customer(
            "C3", ssn="000-00-0000", email="a@example.test", zip_code="1", **new_fields
        ),
        customer("C4"),
    ]
    merged_values = (
        "Ada Newer",
        "***-**-6789",
        None,
        "a@example.test",
        "5550100000",
        "12345",
        TODAY,
    )
    golden_records = build_golden_records(
        spark, write_table(tmp_path, CUSTOMER_MASTER, records)
    )
    assert_same_rows(
        golden_records, [("C1", 3, *merged_values), ("C4", 1, "Ada C4", *[None] * 6)]
    )


def test_match_model_finds_held_out_duplicates(spark, source, target, people):
    ssn_by_id = {person.id: person.ssn for person in people}
    predictions = collect_rows(duplicate_match_model(spark, source, target))
    for id_a, id_b, label, held_out, probability in predictions:
        assert id_a < id_b and 0.5 <= probability <= 1
        assert label == (
            int(ssn_by_id[id_a] == ssn_by_id[id_b])
            if ssn_by_id[id_a] and ssn_by_id[id_b]
            else None
        )
        assert held_out == (id_b[-1] in "13579")

    labels = [
        label
        for _, _, label, held_out, _ in predictions
        if held_out and label is not None
    ]
    actual_positives = sum(
        equal_and_not_null(a.ssn, b.ssn) and b.id[-1] in "13579"
        for a, b in combinations(people, 2)
    )
    metrics = {
        "precision": sum(labels) / len(labels),
        "recall": sum(labels) / actual_positives,
    }
    assert actual_positives >= 25 and min(metrics.values()) >= 0.9
    recorded_metrics = Warehouse(spark, source, target).read(MODEL_QUALITY)
    assert_same_rows(recorded_metrics.select("name", "value"), metrics.items())
