"""Compare sketch estimates with exact results, and evaluate models on held-out data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from lendflow.models import archetypes, logistic
from lendflow.models.anomalies import anomaly_hit_rates, payment_anomalies
from lendflow.models.delinquency import delinquency_model
from lendflow.payments.trends import payment_variance_quantiles, trailing_paying_loans
from lendflow.quality.profiling import column_profile
from lendflow.sources import catalog
from lendflow.sources.warehouse import Warehouse
from lendflow.specs import expand_sql
from tests.support import plain_estate
from tests.support import records as make
from tests.support.job_files import build_etl_job_file
from tests.support.tables import (
    assert_same_rows,
    query,
    read_records,
    collect_rows,
    write_table,
)


def about(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


def test_column_profile(spark, source):
    profiles = collect_rows(column_profile(spark, source))
    tables = {
        name: read_records(source, name)
        for name in {profile[0] for profile in profiles}
    }
    assert len(tables) == 4 and len(profiles) == sum(
        len(rows[0]) for rows in tables.values()
    )
    for table, column, *stats in profiles:
        row_count = len(tables[table])
        values = [row[column] for row in tables[table] if row[column] is not None]
        max_length = max(map(len, values)) if isinstance(values[0], str) else None
        assert stats == [
            row_count,
            row_count - len(values),
            max_length,
            about(len(set(values))),
        ]


def test_trailing_paying_loans(spark, source):
    exact_sql = """
        SELECT day, count(DISTINCT loan_id), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT payment_date AS day FROM incoming_payments)
        JOIN incoming_payments ON payment_date BETWEEN day - 29 AND day GROUP BY day ORDER BY day"""
    expected = [
        (day, *map(about, counts))
        for day, *counts in query(source, exact_sql).fetchall()
    ]
    assert sorted(collect_rows(trailing_paying_loans(spark, source))) == expected


def test_variance_quantiles(spark, source):
    exact_sql = """
        SELECT date_trunc('month', payment_date)::DATE, match_status, list_sort(list(variance))
        FROM {{judged_payments}} WHERE match_status LIKE '%PAYMENT' GROUP BY ALL"""
    groups = {
        row[:2]: row[2] for row in query(source, expand_sql(exact_sql)).fetchall()
    }
    actual = collect_rows(payment_variance_quantiles(spark, source))
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for month, status, count, *estimates, max_variance in actual:
        values = groups[month, status]
        assert (count, max_variance) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                values[min_rank - 1]
                <= estimate
                <= values[math.ceil((quantile + 0.005) * count) - 1]
            )


def test_delinquency_model_ranks_held_out_applications(spark, source, target):
    scored_df = delinquency_model(spark, source, target)
    labels_sql = """
        SELECT application_id, (days_past_due > 30)::INT AS label,
               CASE WHEN label IS NULL THEN 'UNLABELLED' WHEN year(application_date) < 2023
                    THEN 'TRAIN' ELSE 'TEST' END
        FROM {{loan_portfolio}}"""
    expected = query(source, expand_sql(labels_sql)).fetchall()
    assert_same_rows(
        scored_df.select("application_id", "label", "data_split"), expected
    )

    scored_pdf = scored_df.toArrow().to_pandas()
    train, test = (
        scored_pdf[scored_pdf.data_split == split] for split in ("TRAIN", "TEST")
    )
    positive_scores, negative_scores = (
        test.probability[test.label == label].to_numpy() for label in (1, 0)
    )
    auc = (positive_scores[:, None] > negative_scores).mean()
    assert scored_pdf.probability.between(0, 1).all()
    assert auc >= 0.7 and abs(train.probability.mean() - train.label.mean()) < 0.005
    metrics_df = (
        Warehouse(spark, source, target)
        .read(logistic.MODEL_QUALITY)
        .select("name", "value")
    )
    assert dict(metrics_df.collect())["area_under_roc"] == pytest.approx(auc, abs=1e-3)

    # The training set is now empty, so identical scores can only come from the stored model.
    rescored_df = delinquency_model(spark, source, target, test_from=date(1990, 1, 1))
    assert_same_rows(rescored_df.drop("data_split"), scored_df.drop("data_split"))


def test_model_without_training_data_predicts_one_half(spark, small_source):
    scored_df = delinquency_model(spark, small_source, test_from=date(1990, 1, 1))
    assert_same_rows(scored_df.select("probability").distinct(), [(0.5,)])


def test_archetypes_explain_most_of_the_variance(spark, source, target):
    def extract_features(file: plain_estate.JobFile) -> np.ndarray:
        node_types = [node.kind for node in file.nodes]
        io_counts = [
            sum(direction in node_type for node_type in node_types)
            for direction in ("Input", "Output")
        ]
        return np.log1p(
            [
                *io_counts,
                node_types.count("tMap"),
                node_types.count("tDBRow"),
                len(file.texts),
            ]
        )

    files = plain_estate.well_formed(read_records(source, "job_documents"))
    clustered_df = archetypes.job_archetypes(spark, source, target)
    assignments = {path: rest for path, *rest in collect_rows(clustered_df)}
    features = np.array([extract_features(file) for file in files])
    cluster_ids, distances = map(
        np.array, zip(*(assignments[file.path] for file in files))
    )
    assert len(assignments) == len(files) and set(cluster_ids) == set(range(8))
    centroids = np.array([features[cluster_ids == i].mean(axis=0) for i in range(8)])
    assert distances == pytest.approx(
        np.linalg.norm(features - centroids[cluster_ids], axis=1)
    )
    assert (distances**2).sum() <= 0.2 * ((features - features.mean(axis=0)) ** 2).sum()
    stored = sorted(
        collect_rows(Warehouse(spark, source, target).read(archetypes.JOB_ARCHETYPES))
    )
    assert stored == [
        (i, pytest.approx(centroids[i]), (cluster_ids == i).sum()) for i in range(8)
    ]


def test_few_distinct_feature_vectors_get_one_archetype_each(spark, tmp_path):
    documents = [
        build_etl_job_file(f"d/{i}.item", "T" * input_count, [])
        for i, input_count in enumerate([1, 1, 2])
    ]
    source = write_table(tmp_path, catalog.JOB_DOCUMENTS, documents)
    clustered_df = archetypes.job_archetypes(spark, source)
    assert_same_rows(
        clustered_df, [("d/0.item", 0, 0.0), ("d/1.item", 0, 0.0), ("d/2.item", 1, 0.0)]
    )


def test_too_few_archetypes_raises_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archetypes, "_MOST_ATTEMPTS", 2)
    documents = [build_etl_job_file(f"d/{i}.item", "T" * i, []) for i in range(6)]
    source = write_table(tmp_path, catalog.JOB_DOCUMENTS, documents)
    with pytest.raises(RuntimeError, match="unexplained"):
        archetypes.job_archetypes(spark, source, archetypes=2, unexplained=0.01)


def test_injected_anomalies_rank_above_unusual_but_consistent_payments(spark, tmp_path):
    rng = random.Random(0)
    bills, payments = [], {}
    for loan_id in map(str, range(40)):
        amount_due = rng.uniform(100, 3000)
        method = rng.choice(["ACH", "CARD", "CHECK"])
        payment_ratio, delay_days = rng.choice([(1, 0), (1, 9), (0.5, 0), (2, -3)])
        for month in range(1, 11):
            bills.append(make.bill(loan_id, amount_due, date(2023, month, 15)))
            payment_date = date(2023, month + 1, 15) + timedelta(
                delay_days + rng.randint(-1, 1)
            )
            overrides = {
                "payment_method": method,
                "reconciled": "N" if month == 10 else "Y",
            }
            payments[loan_id, month] = make.payment(
                f"{loan_id}/{month}",
                loan_id,
                amount_due * payment_ratio,
                payment_date,
                **overrides,
            )
    payments["0", 10]["payment_amount"] *= 10
    payments["1", 10]["payment_amount"] *= -1
    payments["2", 10]["payment_method"] = "CASH"
    payments["3", 10]["payment_date"] += timedelta(14)
    payments["4", 10]["loan_id"] = "unknown"
    write_table(tmp_path, catalog.LOAN_BALANCE, bills)
    source = write_table(tmp_path, catalog.INCOMING_PAYMENTS, [*payments.values()] * 2)

    ranked = payment_anomalies(spark, source).orderBy("review_rank").collect()
    assert [row.review_rank for row in ranked] == list(range(1, 41))
    assert {row.payment_id: row.reason for row in ranked[:5]} == {
        "0/10": "AMOUNT",
        "1/10": "AMOUNT",
        "2/10": "METHOD",
        "3/10": "TIMING",
        "4/10": "NO_BILL",
    }
    assert [row.needs_review for row in ranked] == [True] * 5 + [False] * 35


def test_flagged_payments_have_higher_hit_rate(spark, data_dir):
    source = str(data_dir / "sf0.01")
    counts_df = (
        anomaly_hit_rates(spark, source)
        .groupBy("needs_review")
        .sum("reviewed", "found_bad")
    )
    (_, *unflagged), (_, *flagged) = sorted(collect_rows(counts_df))
    assert flagged[1] / flagged[0] > 1.5 * unflagged[1] / unflagged[0]
    latest_reviews_sql = """SELECT arg_max(outcome, (reviewed_at, review_id)) AS outcome FROM payment_reviews
        WHERE payment_id IN (SELECT payment_id FROM incoming_payments WHERE reconciled = 'N')
        GROUP BY payment_id"""
    totals = query(
        source,
        f"SELECT count(outcome), count_if(outcome != 'FINE') FROM ({latest_reviews_sql})",
    )
    assert [tuple(np.add(flagged, unflagged))] == totals.fetchall()
