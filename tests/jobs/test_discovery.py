"""End-to-end tests for the discovery run and its reports, using job files on disk."""

import json
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from lendflow.estate.manifest import compute_estate_summary
from lendflow.plans.discovery import conversion_progress, discovery_run, job_manifest
from tests.support import plain_estate
from tests.support.odd_rows import FAKE_PASSWORD
from tests.support.records import NOON
from tests.support.tables import assert_same_rows, create_df, read_records, collect_rows


@pytest.fixture(scope="module")
def documents(source) -> list[dict]:
    return read_records(source, "job_documents")[-60:]


@pytest.fixture(scope="module")
def run(spark, documents, tmp_path_factory) -> tuple[str, str, list[tuple]]:
    """Run discovery once and return the jobs directory, output directory and summary rows."""
    jobs_dir = tmp_path_factory.mktemp("jobs")
    output_dir = tmp_path_factory.mktemp("output")
    for document in documents:
        (jobs_dir / document["path"]).parent.mkdir(parents=True, exist_ok=True)
        (jobs_dir / document["path"]).write_text(document["xml"])
    return (
        str(jobs_dir),
        str(output_dir),
        collect_rows(discovery_run(spark, str(jobs_dir), str(output_dir))),
    )


def read_section(output_dir: str, name: str) -> list[dict]:
    part_files = sorted(Path(output_dir, "reports", name).glob("part-*"))
    return [
        json.loads(line)
        for part in part_files
        for line in part.read_text().splitlines()
    ]


def get_output_tables(file: plain_estate.JobFile) -> list[str]:
    return [
        n.unquoted("TABLE")
        for n in file.nodes
        if "Output" in n.kind and n.unquoted("TABLE")
    ]


def test_summary_matches_expected_totals(documents, run):
    _, output_dir, summary = run
    files = plain_estate.well_formed(documents)
    scored_jobs = read_section(output_dir, "complexity_report.json/jobs")
    tier_counts = Counter(job["tier"] for job in scored_jobs)
    total_effort = sum(Decimal(str(job["effort_hours"])) for job in scored_jobs)
    assert summary == [
        (
            len(files),
            sum(document["path"].endswith(".item") for document in documents)
            - len(files),
            sum(len(file.nodes) for file in files),
            sum(len(file.connections) for file in files),
            len({file.domain for file in files}),
            len(plain_estate.dependencies(files)),
            len({table for file in files for table in get_output_tables(file)}),
            *(tier_counts[tier] for tier in ("STRAIGHTFORWARD", "MODERATE", "COMPLEX")),
            float(total_effort),
            float((total_effort / len(files)).quantize(Decimal("0.1"), ROUND_HALF_UP)),
            0,
        )
    ]


def test_standalone_summary_matches_discovery_run(spark, run):
    jobs_dir, _, summary = run
    assert_same_rows(compute_estate_summary(spark, jobs_dir), summary)


def test_reports_are_sorted_complete_and_contain_no_passwords(run):
    _, output_dir, _ = run
    scores = [
        job["complexity_score"]
        for job in read_section(output_dir, "complexity_report.json/jobs")
    ]
    assert scores == sorted(scores, reverse=True)
    assert {"path": "odd/trailing_0.1.item"} in read_section(
        output_dir, "job_inventory.json/malformed"
    )
    peer_job = {
        "job_id": "odd/peer",
        "reads": ["ODD_LOOP"],
        "writes": ["ODD_END", "ODD_LOOP"],
    }
    assert {"path": "odd/peer_0.9.item", **peer_job} in read_section(
        output_dir, "dependency_graph.json/jobs"
    )
    for name in ("edges", "shared_parameters", "routine_usage"):
        graph_rows = read_section(output_dir, f"dependency_graph.json/{name}")
        manifest_rows = read_section(
            output_dir, f"migration_manifest.json/dependency_graph/{name}"
        )
        assert graph_rows and sorted(map(str, manifest_rows)) == sorted(
            map(str, graph_rows)
        )
    assert not any(
        FAKE_PASSWORD in part.read_text() for part in Path(output_dir).rglob("part-*")
    )


def test_manifest_is_rebuilt_from_stored_reports_only(spark, documents, run, tmp_path):
    _, output_dir, _ = run
    statuses = create_df(
        spark, "path string, conversion_status string", [("top.item", "COMPLETE")]
    )
    manifest = job_manifest(
        spark, str(tmp_path), output_dir, start_at="complexity", statuses=statuses
    )
    scored_jobs = {
        job["path"]: job
        for job in read_section(output_dir, "complexity_report.json/jobs")
    }
    expected = [
        (
            f.path,
            f.domain,
            f.name,
            ",".join(f"{n['UNIQUE_NAME'] or ''}:{n.kind}" for n in f.nodes),
        )
        + (len(f.connections), ",".join(f.routines), ",".join(get_output_tables(f)))
        + tuple(
            scored_jobs[f.path][name]
            for name in ("complexity_score", "tier", "effort_hours")
        )
        + ("COMPLETE" if f.path == "top.item" else "NOT_STARTED",)
        for f in plain_estate.well_formed(documents)
    ]
    assert_same_rows(manifest, expected)
    (summary,) = read_section(output_dir, "migration_manifest.json/summary")
    assert summary["percent_complete"] == round(100 / len(expected))


def test_progress_counts_incomplete_upstream_jobs(spark, source, target):
    files = plain_estate.well_formed(read_records(source, "job_documents"))
    status_rows = [
        ("COMPLETE", "a.py", "a_test.py"),
        ("IN_PROGRESS", "b.py", None),
        None,
    ] * len(files)
    status_by_path = {
        file.path: status for file, status in zip(files, status_rows) if status
    }
    schema = (
        "path string, conversion_status string, converted_file string, test_file string"
    )
    inconsistent_rows = [
        ("unknown.item", *status_rows[0]),
        (files[1].path, *status_rows[0]),
    ]
    statuses = create_df(
        spark,
        schema,
        [(path, *status) for path, status in status_by_path.items()]
        + inconsistent_rows,
    )

    incomplete_jobs = {
        file.job_id for file in files if status_by_path.get(file.path) != status_rows[0]
    }
    blocking_edges = {
        (a, b) for a, b, _ in plain_estate.dependencies(files) if a in incomplete_jobs
    }
    blocker_counts = Counter(consumer for _, consumer in blocking_edges)
    percent_complete = int(100 * len(files[::3]) / len(files) + 0.5)
    expected_statuses = {
        file.path: status_by_path.get(file.path, ("NOT_STARTED", None, None))
        for file in files
    }
    assert_same_rows(
        conversion_progress(spark, source, target, statuses=statuses),
        [
            (
                f.path,
                f.job_id,
                *expected_statuses[f.path],
                blocker_counts[f.job_id],
                percent_complete,
                NOON,
            )
            for f in files
        ],
    )
    published_jobs = read_section(target, "migration_manifest.json/jobs")
    assert {
        job["path"]: tuple(job.values())[-3:] for job in published_jobs
    } == expected_statuses
    (summary,) = read_section(target, "migration_manifest.json/summary")
    assert summary["generated_at"].startswith(NOON.isoformat())


def test_stage_fails_when_upstream_report_is_missing(spark, tmp_path, target):
    with pytest.raises(FileNotFoundError, match="job_inventory.json is missing"):
        discovery_run(spark, str(tmp_path), target, start_at="manifest")
