import pytest

from lendflow import cli
from lendflow.registry import JOBS


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys()
        == JOBS.keys()
        >= {"nightly_batch_run", "stream_payment_totals"}
    )


def test_run_passes_typed_parameters_to_job(
    spark, small_source, target, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "result")
    path_args = ["--source", small_source, "--target", target, "--output", output_path]
    period_args = ["--run-time", "2023-05-01", "--set", "start=2023-01-01"]
    cli.main(["run", "cfpb_extract", *path_args, *period_args])
    periods_df = spark.read.parquet(output_path).select("report_period").distinct()
    assert periods_df.collect() == [("2023-01-01 to 2023-06-30",)]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["payment_match"], "needs --target"),
        (["enrich_amounts", "--set", "limt=5"], "no parameter 'limt'"),
        (["enrich_amounts", "--set", "limit"], "NAME=VALUE"),
        (["stream_payment_totals", "--target", "t", "--set", "pace.speed=1"], "speed"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--source", "anywhere"])
    assert complaint in capsys.readouterr().err
