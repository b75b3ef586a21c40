"""Command-line interface: ``lendflow list`` and ``lendflow run JOB --source DIR ...``."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime
from typing import Any

from lendflow.registry import JOBS, Job
from lendflow.session import build_session
from lendflow.sources.storage import scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    """List the jobs, or run one and write, show or count its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(JOBS[name]).splitlines()[0] for name in sorted(JOBS)
        }
        print(
            "\n".join(
                f"{name:28}{text.replace('``', '')}" for name, text in summaries.items()
            )
        )
        return

    job = JOBS[args.job]
    try:
        parameters = _build_job_parameters(job, args)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    if "run_time" in parameters:
        print(f"run time: {parameters['run_time'].isoformat()}")
    spark = build_session()
    with scratch_space():
        result_df = job(spark, args.source, **parameters)
        if args.output:
            result_df.write.parquet(args.output)
        elif args.show:
            result_df.show(args.show, truncate=False)
        else:
            print(f"{args.job}: {result_df.count()} rows")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendflow")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=sorted(JOBS), metavar="JOB")
    run_parser.add_argument(
        "--source", required=True, help="the folder of input tables or files"
    )
    run_parser.add_argument(
        "--target", help="the warehouse folder, for jobs that store something"
    )
    run_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the business time of the run (default: now); repeat it to restart a stopped run",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter as JSON, an ISO date or plain text; dots in NAME reach nested values",
    )
    output_group = run_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--output", help="a new folder in which to store the result as Parquet"
    )
    output_group.add_argument(
        "--show", type=int, metavar="ROWS", help="print the first rows"
    )
    return parser


def _build_job_parameters(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    signature_params = inspect.signature(job).parameters
    parameters: dict[str, Any] = {}
    if "run_time" in signature_params or args.run_time:
        parameters["run_time"] = args.run_time or datetime.now().replace(microsecond=0)
    if args.target:
        parameters["target"] = args.target
    elif "target" in signature_params:
        raise ValueError(f"{job.__name__} stores its output, so it needs --target")

    for setting in args.set:
        path, has_value, raw_value = setting.partition("=")
        if not has_value:
            raise ValueError(f"--set takes NAME=VALUE, not {setting!r}")
        *parent_keys, name = path.split(".")
        nested_params = parameters
        for key in parent_keys:
            nested_params = nested_params.setdefault(key, {})
        nested_params[name] = _parse_option_value(raw_value)

    for name, value in parameters.items():
        if name not in signature_params:
            raise ValueError(f"{job.__name__} has no parameter {name!r}")
        if dataclasses.is_dataclass(signature_params[name].default):
            parameters[name] = dataclasses.replace(
                signature_params[name].default, **value
            )
    return parameters


def _parse_option_value(raw_value: str) -> Any:
    for parse in (json.loads, date.fromisoformat, datetime.fromisoformat):
        with suppress(ValueError):
            return parse(raw_value)
    return raw_value
