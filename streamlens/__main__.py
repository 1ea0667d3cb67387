"""Command-line interface: ``python -m streamlens list``, ``describe JOB`` and ``run JOB DATA_DIR``."""

import argparse
import difflib
import inspect
import json
from collections.abc import Sequence

from streamlens.jobs.catalog import Job, all_jobs, summary
from streamlens.session import DEFAULT_INTERVAL_MS, build_session, continuous_mode
from streamlens.sinks.folder import JobFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    jobs = all_jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:30}{summary(job)}")
        return
    if args.job not in jobs:
        suggestions = difflib.get_close_matches(args.job, jobs, cutoff=0)
        parser.error(
            f"there is no job {args.job}; the nearest are {', '.join(suggestions)}"
        )
    job = jobs[args.job]
    if args.command == "describe":
        print(inspect.getdoc(job))
        for name, default in _get_job_parameters(job).items():
            print(f"  {name} = {default!r}")
        return
    options = dict(args.set)
    if unknown_options := options.keys() - _get_job_parameters(job).keys():
        parser.error(
            f"{args.job} has no parameter {', '.join(sorted(unknown_options))}"
        )
    _run_job(job, args.data_dir, args.out, args.follow, options)


def _run_job(
    job: Job,
    data_dir: str,
    out_dir: str | None,
    interval_ms: int | None,
    options: dict[str, object],
) -> None:
    spark = build_session(job.__name__)
    folder = JobFolder(spark, out_dir, job.__name__)
    if "out_dir" in inspect.signature(job).parameters:
        options = options | {"out_dir": folder.root}
    with continuous_mode(spark, interval_ms):
        folder.publish("result", job(spark, data_dir, **options)).show()
    print(f"Outputs are in {folder.root}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="streamlens", description="Stream pipelines and their recovery telemetry."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and which parameters it takes"
    )
    describe_parser.add_argument("job")
    run_parser = subparsers.add_parser("run", help="run a job and store its result")
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--out", help="the job folder; name an earlier one to resume it"
    )
    follow_help = "keep a stream job running, and save its progress at this interval"
    run_parser.add_argument(
        "--follow",
        nargs="?",
        type=int,
        const=DEFAULT_INTERVAL_MS,
        metavar="MS",
        help=follow_help,
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    return parser


def _get_job_parameters(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _setting(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
