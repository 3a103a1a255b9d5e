"""Run a job from the command line or under spark-submit."""

import argparse
import ast
import inspect
import logging
from collections.abc import Mapping, Sequence

from tabloom.jobs import Job, get_job_registry
from tabloom.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """List jobs, or run one and show or write its result. `jobs` defaults to the job registry."""
    jobs = jobs or get_job_registry()
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:36} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'tabloom list'")
    job, job_params = jobs[args.job], dict(args.set)
    try:
        inspect.signature(job).bind(None, args.data_dir, **job_params)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabloom").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.data_dir, **job_params)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tabloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "--result", help="a new folder for the result; by default it is shown"
    )
    run_parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job, such as seed=7 or output_dir=/data/runs",
    )
    return parser


def _parse_parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value
