"""Run a job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from tabsmith import catalog
from tabsmith.session import get_session
from tabsmith.sources.versions import Table


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """List the jobs, or run one, optionally save its results, and show the first rows."""
    jobs = jobs or catalog.get_jobs()
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tabsmith").setLevel(logging.INFO)
    spark = get_session(args.cores)
    job = jobs[args.job]
    has_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark, args.data, **({"output_dir": args.output} if has_output_dir else {})
    )
    if args.output:
        result = Table(spark, f"{args.output}/result").replace(result)
    result.show(args.rows, truncate=40)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabsmith", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output", help="a folder for the result, fitted objects and reports"
    )
    run_parser.add_argument("--cores", type=int, help="run locally on this many cores")
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser
