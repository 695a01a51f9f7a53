"""CLI for running a corpus job: ``python -m meterworks.llm <job> --data <folder> --out <folder>``."""

import argparse
from collections.abc import Sequence
from inspect import getmembers, isfunction

from meterworks.llm import queries
from meterworks.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="meterworks.llm", description="Prepare training text on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in getmembers(queries, isfunction):
        if job.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=job.__doc__, description=job.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the corpus tables"
            )
            subparser.add_argument(
                "--out",
                required=True,
                help="folder for the result; it must not exist yet",
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
