"""Command-line interface for the training-data jobs: ``python -m lodework.llm --help``."""

import argparse
from collections.abc import Sequence

from lodework.cli import add_job_subcommands, run_job
from lodework.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="lodework.llm", description="An input is a path to Parquet, or table:NAME."
    )
    add_job_subcommands(parser.add_subparsers(dest="job", required=True), JOBS)
    options = vars(parser.parse_args(argv))
    run_job(JOBS[options.pop("job")], options)


if __name__ == "__main__":
    main()
