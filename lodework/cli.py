"""Command-line interface: one subcommand per job, with options generated from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql.streaming import StreamingQuery

from lodework.catalogue import discover_queries, run_query
from lodework.plans.abstracts.choice import run_model_choice
from lodework.plans.abstracts.study import run_embedding_study
from lodework.plans.baskets import run_basket_mining
from lodework.plans.contest.submission import run_submission
from lodework.plans.games.studies import (
    run_exploration_study,
    run_mining_study,
    run_tier_assignment,
)
from lodework.plans.survey.adjustment import run_adjusted_gap_study
from lodework.plans.survey.study import run_disparity_study
from lodework.plans.uploads.ingest import run_ingest, run_record_cutting
from lodework.plans.vectors.reuse import run_model_questions
from lodework.session import build_session
from lodework.streaming.scoring import start_scoring
from lodework.streaming.survey import (
    start_daily_pay,
    start_gender_split,
    start_pay_ingest,
)
from lodework.streaming.vocabulary import start_word_counts
from lodework.workspace import get_shared_folder

logger = logging.getLogger(__name__)

JOBS = {
    "query": run_query,
    "cut-records": run_record_cutting,
    "ingest": run_ingest,
    "disparity-study": run_disparity_study,
    "adjusted-gap-study": run_adjusted_gap_study,
    "exploration-study": run_exploration_study,
    "mining-study": run_mining_study,
    "assign-tiers": run_tier_assignment,
    "submission": run_submission,
    "embedding-study": run_embedding_study,
    "choose-model": run_model_choice,
    "ask-model": run_model_questions,
    "mine-baskets": run_basket_mining,
    "stream-pay-ingest": start_pay_ingest,
    "stream-gender-split": start_gender_split,
    "stream-daily-pay": start_daily_pay,
    "stream-word-counts": start_word_counts,
    "stream-scoring": start_scoring,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lodework",
        description="An input is a path to Parquet or header CSV, or table:NAME for a catalog table.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    subparsers.add_parser("list", help="Show every query and what it answers.")
    add_job_subcommands(subparsers, JOBS)
    return parser


def add_job_subcommands(
    subparsers: argparse.Action, jobs: Mapping[str, Callable]
) -> None:
    """Register a subcommand for each job, using the job's docstring as its help text."""
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    if job_name == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        run_job(JOBS[job_name], options)


def run_job(job: Callable, options: dict) -> None:
    """Start a session and run the job, then await a streaming query or show the first rows of a batch result."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lodework").setLevel(logging.INFO)
    spark = build_session()
    logger.info("intermediate results go to %s", get_shared_folder(spark))
    result = job(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(truncate=60)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = parameter.annotation if parameter.annotation in (int, float) else str
        if parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
