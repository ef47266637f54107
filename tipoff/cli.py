"""Command-line interface for running batch or streaming jobs and displaying query results."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tipoff.forest.tuning import LEARNERS
from tipoff.plans import (
    brackets,
    csv_folder,
    deliveries,
    live,
    model,
    prepare,
    publish,
    reports,
    screening,
    season,
)
from tipoff.queries import all_queries
from tipoff.queries.reports import explore_sources
from tipoff.session import build_session


def _explore(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Preview, profile and validate the source tables, and save the results as one report."""
    return explore_sources(spark, source, output)


JOBS = {
    "load-csv": csv_folder.load_csv_folder,
    "profile-csv": csv_folder.profile_loaded_tables,
    "sql": csv_folder.run_sql,
    "ingest": deliveries.ingest_game_files,
    "explore": _explore,
    "screen": screening.screen_box_scores,
    "prepare": prepare.prepare_model_inputs,
    "model": model.train_tune_publish,
    "tune": model.keep_tuned_model,
    "score": model.score_with_kept_model,
    "season": season.game_logs_to_brackets,
    "report": reports.model_bracket_report,
    "ask": reports.answer_model_questions,
    "publish": publish.publish_submissions,
    "brackets": brackets.predict_brackets,
    "follow": live.follow,
}

_ARGUMENT_HELP = {
    "source": "folder with the source tables, each NAME.parquet or NAME.csv",
    "drop_folder": "folder with the delivered files",
    "output": "folder for everything the job stores",
    "statement": "SQL that names loaded tables, such as SELECT * FROM coaches",
    "cutoff": "last season to train on; later ones are held out",
    "season": "season whose brackets are predicted",
    "learner": f"what grows the trees that tuning tries; one of: {', '.join(LEARNERS)}",
    "region": "show only this region of each bracket, such as W",
    "table": f"one of: {', '.join(live.LIVE_TABLES)}",
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_job_parser(subparsers, name: str, job: Callable) -> None:
    """Add a subcommand for the job, with an option for each parameter in `_ARGUMENT_HELP`."""
    job_parser = subparsers.add_parser(
        name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name in _ARGUMENT_HELP:
            job_parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=int if parameter.annotation is int else str,
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=_ARGUMENT_HELP[parameter.name],
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tipoff", description=__doc__)
    parser.add_argument("--master", help="Spark master; spark-submit sets it for you")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in JOBS.items():
        _add_job_parser(subparsers, name, job)
    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser("query", help="Answer one ready-made query.")
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("--source", required=True, help=_ARGUMENT_HELP["source"])
    query_parser.add_argument(
        "--save", metavar="PATH", help="store the whole answer in a new folder"
    )
    return parser


def _run_query(spark, name: str, source: str, save: str | None) -> DataFrame:
    result_df = all_queries()[name](spark, source)
    if save is None:
        return result_df
    result_df.write.parquet(save)
    return spark.read.parquet(save)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = vars(_build_parser().parse_args(argv))
    command, master, n_rows = (args.pop(name) for name in ("command", "master", "rows"))
    if command == "list":
        for name, query in all_queries().items():
            print(f"{name:35}{_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tipoff").setLevel(logging.INFO)
    handler = _run_query if command == "query" else JOBS[command]
    handler(build_session(master), **args).show(n_rows, truncate=False)
