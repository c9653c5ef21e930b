"""Command-line interface: ``python -m fieldgrade <command>``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fieldgrade import presets
from fieldgrade.forms import FARMER, JOBS, RETAILER
from fieldgrade.functions.clock import now
from fieldgrade.plans import erasure, ingest, publishing
from fieldgrade.queries import (
    benchmarks,
    jobs,
    live,
    loading,
    predictions,
    quality,
    report_columns,
    scoring,
)
from fieldgrade.scorecard import Scorecard
from fieldgrade.session import build_session
from fieldgrade.sources.codebooks import load_codebook
from fieldgrade.sources.rules import load_scorecards
from fieldgrade.sources.settings import read_settings_table
from fieldgrade.sources.submissions import read_submissions
from fieldgrade.streaming.assessment import LiveAssessment
from fieldgrade.streaming.exports import ExportLoader
from fieldgrade.streaming.inbox import Inbox, catch_up
from fieldgrade.streaming.scores import LiveScores

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        jobs,
        loading,
        scoring,
        report_columns,
        benchmarks,
        quality,
        live,
        predictions,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "name": dict(choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"),
    "--data": dict(required=True, help="the folder of input tables"),
    "--job": dict(
        choices=list(JOBS), required=True, help="the form and its kind of cohort"
    ),
    "--submissions": dict(
        required=True, help="the form's table, CSV exports or merged store"
    ),
    "--format": dict(choices=["parquet", "orc", "csv", "store"], default="parquet"),
    "--inbox": dict(
        required=True, help="the folder that Parquet submissions arrive in"
    ),
    "--landing": dict(
        required=True, help="the folder of CSV exports, in form=<name> subfolders"
    ),
    "--codebook": dict(required=True, help="the form's label sheet, as CSV or Parquet"),
    "--farmer-codebook": dict(required=True, help="the farmer form's label sheet"),
    "--retailer-codebook": dict(required=True, help="the retailer form's label sheet"),
    "--deletions": dict(
        required=True, help="form and submission_key, as CSV or Parquet"
    ),
    "--rules": dict(
        help="a scorecard table, as CSV or Parquet; default: the standard scorecards"
    ),
    "--cohort": dict(
        nargs=2, metavar=("PROJECT", "PHASE"), help="run this cohort only"
    ),
    "--at": dict(
        type=datetime.fromisoformat, help="the run's time in UTC; default: now"
    ),
    "--every": dict(
        help='keep running, such as every "5 seconds"; default: catch up and stop'
    ),
    "--output": dict(required=True, help="the folder to write under"),
}


def assess(spark: SparkSession, args: Namespace) -> None:
    """Write the raw snapshot and review tables, and publish final scores and the full report."""
    run, submissions, scorecard = _load_assessment_inputs(spark, args)
    codebook = load_codebook(read_settings_table(spark, args.codebook), run.form)
    publishing.run_assessment(run, submissions, scorecard, codebook)


def score(spark: SparkSession, args: Namespace) -> None:
    """Write the raw snapshot and publish final scores."""
    publishing.run_scoring(*_load_assessment_inputs(spark, args))


def ingest_exports(spark: SparkSession, args: Namespace) -> None:
    """Parse a directory of CSV exports into typed tables, quarantining invalid records."""
    ingest.ingest_exports(spark, args.landing, args.output)


def merge_exports(spark: SparkSession, args: Namespace) -> None:
    """Merge a directory of CSV exports into the current submissions tables."""
    ingest.merge_exports(ingest.parse_landed(spark, args.landing), args.output)


def score_exports(spark: SparkSession, args: Namespace) -> None:
    """Publish final scores for both forms directly from a directory of CSV exports."""
    ingest.score_exports(
        spark,
        args.landing,
        args.output,
        _resolve_run_time(args),
        _resolve_scorecards(spark, args),
    )


def assess_exports(spark: SparkSession, args: Namespace) -> None:
    """Run the full assessment for both forms directly from a directory of CSV exports."""
    codebook_paths = {FARMER: args.farmer_codebook, RETAILER: args.retailer_codebook}
    codebooks = {
        f.name: load_codebook(read_settings_table(spark, path), f)
        for f, path in codebook_paths.items()
    }
    settings = _resolve_run_time(args), _resolve_scorecards(spark, args), codebooks
    ingest.assess_exports(spark, args.landing, args.output, *settings)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete interviews from every run date of every assessment under an output root."""
    for form in JOBS.values():
        erasure.erase_interviews(
            args.output, form, read_settings_table(spark, args.deletions)
        )


def follow_assessment(spark: SparkSession, args: Namespace) -> None:
    """Update all assessment outputs as submissions arrive."""
    form = JOBS[args.job]
    codebook = load_codebook(read_settings_table(spark, args.codebook), form)
    assessment = LiveAssessment(
        form, _resolve_scorecards(spark, args)[form.name], codebook, args.output
    )
    _run_stream(assessment.job(Inbox(args.inbox, form.schema).stream(spark)), args)


def follow_scores(spark: SparkSession, args: Namespace) -> None:
    """Update scores and cohort benchmarks as submissions arrive."""
    form = JOBS[args.job]
    scores = LiveScores(form, _resolve_scorecards(spark, args)[form.name], args.output)
    _run_stream(scores.job(Inbox(args.inbox, form.schema).stream(spark)), args)


def follow_exports(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load CSV exports, processing each file once."""
    _run_stream(ExportLoader(args.output).folder_job(spark, args.landing), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Write a predefined query's result as Parquet. The output directory must not exist."""
    QUERIES[args.name](spark, args.data).write.parquet(args.output)


_ASSESSMENT = ("--job", "--submissions", "--format", "--rules", "--cohort", "--at")
_COMMANDS = {
    assess: (*_ASSESSMENT, "--codebook"),
    score: _ASSESSMENT,
    ingest_exports: ("--landing",),
    merge_exports: ("--landing",),
    score_exports: ("--landing", "--rules", "--at"),
    assess_exports: (
        "--landing",
        "--rules",
        "--farmer-codebook",
        "--retailer-codebook",
        "--at",
    ),
    erase: ("--deletions",),
    follow_assessment: ("--job", "--inbox", "--rules", "--codebook", "--every"),
    follow_scores: ("--job", "--inbox", "--rules", "--every"),
    follow_exports: ("--landing", "--every"),
    query: ("name", "--data"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="fieldgrade", description="Score and check field interviews."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in (*options, "--output"):
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig()
    args.command(build_session(), args)


def _load_assessment_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[publishing.Run, DataFrame, Scorecard]:
    form = JOBS[args.job]
    run = publishing.Run(form, args.output, _resolve_run_time(args), args.cohort)
    submissions = read_submissions(
        spark, args.submissions, form, args.format, args.output
    )
    return run, submissions, _resolve_scorecards(spark, args)[form.name]


def _resolve_scorecards(spark: SparkSession, args: Namespace) -> dict[str, Scorecard]:
    return (
        load_scorecards(read_settings_table(spark, args.rules))
        if args.rules
        else presets.SCORECARDS
    )


def _resolve_run_time(args: Namespace) -> datetime:
    return args.at or now()


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        catch_up(writer)
