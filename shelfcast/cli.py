"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfcast.operators.tables import split_by_source
from shelfcast.plans.features import FeatureSettings, build_features
from shelfcast.plans.merge import TrainingTable
from shelfcast.plans.run import RunSettings, run_sales_prediction, score_exports
from shelfcast.plans.scoring import SalesModel
from shelfcast.plans.selection import ALL_CANDIDATES, TrainingSettings
from shelfcast.runtime.session import build_session
from shelfcast.schema import SALES
from shelfcast.sources.csv_scan import scan_csv
from shelfcast.streaming.ingest import CsvIngest
from shelfcast.streaming.reports import DailyError
from shelfcast.streaming.scoring import LatestPredictions, RequestScoring

_SCORING_STREAMS = {
    "answers": RequestScoring,
    "latest": LatestPredictions,
    "errors": DailyError,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session().getOrCreate()
    options.job(spark, options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    candidates = tuple(c for c in ALL_CANDIDATES if c.name in options.candidates)
    settings = RunSettings(
        _build_feature_settings(options), TrainingSettings(candidates)
    )
    report = run_sales_prediction(
        spark, options.input, options.output, settings, options.progress
    )
    print(json.dumps(report, indent=1))


def _run_features(spark: SparkSession, options: argparse.Namespace) -> None:
    scan = scan_csv(spark, options.input)
    scan.quarantine(f"{options.output}/rejected_lines")
    train, test = split_by_source(scan.numbered_rows(), [SALES])
    features = build_features(train, test, _build_feature_settings(options))
    features.write(options.output)
    print(json.dumps(features.report, indent=1))


def _run_score(spark: SparkSession, options: argparse.Namespace) -> None:
    score_exports(
        spark, SalesModel.load(spark, options.model), options.input, options.output
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    table = TrainingTable(spark, options.output)
    if options.initial:
        table.load_initial(spark.read.parquet(options.initial))
    table.merge_reports(spark.read.parquet(options.input))


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    CsvIngest(spark, options.output).start(
        options.input, options.every
    ).awaitTermination()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    model = SalesModel.load(spark, options.model)
    job = _SCORING_STREAMS[options.keep](spark, options.output, model)
    job.start(options.input, options.every).awaitTermination()


def _build_feature_settings(options: argparse.Namespace) -> FeatureSettings:
    return FeatureSettings(jitter=options.jitter, log_target=not options.raw_target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Forecast item sales per outlet."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job, description: str, input_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="folder for the results")
        subparser.set_defaults(job=job)
        return subparser

    csv_help = "folder of CSV files; those named train* are labelled"
    run = add_command(
        "run", _run, "train an ensemble and forecast the unlabelled files", csv_help
    )
    features = add_command(
        "features", _run_features, "write the feature tables only", csv_help
    )
    score = add_command(
        "score",
        _run_score,
        "forecast CSV files with a saved model",
        "folder of CSV files",
    )
    merge = add_command(
        "merge",
        _run_merge,
        "upsert sales reports into a training table",
        "Parquet files",
    )
    ingest = add_command(
        "ingest", _run_ingest, "load CSV files into tables as they land", csv_help
    )
    stream = add_command(
        "stream", _run_stream, "apply a saved model to a feed", "inbox of Parquet files"
    )

    names = [candidate.name for candidate in ALL_CANDIDATES]
    run.add_argument(
        "--candidates", nargs="+", choices=names, default=names, help="default: all"
    )
    run.add_argument("--progress", help="folder that lets a stopped run resume")
    merge.add_argument(
        "--initial", help="Parquet training rows that the table starts from"
    )
    stream.add_argument(
        "--keep",
        choices=_SCORING_STREAMS,
        default="answers",
        help="an answer per request, the latest per item and outlet, or daily errors on reports",
    )
    for feature_parser in (run, features):
        feature_parser.add_argument(
            "--jitter",
            type=float,
            default=FeatureSettings.jitter,
            help="noise on repaired zeros",
        )
        feature_parser.add_argument(
            "--raw-target", action="store_true", help="do not log the sales"
        )
    for scoring_parser in (score, stream):
        scoring_parser.add_argument(
            "--model", required=True, help="folder of a saved model"
        )
    for streaming_parser in (ingest, stream):
        streaming_parser.add_argument(
            "--every", help="such as '1 minute'; default: stop when caught up"
        )
    return parser
