"""Run the library's jobs from a shell or through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.models import CLASSIFIERS
from tabwright.plans import (
    backtests,
    encoding,
    evaluation,
    files,
    intake,
    merging,
    profiles,
    scoring,
    splitting,
    training,
    workflow,
)
from tabwright.plans.user_table import refresh_users
from tabwright.sources.inbox import Inbox
from tabwright.sources.sample_files import FORMATS, POSITIONAL_FORMATS
from tabwright.sources.storage import write_table
from tabwright.streaming import ingest, monitors
from tabwright.streaming.scoring import score_arriving_samples
from tabwright.streaming.sinks import Target

MAX_DISPLAY_ROWS = 50

FILE_JOBS = {
    "classify": files.classify_files,
    "tune": files.tune_files,
    "predict": files.predict_from_files,
    "merge": files.merge_files,
    "profile": files.profile_files,
    "validate": files.validate_files,
}

STREAMING_JOBS = {
    job.__name__: job
    for job in (
        ingest.ingest_json_features,
        ingest.merge_arriving_sources,
        ingest.upsert_labels,
        monitors.watch_class_balance,
        monitors.watch_feature_profile,
        monitors.watch_daily_metrics,
        score_arriving_samples,
    )
}


def _discover_jobs(*modules) -> dict[str, Callable[..., DataFrame]]:
    """Find each module's own public functions with the parameters ``spark, data_dir[, output]``."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(job).parameters.keys() - {"output"}
        == {"spark", "data_dir"}
    }


TABLE_JOBS = _discover_jobs(
    intake,
    merging,
    profiles,
    encoding,
    splitting,
    training,
    backtests,
    scoring,
    evaluation,
    workflow,
)


def _get_job_summary(job: Callable) -> str:
    return job.__doc__.splitlines()[0].replace("``", "")


def _run_file_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    formats = POSITIONAL_FORMATS if args.by_position else FORMATS
    options = {"fit_on": args.fit_on} if "fit_on" in args else {}
    return FILE_JOBS[args.command](spark, args.samples, args.output, formats, **options)


def _run_table_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job over stored tables and write what it returns to <output>/result."""
    job = TABLE_JOBS[args.job]
    if "output" in inspect.signature(job).parameters:
        job = partial(job, output=f"{args.output}/{args.job}")
    return write_table(job(spark, args.data_dir), f"{args.output}/result")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a classifier to all usable labelled samples and save it with its encoding."""
    scoring.train_and_save(spark, args.data_dir, args.classifier, args.model)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the new samples with a saved classifier."""
    return scoring.write_predictions(spark, args.data_dir, args.model, args.output)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert the deliveries that are new in the inbox into the table of current users."""
    return refresh_users(Inbox(spark, args.inbox), args.table)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a stream from an inbox of deliveries into <folder>/table."""
    job = STREAMING_JOBS[args.job]
    if job is score_arriving_samples:
        job = partial(job, model_path=args.model)
    inbox = Inbox(spark, args.inbox, args.files_per_batch)
    return job(inbox, Target(args.folder, args.every, args.state_partitions)).run()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabwright", description=__doc__)
    parser.add_argument(
        "--spark-log", default="ERROR", choices=("ERROR", "WARN", "INFO")
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        *path_args: str,
        help_text: str = "",
        jobs: Mapping | None = None,
    ):
        help_text = help_text or _get_job_summary(handler)
        command = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        command.set_defaults(run=handler)
        if jobs:
            command.add_argument("job", choices=jobs, metavar="job")
            command.epilog = "\n".join(
                f"{job}\n    {_get_job_summary(jobs[job])}" for job in jobs
            )
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    for name, job in FILE_JOBS.items():
        command = add_command(
            name, _run_file_job, "samples", "output", help_text=_get_job_summary(job)
        )
        command.add_argument(
            "--by-position",
            action="store_true",
            help="take marked values in order and untrimmed",
        )
        if "fit_on" in inspect.signature(job).parameters:
            help_text = "the rows whose categories the encoding learns"
            command.add_argument(
                "--fit-on", choices=("train", "all"), default="train", help=help_text
            )
    add_command("run", _run_table_job, "data_dir", "output", jobs=TABLE_JOBS)
    train = add_command("train", _train, "data_dir", "model")
    train.add_argument("--classifier", choices=CLASSIFIERS, default="logistic")
    add_command("score", _score, "data_dir", "model", "output")
    add_command("refresh", _refresh, "inbox", "table")
    stream = add_command("stream", _stream, "inbox", "folder", jobs=STREAMING_JOBS)
    stream.add_argument(
        "--model", help="the saved classifier, for score_arriving_samples"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch at this interval ('1 minute')"
    )
    stream.add_argument("--files-per-batch", type=int, default=Inbox.files_per_batch)
    stream.add_argument("--state-partitions", type=int, help="fixed by the first start")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "job", None) == score_arriving_samples.__name__ and not args.model:
        parser.error(f"{args.job} needs --model")
    logging.basicConfig(format="%(message)s\n")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tabwright {args.command}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    spark.sparkContext.setLogLevel(args.spark_log)
    result = args.run(spark, args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
