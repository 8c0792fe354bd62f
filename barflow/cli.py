"""Command-line interface for running batch jobs, streaming jobs and named queries."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs import (
    augmentation,
    direction_tree,
    feature_refresh,
    flower_species,
    loading,
    logistic_direction,
    model_comparison,
    neural,
    nightly,
    standardization,
    validation,
)
from barflow.operators.features import INTRADAY
from barflow.plans import get_named_queries
from barflow.session import build_session
from barflow.sources.saved_models import load_network
from barflow.sources.tables import read_table
from barflow.streaming import bars, monitoring, quotes
from barflow.streaming.feeds import read_feed

# Command -> (job function, input tables in argument order). A job with no input tables reads the folder directly.
JOBS = {
    "clean-quotes": (loading.clean_quote_feed, ["raw_quotes"]),
    "export-bars": (loading.export_current_bars, ["price_bars"]),
    "load-quote-files": (loading.load_quote_files, ["quote_files"]),
    "load-downloads": (loading.load_download_folder, []),
    "profile-export": (loading.profile_export, ["subscribers"]),
    "merge-quotes": (nightly.merge_quotes, ["price_bars", "raw_quotes"]),
    "nightly": (nightly.run_nightly, ["price_bars", "raw_quotes", "saved_tree"]),
    "refresh-features": (feature_refresh.refresh_features, ["price_bars"]),
    "standardize": (standardization.run_standardization, ["price_bars"]),
    "direction-tree": (direction_tree.run_direction_tree, ["raw_quotes"]),
    "compare-bands": (direction_tree.run_band_comparison, ["raw_quotes"]),
    "validate": (validation.run_validation, ["price_bars"]),
    "augment": (augmentation.run_augmentation, ["price_bars"]),
    "augment-then-validate": (augmentation.run_augment_then_validate, ["price_bars"]),
    "augmentation-gain": (augmentation.run_augmentation_gain, ["price_bars"]),
    "logistic": (logistic_direction.run_logistic_direction, ["raw_quotes"]),
    "close-regression": (neural.run_close_regression, ["raw_quotes"]),
    "deep-train": (neural.run_deep_direction, ["raw_quotes"]),
    "deep-score": (neural.run_deep_scoring, ["raw_quotes"]),
    "deep-rehearsal": (neural.run_deep_rehearsal, ["raw_quotes"]),
    "compare-models": (model_comparison.run_model_comparison, ["price_bars"]),
    "flower-perceptron": (flower_species.run_flower_perceptron, ["flowers"]),
}

# Stream name -> (streaming job function, source table).
STREAMS = {
    "quotes": (quotes.keep_quotes_current, "raw_quotes"),
    "daily-bars": (bars.keep_daily_bars_current, "price_bars"),
    "indicators": (bars.keep_indicators_current, "price_bars"),
    "scores": (bars.keep_scores_current, "price_bars"),
    "accuracy": (monitoring.keep_accuracy_current, "direction_scores"),
}

_OPTION_TYPES = {"int": int, "float": float, "str": str}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    arguments.run(build_session(arguments.master), arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barflow", description="Market time-series analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for name, (job, tables) in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            help=_get_help_text(job).splitlines()[0],
            description=_get_help_text(job),
        )
        input_files = ", ".join(f"{table}.parquet" for table in tables) or "CSV files"
        job_parser.add_argument(
            "--data", required=True, help=f"folder with {input_files}"
        )
        job_parser.add_argument("--out", required=True, help="folder for the results")
        settings_params = [
            param
            for settings in _get_settings_defaults(job).values()
            for param in _get_settings_params(settings)
        ]
        for param in (*_get_option_params(job), *settings_params):
            required = param.default is param.empty
            job_parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_OPTION_TYPES[param.annotation],
                required=required,
                default=param.default,
                help=None if required else "default: %(default)s",
            )
        job_parser.set_defaults(run=_run_job, job=name)

    stream_parser = subparsers.add_parser(
        "stream",
        help="Keep a stored table current from the files that land in a folder.",
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--store", required=True, help="folder for the tables and the stream's progress"
    )
    stream_parser.add_argument(
        "--models", help="folder with saved_networks.parquet; needed for scores"
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job stops once it has caught up",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.set_defaults(run=_run_stream)

    query_parser = subparsers.add_parser(
        "query", help="Run a named query, and show its result or write it as Parquet."
    )
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    query_parser.add_argument("--out", help="new folder for the result")
    query_parser.set_defaults(run=_run_query)
    return parser


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job, tables = JOBS[arguments.job]
    options = {
        param.name: getattr(arguments, param.name) for param in _get_option_params(job)
    }
    for name, settings in _get_settings_defaults(job).items():
        options[name] = dataclasses.replace(
            settings,
            **{
                p.name: getattr(arguments, p.name)
                for p in _get_settings_params(settings)
            },
        )
    inputs = [read_table(spark, arguments.data, table) for table in tables] or [
        spark,
        arguments.data,
    ]
    output_tables = job(*inputs, arguments.out, **options)
    print(f"Wrote to {arguments.out}: {', '.join(output_tables)}")


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    start_stream, table = STREAMS[arguments.name]
    inputs = [read_feed(spark, arguments.landing, table, arguments.files_per_batch)]
    if start_stream is bars.keep_scores_current:
        if not arguments.models:
            raise SystemExit("scoring needs --models")
        networks_df = read_table(spark, arguments.models, "saved_networks")
        inputs.append(
            load_network(
                networks_df, logistic_direction.MODEL_NAME, inputs=INTRADAY.features
            )
        )
    start_stream(*inputs, arguments.store, arguments.interval).awaitTermination()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df: DataFrame = get_named_queries()[arguments.name](spark, arguments.data)
    if arguments.out:
        result_df.write.parquet(arguments.out)
    else:
        result_df.show()


def _get_option_params(job: Callable) -> list[inspect.Parameter]:
    """Return the job's keyword-only int, float and str parameters, which are exposed as CLI options."""
    parameters = inspect.signature(job).parameters.values()
    return [
        p
        for p in parameters
        if p.kind is p.KEYWORD_ONLY and p.annotation in _OPTION_TYPES
    ]


def _get_settings_defaults(job: Callable) -> dict[str, object]:
    """Return the job's parameter defaults that are settings dataclasses, keyed by parameter name."""
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default for p in parameters if dataclasses.is_dataclass(p.default)
    }


def _get_settings_params(settings: object) -> list[inspect.Parameter]:
    """Return a dataclass's int, float and str fields as CLI parameters that default to the instance's values."""
    parameters = inspect.signature(type(settings)).parameters.values()
    return [
        p.replace(default=getattr(settings, p.name))
        for p in parameters
        if p.annotation in _OPTION_TYPES
    ]


def _get_help_text(job: Callable) -> str:
    """Return the job's docstring with reStructuredText roles and backticks removed."""
    return re.sub(r":\w+:|`", "", inspect.getdoc(job))
