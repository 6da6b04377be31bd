"""Command-line entry points of the batch jobs, for ``spark-submit`` or ``python -m shelfcast``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.exploration import run_exploration
from shelfcast.jobs.forecasting import run_forecast
from shelfcast.jobs.training import run_training
from shelfcast.plans.catalog import catalog
from shelfcast.session import build_session
from shelfcast.settings import (
    QUICK_BOOSTER,
    TARGET_TRANSFORMS,
    BoosterSettings,
    make_training_settings,
)
from shelfcast.sources.files import write_parquet

Command = Callable[[SparkSession, Namespace], DataFrame]

_BOOSTER_OPTIONS = {
    "trees": int,
    "learning_rate": float,
    "leaves": int,
    "min_gain": float,
    "check_every": int,
}


def _get_booster_overrides(options: Namespace) -> dict[str, float]:
    return {
        name: getattr(options, name)
        for name in _BOOSTER_OPTIONS
        if getattr(options, name) is not None
    }


def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit and evaluate one model per horizon, and store what a forecast run needs."""
    booster = replace(
        QUICK_BOOSTER if options.quick else BoosterSettings(),
        **_get_booster_overrides(options),
    )
    return run_training(
        spark,
        options.data_path,
        options.artifacts_dir,
        options.target_transform,
        settings=make_training_settings(booster),
        multiline=options.multiline,
    )


def predict(spark: SparkSession, options: Namespace) -> DataFrame:
    """Forecast the next months of every series with stored models."""
    return run_forecast(
        spark,
        options.data_path,
        options.artifacts_dir,
        options.output_path,
        multiline=options.multiline,
    )


def explore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Profile and check a panel, and store the report tables."""
    return run_exploration(
        spark, options.data_path, options.report_dir, multiline=options.multiline
    )


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    chosen = catalog()[options.name]
    if options.store_dir:
        if "store_dir" not in signature(chosen).parameters:
            raise SystemExit(f"{options.name} takes no --store-dir")
        chosen = partial(chosen, store_dir=options.store_dir)
    if changes := _get_booster_overrides(options):
        if "booster" not in signature(chosen).parameters:
            raise SystemExit(f"{options.name} takes no booster settings")
        chosen = partial(
            chosen,
            booster=replace(signature(chosen).parameters["booster"].default, **changes),
        )
    result = chosen(spark, options.data_dir)
    return write_parquet(result, options.output_path) if options.output_path else result


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelfcast", description="Monthly demand forecasting on Apache Spark."
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Command, *parents: ArgumentParser) -> ArgumentParser:
        own = commands.add_parser(
            command.__name__,
            parents=parents,
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        return own

    history = ArgumentParser(add_help=False)
    history.add_argument(
        "--data-path",
        required=True,
        help="the full history: a CSV or .parquet file or folder",
    )
    history.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted CSV fields",
    )

    booster = ArgumentParser(add_help=False)
    for name, kind in _BOOSTER_OPTIONS.items():
        booster.add_argument(
            f"--{name.replace('_', '-')}",
            type=kind,
            help="overrides this booster setting",
        )

    training = add(train, history, booster)
    training.add_argument(
        "--artifacts-dir", required=True, help="folder that receives the run"
    )
    training.add_argument(
        "--target-transform",
        choices=TARGET_TRANSFORMS,
        help="scale of the labels (default: log1p)",
    )
    training.add_argument(
        "--quick",
        action="store_true",
        help="a few long steps instead of 2000 small ones",
    )

    forecasting = add(predict, history)
    forecasting.add_argument(
        "--artifacts-dir", required=True, help="folder of an earlier training run"
    )
    forecasting.add_argument(
        "--output-path", required=True, help="folder that receives the forecasts as CSV"
    )

    add(explore, history).add_argument(
        "--report-dir", required=True, help="folder that receives the reports"
    )

    querying = add(query, booster)
    querying.add_argument(
        "name", choices=catalog(), metavar="name", help="one of: %(choices)s"
    )
    querying.add_argument(
        "--data-dir", required=True, help="folder with the tables as <name>.parquet"
    )
    querying.add_argument(
        "--store-dir", help="folder in which the query keeps its tables from run to run"
    )
    querying.add_argument(
        "--output-path", help="new folder that receives the result as Parquet"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    options.command(spark, options).show(truncate=False)
