"""Command-line interface for running a project's job for a given date."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import datetime, timezone
from typing import Any

from modelyard.functions.dates import RUN_TIMESTAMP_FORMAT, as_date
from modelyard.plans.classification import (
    ClassifierSettings,
    PredictionRun,
    TrainingRun,
)
from modelyard.plans.forecasting import ForecastRun, ForecastSettings
from modelyard.plans.recommendation import RecommenderRun, RecommenderSettings
from modelyard.plans.runs import JobSettings
from modelyard.runtime import build_session
from modelyard.sources.exports import FORMAT_OPTIONS, FileExport
from modelyard.sources.store import Store
from modelyard.sources.tables import read_all_tables

JOBS = {
    "train": (TrainingRun, ClassifierSettings),
    "predict": (PredictionRun, ClassifierSettings),
    "forecast": (ForecastRun, ForecastSettings),
    "recommend": (RecommenderRun, RecommenderSettings),
}


def _build_parser() -> argparse.ArgumentParser:
    def parse_timestamp(text: str) -> datetime:
        return datetime.strptime(text, RUN_TIMESTAMP_FORMAT)

    parser = argparse.ArgumentParser(prog="modelyard", description=__doc__)
    add = parser.add_argument
    add("job", choices=JOBS)
    add(
        "project",
        help="fraud, income, growth, demand, movies, or your own as module:NAME",
    )
    add(
        "--data",
        required=True,
        help="folder of the source tables, each as <name>.parquet",
    )
    add(
        "--store",
        required=True,
        help="shared folder for tables, models and the registry",
    )
    add(
        "--run-date",
        type=as_date,
        default=datetime.now(timezone.utc).date(),
        help="yyyy-MM-dd",
    )
    add(
        "--resume",
        type=parse_timestamp,
        metavar="STAMP",
        help="the stamp in a stopped run's job id",
    )
    add(
        "--set",
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="e.g. boosting.max_depth=6",
    )
    add("--export", metavar="FOLDER", help="also export the predictions to this folder")
    add("--export-format", nargs="+", choices=FORMAT_OPTIONS, default=["parquet"])
    add("--reset-registry", action="store_true", help="start from an empty registry")
    return parser


def override_setting(settings: Any, name: str, value: Any) -> Any:
    """Return a copy of nested settings with the field at dotted path ``name`` set to ``value``."""
    head, _, rest = name.partition(".")
    if not is_dataclass(settings) or head not in {
        field.name for field in fields(settings)
    }:
        raise ValueError(f"there is no setting {head!r}")
    new_value = (
        override_setting(getattr(settings, head), rest, value) if rest else value
    )
    return replace(settings, **{head: new_value})


def _load_settings(args: argparse.Namespace) -> JobSettings:
    builtin_project = f"modelyard.plans.projects:{args.project.upper()}"
    settings = pkgutil.resolve_name(
        args.project if ":" in args.project else builtin_project
    )
    if not isinstance(settings, JOBS[args.job][1]):
        raise ValueError(f"{args.project} has no {args.job} job")
    if args.reset_registry and (args.resume or args.job == "predict"):
        raise ValueError(
            "--reset-registry would drop the entry that this run depends on"
        )
    for override in args.set:
        name, _, raw_value = override.partition("=")
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        settings = override_setting(settings, name, value)
    if args.export:
        settings = replace(settings, export=FileExport(args.export, args.export_format))
    return settings


def main(argv: Sequence[str] | None = None) -> None:
    """Validate arguments and settings before starting Spark, then run the job and show its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = _load_settings(args)
    except (AttributeError, ImportError, TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("modelyard").setLevel(logging.INFO)
    spark = build_session()
    store = Store(spark, args.store)
    sources = read_all_tables(spark, args.data)
    run = JOBS[args.job][0](store, sources, settings, args.run_date, args.resume)
    if args.reset_registry:
        run.reset_registry()
    run.execute().show(truncate=False)
