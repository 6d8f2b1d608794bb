"""Command-line interface. Each command maps to a job: required parameters are positional and the rest are options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.clock import GRAINS, SCHEDULES
from tripflow.jobs import (
    accounting,
    analysis,
    end_to_end,
    intervals,
    joined_table,
    landing,
    monthly,
    prepare,
    promotion,
    rollback,
    scheduled,
    score,
    train,
    upsert,
)
from tripflow.models.linear import LinearModel, build_coefficient_table
from tripflow.models.scoring import UNSEEN_POLICIES
from tripflow.plans import Period, Recipe, taxi
from tripflow.queries import (
    accuracy,
    deliveries,
    feeds,
    predictions,
    quality,
    streams,
    training,
)
from tripflow.sources.columnar import overwrite_table
from tripflow.sources.formats import FORMATS
from tripflow.sources.line_tree import read_lines_recursive
from tripflow.sources.storage import require_disjoint_paths
from tripflow.streaming import Pace
from tripflow.streaming.ingest import start_ingest
from tripflow.streaming.pace import await_queries
from tripflow.streaming.prepare import start_prepare
from tripflow.streaming.scoring import start_error_monitor, start_scoring
from tripflow.streaming.text_scoring import start_text_scoring
from tripflow.streaming.training import start_hourly_slices, start_model_refresh
from tripflow.streaming.upsert import start_upsert

RECIPES = {
    "taxi": taxi.TAXI_RECIPE,
    "taxi-unlabelled": taxi.TAXI_RECIPE.for_unlabelled_rows(),
    "taxi-at-pickup": taxi.TAXI_PICKUP_RECIPE,
    "taxi-by-calendar": taxi.TAXI_CALENDAR_RECIPE,
}

REPORTS = {
    name: function
    for module in (deliveries, feeds, quality, training, predictions, accuracy, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def report(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a data directory and show the first rows; set `output` to save the full result as a table."""
    if output:
        require_disjoint_paths(spark, output, data_dir)
    result = REPORTS[name](spark, data_dir)
    return overwrite_table(result, output) if output else result


COMMANDS = {
    "copy": landing.copy_tree,
    "backfill-copy": landing.backfill_tree,
    "import-new": landing.import_new_files,
    "account": accounting.account_for_tree,
    "prepare": prepare.prepare,
    "prepare-tree": prepare.prepare_from_lines,
    "backfill-joined": joined_table.backfill_joined,
    "grow-joined": joined_table.grow_joined,
    "train": train.train,
    "retrain": train.retrain_by_slice,
    "train-monthly": monthly.train_monthly,
    "promote": promotion.promote_monthly,
    "roll-back": rollback.roll_back_bad_versions,
    "score": score.score,
    "score-ranges": intervals.predict_with_ranges,
    "score-monthly": monthly.score_monthly,
    "score-retrain-monthly": monthly.score_and_retrain_monthly,
    "upsert": upsert.upsert_predictions,
    "prepare-train": end_to_end.prepare_and_train,
    "train-score": end_to_end.train_then_score,
    "prepare-train-score": end_to_end.prepare_train_score,
    "copy-prepare-train-score": end_to_end.copy_prepare_train_score,
    "refresh": end_to_end.refresh_monthly,
    "analyse": analysis.run_analysis,
    "analyse-on-schedule": scheduled.analyse_on_schedule,
    "stream-ingest": start_ingest,
    "stream-prepare": start_prepare,
    "stream-train": start_model_refresh,
    "stream-slices": start_hourly_slices,
    "stream-score": start_scoring,
    "stream-score-text": start_text_scoring,
    "stream-upsert": start_upsert,
    "stream-monitor": start_error_monitor,
    "report": report,
}


def _recipe(name: str) -> Recipe:
    try:
        return (
            RECIPES[name]
            if name in RECIPES
            else Recipe.from_toml(Path(name).read_text())
        )
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{name} is not a usable recipe: {error}"
        ) from error


def _period(text: str) -> Period:
    start, end = text.split("..")
    return Period(
        *(datetime.fromisoformat(bound) if bound else None for bound in (start, end))
    )


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_DATETIME_OPTION = {
    "type": datetime.fromisoformat,
    "help": "a date or time such as 2016-04-01",
}
_BOOLEAN_OPTION = {"action": argparse.BooleanOptionalAction}

# argparse settings by job parameter name. Unlisted parameters are parsed as plain strings.
_OPTIONS = {
    "lines": {"help": "the root of a tree of delivered text files"},
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "recipe": {
        "type": _recipe,
        "help": f"{', '.join(RECIPES)}, or the path of a TOML file",
    },
    "analysis": {
        "type": analysis.load_analysis,
        "help": "a script that defines analyse, or package.module:function",
    },
    "period": {
        "type": _period,
        "metavar": "[START]..[END]",
        "help": "the active period; END is excluded",
    },
    "data_format": {"choices": FORMATS},
    "unseen": {"choices": UNSEEN_POLICIES},
    "grain": {"choices": GRAINS},
    "cutoff": _DATETIME_OPTION,
    "now": _DATETIME_OPTION,
    "max_wait": {"type": _hours, "metavar": "HOURS"},
    "schedule": {"choices": SCHEDULES},
    "arguments": {
        "type": json.loads,
        "metavar": "JSON",
        "help": "an object of keyword arguments for the analysis",
    },
    "pattern": {"help": "a glob that the names of data files must fit"},
    "window_days": {"type": int},
    **dict.fromkeys(["tolerance", "max_ratio", "coverage"], {"type": float}),
    **dict.fromkeys(
        ["success_marker", "with_keys", "rerun", "own_month"], _BOOLEAN_OPTION
    ),
    **dict.fromkeys(
        ["window", "min_rows", "months_per_pass", "slices_per_pass", "concurrency"],
        {"type": int},
    ),
}
_EXCLUDED_PARAMS = ("spark", "feed", "feeds")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripflow", description="Prepare, train and score on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name == "pace":
                subparser.add_argument("--files-per-batch", type=int)
                subparser.add_argument(
                    "--every", help='keep running, with a batch every "5 minutes", say'
                )
            elif name not in _EXCLUDED_PARAMS:
                flag = (
                    name
                    if parameter.default is parameter.empty
                    else f"--{name.replace('_', '-')}"
                )
                subparser.add_argument(flag, **_OPTIONS.get(name, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tripflow {command}").getOrCreate()
    _show_result(spark, _run(spark, COMMANDS[command], arguments))


def _run(spark: SparkSession, job: Callable, arguments: dict):
    if "pace" in inspect.signature(job).parameters:
        arguments["pace"] = Pace(
            arguments.pop("files_per_batch", None), arguments.pop("every", None)
        )
    if "lines" in arguments:
        root = arguments.pop("lines")
        for output_param in {"target", "output", "quarantine"} & set(arguments):
            require_disjoint_paths(spark, arguments[output_param], root)
        return job(read_lines_recursive(spark, root), **arguments)
    return job(spark, **arguments)


def _show_result(spark: SparkSession, result) -> None:
    match result:
        case DataFrame():
            result.show(truncate=40)
        case LinearModel():
            build_coefficient_table(spark, result).show(
                len(result.terms), truncate=False
            )
        case StreamingQuery():
            await_queries(result)
        case list():
            await_queries(*result)
        case int():
            print(result)
