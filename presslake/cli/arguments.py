"""Turns a function into a subcommand.

Each parameter after ``spark`` becomes an option of the same name. A parameter annotated with one
of the types in ``COMPOSITES`` becomes the few options from which such an object is built.
"""

import argparse
import inspect
import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path
from typing import Any, get_args

from pyspark.sql import SparkSession

from presslake.learning.classifier import TextClassifier
from presslake.schemas import SENTIMENT_TERM
from presslake.scoring.reuse import PredictionCache
from presslake.scoring.supplied import factory_scorer, network_scorer
from presslake.scoring.verdicts import Scorer
from presslake.scoring.word_list import WordListScorer
from presslake.sources.stores import Store, open_store
from presslake.sources.topics import EARLIEST, LATEST, Topic, open_topic
from presslake.streaming.consumer import DEFAULT_INTERVAL, Consumer

Options = dict[str, Any]

# What each plain parameter means, in every command that has it.
HELP = {
    "archive": "folder of the archive by url",
    "bronze": "folder of the bronze layer",
    "categories": "categories to show, with commas; (none) stands for null; default: all",
    "category": "the category, as written in gold",
    "corrections": "Parquet file or folder of corrected message values",
    "cut_off": "UTC time, such as 2025-03-17T00:00; what was loaded since then stays",
    "file_bytes": "bytes of text per file, before compression",
    "gold": "folder of the gold layer",
    "keys": "the table's key columns, separated by commas",
    "kind": "which kind of live table it is",
    "labels": "sentiment labels to show, with commas; (none) stands for null; default: all",
    "lake": "folder that holds bronze, silver, gold and control",
    "memory_days": "for how long an id is remembered",
    "mode": "overwrite, append or error",
    "model": "new folder for the trained model",
    "name": "what to run",
    "outlet": "the source to erase, in any case",
    "output": "folder for the result",
    "quarantine": "folder of the unusable messages",
    "responses": "Parquet file or folder of polled responses",
    "retry_seconds": "wait before a failed step is tried again",
    "run_date": "YYYY-MM-DD; default: today in UTC",
    "search": "text that titles must contain, in any case",
    "silver": "folder of the silver layer",
    "source": "where the report's input lies",
    "sums": "this job's own folder for its running sums",
    "table": "the table to read",
    "tables": "the tables to read",
    "target": "folder for the compacted copy, which is replaced",
    "verdicts": "folder of the stored verdicts",
}


@dataclass(frozen=True)
class CompositeOption:
    """How to ``declare`` the options for one parameter, and ``build`` its value from them."""

    declare: Callable[[argparse.ArgumentParser, str], None]
    build: Callable[[SparkSession, Options, str], Any]


def add_command(subcommands: Any, command: Callable[..., int | None]) -> None:
    """Register ``command`` under its name, with its docstring as the help text."""
    description = inspect.getdoc(command)
    parser = subcommands.add_parser(
        command.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if composite := COMPOSITE_OPTIONS.get(parameter.annotation):
            composite.declare(parser, parameter.name)
        else:
            _declare_scalar_option(parser, parameter)

    def run(spark: SparkSession, options: Options) -> int | None:
        def value(parameter: inspect.Parameter) -> Any:
            if composite := COMPOSITE_OPTIONS.get(parameter.annotation):
                return composite.build(spark, options, parameter.name)
            return options[parameter.name]

        return command(spark, *map(value, parameters))

    parser.set_defaults(run=run)


def _declare_scalar_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kind = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    required = parameter.default is parameter.empty
    default = "" if required or parameter.default is None else "; default: %(default)s"
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=kind.fromisoformat if kind in (date, datetime) else kind,
        required=required,
        default=None if required else parameter.default,
        help=HELP[parameter.name] + default,
    )


def _settings_file(path: str) -> dict[str, str]:
    """Connection settings come from a file, which keeps passwords out of the process list."""
    return {
        key: str(value)
        for key, value in json.loads(Path(path).read_text("utf-8")).items()
    }


def _declare_location(parser: argparse.ArgumentParser, name: str, forms: str) -> None:
    parser.add_argument(f"--{name}", required=True, help=forms)
    parser.add_argument(
        f"--{name}-settings",
        type=_settings_file,
        metavar="FILE",
        help="connection options as JSON",
    )


def _declare_store(parser: argparse.ArgumentParser, name: str) -> None:
    _declare_location(parser, name, "a folder, catalog:[PREFIX] or a jdbc: URL")


def _build_store(spark: SparkSession, options: Options, name: str) -> Store:
    return open_store(spark, options[name], options[f"{name}_settings"])


def _declare_topic(parser: argparse.ArgumentParser, name: str) -> None:
    _declare_location(parser, name, "a folder or kafka://HOST:PORT/NAME")


def _build_topic(spark: SparkSession, options: Options, name: str) -> Topic:
    return open_topic(options[name], options[f"{name}_settings"])


def _declare_consumer(parser: argparse.ArgumentParser, name: str) -> None:
    _declare_topic(parser, "topic")
    parser.add_argument(
        "--checkpoint", required=True, help="this job's own progress folder"
    )
    parser.add_argument(
        "--start",
        choices=(LATEST, EARLIEST),
        default=LATEST,
        help="applies to the first start",
    )
    parser.add_argument(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="time between batches; default: %(default)s",
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop at the end of the topic"
    )


def _build_consumer(spark: SparkSession, options: Options, name: str) -> Consumer:
    chosen = {key: options[key] for key in ("checkpoint", "start", "interval", "drain")}
    return Consumer(spark, _build_topic(spark, options, "topic"), **chosen)


def _declare_scorer(parser: argparse.ArgumentParser, name: str) -> None:
    choice = parser.add_mutually_exclusive_group(required=True)
    choice.add_argument(
        "--word-list", metavar="PATH", help="Parquet rows of term and weight"
    )
    choice.add_argument("--network", metavar="FOLDER", help="a pretrained ONNX export")
    choice.add_argument(
        "--trained-model", metavar="FOLDER", help="a model saved by `train`"
    )
    choice.add_argument(
        "--model-factory", metavar="MODULE:NAME", help="your own Python model"
    )
    parser.add_argument(
        "--reuse", metavar="FOLDER", help="keep verdicts here; score no text twice"
    )


def _build_scorer(spark: SparkSession, options: Options, name: str) -> Scorer:
    model = _select_scorer(spark, options)
    return (
        PredictionCache(spark, options["reuse"], model) if options["reuse"] else model
    )


def _select_scorer(spark: SparkSession, options: Options) -> Scorer:
    if options["word_list"]:
        return WordListScorer(
            spark.read.schema(SENTIMENT_TERM).parquet(options["word_list"])
        )
    if options["network"]:
        return network_scorer(spark, options["network"])
    if options["trained_model"]:
        return TextClassifier.load(options["trained_model"])
    return factory_scorer(options["model_factory"])


COMPOSITE_OPTIONS = {
    Store: CompositeOption(_declare_store, _build_store),
    Topic: CompositeOption(_declare_topic, _build_topic),
    Consumer: CompositeOption(_declare_consumer, _build_consumer),
    Scorer: CompositeOption(_declare_scorer, _build_scorer),
}
