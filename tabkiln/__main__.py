"""Command-line interface: `python -m tabkiln run | evaluate | analyze | predict`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

import yaml
from pyspark.errors import SparkRuntimeException

from tabkiln.functions.kinds import feature_columns
from tabkiln.operators.tables import require_columns
from tabkiln.plans.analysis import analyze_csv
from tabkiln.plans.config import Config
from tabkiln.plans.evaluation import Evaluation
from tabkiln.plans.workflow import run_from_file
from tabkiln.runtime import cached, get_session, new_checkpoint_path
from tabkiln.sources.files import read_table, write_table
from tabkiln.sources.store import load_model


def _load_config(arguments: argparse.Namespace) -> Config:
    return Config(yaml.safe_load(Path(arguments.config).read_text()) or {})


def _run(arguments: argparse.Namespace) -> str:
    return run_from_file(get_session(), _load_config(arguments)).folder


def _evaluate(arguments: argparse.Namespace) -> str:
    spark = get_session()
    config = _load_config(arguments)
    evaluation = Evaluation.from_config(config)
    df = read_table(spark, config.require("data.input_path"))
    label_col = config.require("data.target_column")
    id_col = config.require("data.id_column")
    require_columns(df, label_col, id_col)
    output_dir = config.get("output.results_dir") or new_checkpoint_path(
        spark, "evaluation"
    )
    with cached(df):
        evaluation.run(
            df, feature_columns(df, label_col, [id_col]), label_col, id_col, output_dir
        )
    return output_dir


def _analyze(arguments: argparse.Namespace) -> str:
    spark = get_session()
    output_dir = arguments.output or new_checkpoint_path(spark, "analysis")
    analyze_csv(spark, arguments.input, output_dir, arguments.target, arguments.id)
    return output_dir


def _predict(arguments: argparse.Namespace) -> str:
    spark = get_session()
    predictor = load_model(spark, arguments.models)
    write_table(
        predictor.predict(read_table(spark, arguments.input), arguments.model_name),
        arguments.output,
    )
    return arguments.output


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabkiln", description="Tabular machine learning on Spark."
    )
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run",
        help="clean, train, compare, explain and chart as a configuration file says",
    )
    run.add_argument("config", help="YAML file; see examples/workflow.yaml")
    run.set_defaults(command=_run)

    evaluate = commands.add_parser(
        "evaluate", help="train on a table's numbers as they are and cross-validate"
    )
    evaluate.add_argument("config", help="YAML file; see examples/evaluation.yaml")
    evaluate.set_defaults(command=_evaluate)

    analyze = commands.add_parser(
        "analyze", help="fill a CSV file, derive features and analyse both"
    )
    analyze.add_argument("--input", required=True, help="CSV file or folder")
    analyze.add_argument(
        "--target", help="column for which to find the most influential features"
    )
    analyze.add_argument(
        "--id", help="unique id column; rows are numbered if there is none"
    )
    analyze.add_argument(
        "--output",
        help="empty or new folder; by default a new one in spark.checkpoint.dir",
    )
    analyze.set_defaults(command=_analyze)

    predict = commands.add_parser(
        "predict", help="score a table with the models that a run saved"
    )
    predict.add_argument(
        "--models", required=True, help="the models folder of an earlier run"
    )
    predict.add_argument("--input", required=True, help="CSV, JSON or Parquet table")
    predict.add_argument(
        "--output", required=True, help="new folder for the Parquet predictions"
    )
    predict.add_argument(
        "--model-name", help="a model's name or 'ensemble'; by default the best"
    )
    predict.set_defaults(command=_predict)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    arguments = _build_parser().parse_args(argv)
    try:
        print(f"Results are in {arguments.command(arguments)}")
    except (
        FileNotFoundError,
        FileExistsError,
        ValueError,
        RuntimeError,
        SparkRuntimeException,
    ) as error:
        print(f"tabkiln: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
