"""Command-line interface. See `python -m flowsieve --help`."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowsieve.learning import classifier
from flowsieve.plans.cleaning_job import clean_csv_folder
from flowsieve.plans.exports import header_drift, salvage_failed_files
from flowsieve.queries import TOPICS
from flowsieve.queries.inputs import cleaned_flows
from flowsieve.rules import FLOW_RULES
from flowsieve.session import build_session
from flowsieve.sources.csv_folder import CsvLoad
from flowsieve.sources.folders import check_no_overlap
from flowsieve.sources.tables import overwrite_table
from flowsieve.streaming.csv_intake import CsvIngestion


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is given."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowsieve").setLevel(logging.INFO)
    args.pop("command")(spark or build_session(), **args)


def clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    time_layout: str | None = None,
    explore: bool = False,
    infer_numbers: bool = False,
) -> None:
    """Clean a directory of CSV exports and write the cleaned CSV and data quality reports."""
    rules = replace(FLOW_RULES, time_layout=time_layout)
    result = clean_csv_folder(
        spark,
        input_dir,
        output_dir,
        rules,
        explore=explore,
        infer_numbers=infer_numbers,
    )
    for name, report in result.reports.items():
        _show(name, report)


def check(spark: SparkSession, input_dir: str) -> None:
    """Report which CSV exports in a directory can be loaded, and any header drift."""
    csv_load = CsvLoad.inspect(spark, input_dir)
    _show("files", csv_load.manifest().orderBy("status", "file_path"))
    _show("headers", header_drift(csv_load))


def salvage(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Recover valid records from exports that fail to load, and quarantine the rest."""
    quarantined_df = salvage_failed_files(spark, input_dir, output_dir).quarantined
    _show(
        "quarantined",
        quarantined_df.filter("piece_no = 1").groupBy("file_path", "reason").count(),
    )


def watch(
    spark: SparkSession, input_dir: str, job_dir: str, interval: str | None = None
) -> None:
    """Ingest each new CSV export once; keep polling if given an interval such as '1 minute'."""
    job = CsvIngestion(spark, input_dir, job_dir, interval)
    job.start().awaitTermination()
    _show("files", job.result())


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    result_dir: str | None = None,
    output_dir: str | None = None,
) -> None:
    """Run a named query on a directory of Parquet tables; show the result or write it as Parquet.

    Models, tables and reports written by the query are kept only if an output directory is given.
    """
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name}; choose from: {', '.join(sorted(queries))}"
        )
    run_query = partial(queries[name], spark, data_dir)
    if output_dir:
        if "output_dir" not in inspect.signature(run_query).parameters:
            raise SystemExit(f"{name} writes nothing but its result; use --result-dir")
        check_no_overlap(spark, output_dir, [data_dir])
        run_query = partial(run_query, output_dir=output_dir)
    if result_dir:
        check_no_overlap(spark, result_dir, filter(None, [data_dir, output_dir]))
        overwrite_table(run_query(), result_dir)
    else:
        _show(name, run_query())


def score(
    spark: SparkSession,
    model_dir: str,
    data_dir: str,
    result_dir: str,
    tactics: bool = False,
) -> None:
    """Score the incoming flows in a data directory with a saved attack or tactic model."""
    check_no_overlap(spark, result_dir, [data_dir, model_dir])
    score_fn = classifier.suggest_tactics if tactics else classifier.score_attacks
    model = classifier.FlowClassifier.load(spark, model_dir)
    overwrite_table(score_fn(model, cleaned_flows(spark, data_dir)), result_dir)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `flowsieve.queries` modules, keyed by name."""
    modules = [
        importlib.import_module(f"flowsieve.queries.{topic}") for topic in TOPICS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(50, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    """Build a subcommand for each command function. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(prog="flowsieve")
    subparsers = parser.add_subparsers(required=True)
    for command in (clean, check, salvage, watch, query, score):
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.default is False:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option if parameter.default is None else parameter.name
                )
    return parser


if __name__ == "__main__":
    main()
