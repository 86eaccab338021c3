"""Run the home-sale jobs from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from dwellmark.catalogue import JOB_GROUPS
from dwellmark.commands import CommandLine, create_session
from dwellmark.errors import DataCheckError
from dwellmark.operators.reconcile import check_submission
from dwellmark.sources.csv import read_csv
from dwellmark.sources.tables import (
    validate_inputs,
    list_existing_tables,
    read_with_inferred_schema,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return exit code 1 if an input is missing or a data quality check fails."""
    cli = CommandLine(
        "dwellmark", __doc__, JOB_GROUPS, before_job=_validate_existing_tables
    )
    check_parser = cli.add_spark_command(
        "check",
        "check predictions against the submission template",
        _validate_predictions,
    )
    check_parser.add_argument("predictions", help="CSV file or folder")
    return cli.main(argv)


def _validate_existing_tables(spark: SparkSession, data_dir: str) -> None:
    validate_inputs(spark, data_dir, list_existing_tables(spark, data_dir))


def _validate_predictions(arguments: argparse.Namespace) -> None:
    spark = create_session(arguments)
    predictions = read_csv(spark, arguments.predictions)
    # CSV does not record integer width, so upcast inferred int columns to bigint.
    bigint_casts = {
        name: predictions[name].cast("bigint")
        for name, dtype in predictions.dtypes
        if dtype == "int"
    }
    template = read_with_inferred_schema(spark, arguments.input, "submission_template")
    checks = check_submission(predictions.withColumns(bigint_casts), template).collect()
    for name, violations, passed in checks:
        print(f"{name:14}{'passed' if passed else f'{violations} violations'}")
    if not all(check.passed for check in checks):
        raise DataCheckError("The predictions do not fit the template")
