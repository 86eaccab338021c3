"""Reusable ``list``, ``describe`` and ``run`` CLI subcommands for any job registry."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dwellmark.errors import DataCheckError, InputError
from dwellmark.session import build_session

Command = Callable[[argparse.Namespace], None]


class CommandLine:
    """CLI that runs jobs by name. Job parameters after the session and input directory are exposed as options."""

    def __init__(
        self,
        program: str,
        description: str,
        groups: Mapping[str, Sequence[Callable[..., DataFrame]]],
        before_job: Callable[[SparkSession, str], None] | None = None,
    ) -> None:
        self._groups = groups
        self._before_job = before_job
        self._jobs = {job.__name__: job for jobs in groups.values() for job in jobs}
        self._parser = argparse.ArgumentParser(prog=program, description=description)
        self._commands = self._parser.add_subparsers(required=True)
        self._commands.add_parser("list", help="list the jobs").set_defaults(
            command=self._list
        )

        describe_parser = self._commands.add_parser(
            "describe", help="say what a job does and which options it has"
        )
        describe_parser.add_argument("job", choices=self._jobs, metavar="job")
        describe_parser.set_defaults(command=self._describe)

        run_parser = self.add_spark_command("run", "run a job", self._run)
        run_parser.add_argument("job", choices=self._jobs, metavar="job")
        run_parser.add_argument(
            "--output", help="folder for the files that the job writes"
        )
        run_parser.add_argument(
            "--save",
            help="store the result as Parquet at this path instead of showing its first rows",
        )
        run_parser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_option,
            metavar="NAME=VALUE",
            help="a job option",
        )

    def add_spark_command(
        self, name: str, summary: str, handler: Command
    ) -> argparse.ArgumentParser:
        """Register a subcommand that accepts ``--input`` and the Spark arguments used by :func:`create_session`."""
        parser = self._commands.add_parser(name, help=summary)
        parser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        parser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        parser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        parser.set_defaults(command=handler)
        return parser

    def main(self, argv: Sequence[str] | None = None) -> int:
        """Run the requested subcommand. Return exit code 1 if an input is missing or a data quality check fails."""
        args = self._parser.parse_args(argv)
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("dwellmark").setLevel(logging.INFO)
        try:
            args.command(args)
        except (InputError, DataCheckError) as error:
            print(f"error: {error}", file=sys.stderr)
            return 1
        return 0

    def _list(self, _: argparse.Namespace) -> None:
        lines = []
        for group, jobs in self._groups.items():
            lines += [
                group,
                *[
                    f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}"
                    for job in jobs
                ],
            ]
        sys.stdout.write("\n".join(lines) + "\n")

    def _describe(self, args: argparse.Namespace) -> None:
        print(inspect.getdoc(self._jobs[args.job]))
        for name, default in self._defaults(args.job).items():
            print(f"  {name} = {default!r}")

    def _run(self, args: argparse.Namespace) -> None:
        overrides = dict(args.set)
        defaults = self._defaults(args.job)
        if unknown_options := sorted(overrides.keys() - defaults.keys()):
            raise InputError(f"{args.job} has no option {', '.join(unknown_options)}")
        options = {
            name: _merge_with_default(name, value, defaults[name])
            for name, value in overrides.items()
        }
        if "out_dir" in defaults:
            options.setdefault("out_dir", args.output)
        spark = create_session(args)
        if self._before_job:
            self._before_job(spark, args.input)
        result = self._jobs[args.job](spark, args.input, **options)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=40)

    def _defaults(self, job_name: str) -> dict[str, Any]:
        _, _, *options = inspect.signature(self._jobs[job_name]).parameters.values()
        return {option.name: option.default for option in options}


def create_session(args: argparse.Namespace) -> SparkSession:
    """Create a SparkSession from the ``--master`` and ``--conf`` arguments."""
    conf_entries = [entry.partition("=") for entry in args.conf]
    return build_session(args.master, {key: value for key, _, value in conf_entries})


def _option(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _merge_with_default(name: str, value: Any, default: Any) -> Any:
    """Apply ``value`` as field overrides if ``default`` is a dataclass; otherwise return ``value`` unchanged."""
    if not dataclasses.is_dataclass(default):
        return value
    try:
        return dataclasses.replace(default, **value)
    except (TypeError, ValueError) as error:
        raise InputError(
            f"{name} takes a JSON object that changes {default!r}: {error}"
        ) from error
