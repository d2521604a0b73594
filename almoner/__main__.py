"""Run any job from the command line: ``python -m almoner <job> <arguments>``.

A job is a public function whose first parameter is the Spark session. Its required parameters
become positional arguments, the rest become options, and its docstring is used as the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from almoner.operators import (
    captures,
    database,
    extraction,
    graphs,
    keyed_writes,
    models,
    reconciliation,
    registry,
    reports,
)
from almoner.plans import erasure, ingest, provenance, upkeep
from almoner.streaming import collection, monitoring

JOB_MODULES = (
    registry,
    extraction,
    ingest,
    upkeep,
    erasure,
    provenance,
    keyed_writes,
    database,
    captures,
    reconciliation,
    graphs,
    reports,
    models,
    collection,
    monitoring,
)
JOBS = [
    job
    for module in JOB_MODULES
    for _, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and "spark" in inspect.signature(job).parameters
]


class StoreMapping(argparse.Action):
    """Argparse action that parses ``name=value`` arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes name=value pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="almoner", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        add_job_arguments(subparser, job)
    return parser


def add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "--save", help="write the returned rows to this new Parquet dataset"
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        annotation = parameter.annotation
        type_hints = (
            get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
        )
        arg_types = [get_origin(hint) or hint for hint in type_hints]
        if arg_types == [DataFrame, NoneType]:
            # DataFrames can only be passed by another job, not from the command line.
            continue
        if Mapping in arg_types:
            options = {"nargs": "+", "action": StoreMapping, "metavar": "NAME=VALUE"}
        elif Sequence in arg_types:
            options = {"nargs": "+"}
        elif bool in arg_types:
            options = {"action": argparse.BooleanOptionalAction}
        else:
            options = {
                "type": (
                    datetime.fromisoformat if datetime in arg_types else arg_types[0]
                )
            }

        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, help="[%(default)s]", **options
            )


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("almoner").setLevel(logging.INFO)

    builder = (
        SparkSession.builder.appName(f"almoner {job.__name__}")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if any(
        value
        for name, value in arguments.items()
        if name.endswith(("table", "database"))
    ):
        # Named tables must persist after the run. Scratch tables are kept out of the metastore.
        builder = builder.enableHiveSupport()

    result = job(builder.getOrCreate(), **arguments)
    result_dfs = [result] if isinstance(result, DataFrame) else result or []
    for index, df in enumerate(result_dfs):
        if output_path:
            df.write.parquet(output_path, mode="append" if index else "errorifexists")
        else:
            df.show()


if __name__ == "__main__":
    main()
