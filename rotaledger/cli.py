"""Command-line interface: `python -m rotaledger list` and `python -m rotaledger run JOB`."""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import Any

from rotaledger.jobs import Job, get_all_jobs, get_jobs_by_subject
from rotaledger.session import build_session
from rotaledger.sources.jdbc import SETTINGS_PREFIX, JdbcSource
from rotaledger.sources.normalized import NormalizedSource
from rotaledger.sources.tables import CatalogSource, FolderSource


def main(argv: Sequence[str] | None = None) -> None:
    """List the jobs, or run one and show or write its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(describe_jobs())
        return

    job = get_all_jobs()[args.job]
    try:
        parameters = parse_parameters(job, args.set)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig()
    logging.getLogger("rotaledger").setLevel(logging.INFO)

    spark = build_session()
    if args.jdbc:
        source = JdbcSource.from_settings(spark.conf.getAll)
    elif args.database:
        source = CatalogSource(args.database, args.prefix)
    else:
        source = FolderSource(
            args.tables,
            args.prefix,
            args.tables_format,
            every_file=args.every_file,
            explicit_nulls=args.explicit_nulls,
        )
    if args.normalized:
        source = NormalizedSource(source)
    result_df = job(spark, source, **parameters)
    if args.output:
        result_df.write.format(args.format).option("header", True).save(args.output)
    else:
        result_df.show(truncate=False)


def describe_jobs() -> str:
    """Return a listing of jobs by subject, with each job's parameters and summary."""
    lines = []
    for subject, jobs in get_jobs_by_subject().items():
        lines.append(subject)
        for name, job in jobs.items():
            lines.append(f"  {name}({', '.join(_get_parameter_names(job))})")
            lines.append(f"      {inspect.getdoc(job).splitlines()[0]}")
    return "\n".join(lines)


def parse_parameters(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse `name=value` strings into a job's keyword arguments. Values are JSON or plain text."""
    names = _get_parameter_names(job)
    type_hints = typing.get_type_hints(job)
    parameters = {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if not separator or name not in names:
            raise ValueError(
                f"{assignment!r} is not NAME=VALUE with a name among {names}"
            )
        try:
            value = json.loads(
                raw_value, parse_float=float if type_hints[name] is float else Decimal
            )
        except json.JSONDecodeError:
            value = raw_value
        parameters[name] = _coerce_to_type(value, type_hints[name])
    return parameters


def _coerce_to_type(value: Any, target_type: Any) -> Any:
    """Recursively convert JSON objects to the dataclasses specified by `target_type`."""
    origin = typing.get_origin(target_type)
    type_args = typing.get_args(target_type)
    if dataclasses.is_dataclass(target_type):
        return target_type(**value)
    if origin is Mapping:
        return {
            key: _coerce_to_type(item, type_args[1])
            for key, item in dict(value).items()
        }
    if origin is Sequence and isinstance(value, list):
        return [_coerce_to_type(item, type_args[0]) for item in value]
    if origin is Sequence or (
        target_type in (bool, int) and not isinstance(value, target_type)
    ):
        raise ValueError(
            f"{value!r} is not a JSON {'list' if origin else target_type.__name__}"
        )
    return value


def _get_parameter_names(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)[2:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rotaledger", description="Chit fund analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="folder that holds the tables")
    source_group.add_argument(
        "--database", help="catalog database that holds the tables"
    )
    source_group.add_argument(
        "--jdbc", action="store_true", help=f"read as {SETTINGS_PREFIX}* says"
    )
    run_parser.add_argument(
        "--prefix", default="", help="text before each table's name"
    )
    run_parser.add_argument(
        "--tables-format", default="parquet", choices=("parquet", "orc", "json")
    )
    run_parser.add_argument(
        "--every-file", action="store_true", help="check each file's stored columns"
    )
    run_parser.add_argument(
        "--explicit-nulls", action="store_true", help="JSON lines need every key"
    )
    run_parser.add_argument(
        "--normalized", action="store_true", help="child rows have their own tables"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    run_parser.add_argument(
        "--format", default="parquet", choices=("parquet", "orc", "json", "csv")
    )
    return parser
