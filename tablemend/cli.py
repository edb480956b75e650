"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
import sys
from collections import abc
from dataclasses import asdict, is_dataclass
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from tablemend.catalog import JOB_REGISTRY
from tablemend.errors import TablemendError
from tablemend.session import create_session
from tablemend.sources.scratch import temporary_results

# Parameters that take the session or callables, so they can only be set from Python.
PYTHON_ONLY_PARAMS = ("spark", "steps", "changes", "before", "after")

COMMON_OPTIONS = {
    "target": "the folder to write to",
    "inbox": "the folder in which Parquet files arrive; without it, the stream is rehearsed on the source",
    "strict": "fail on findings instead of reporting them",
}

SCALAR_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def _unwrap_optional(annotation: Any) -> Any:
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def from_json(value: Any, annotation: Any) -> Any:
    """Deserialize a parsed JSON value into the annotated dataclass, mapping, sequence or scalar type."""
    annotation = _unwrap_optional(annotation)
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if value is None or annotation is bool:
        return value
    if is_dataclass(annotation):
        field_types = get_type_hints(annotation)
        return annotation(
            **{
                name: from_json(item, field_types.get(name, str))
                for name, item in value.items()
            }
        )
    if origin is abc.Mapping:
        return {
            from_json(key, type_args[0]): from_json(item, type_args[1])
            for key, item in value.items()
        }
    if origin in (tuple, abc.Sequence):
        if not isinstance(value, list):
            raise ValueError(f"expected a list, not {value!r}")
        return tuple(from_json(element, type_args[0]) for element in value)
    return SCALAR_PARSERS[annotation](value)


def _format_help(parameter: inspect.Parameter) -> str | None:
    default = parameter.default
    if parameter.name in COMMON_OPTIONS or default in (None, parameter.empty):
        return COMMON_OPTIONS.get(parameter.name)
    formatted = (
        default
        if type(default) in SCALAR_PARSERS
        else json.dumps(default, default=asdict, ensure_ascii=False)
    )
    return f"default: {formatted}".replace("%", "%%")


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = _unwrap_optional(parameter.annotation)
    required = parameter.default is parameter.empty
    kwargs = {
        "required": required,
        "default": argparse.SUPPRESS,
        "help": _format_help(parameter),
    }

    def structured(text: str) -> Any:
        return from_json(json.loads(text), param_type)

    if param_type is bool:
        kwargs["action"] = "store_true"
    elif param_type in SCALAR_PARSERS:
        kwargs["type"] = SCALAR_PARSERS[param_type]
    else:
        kwargs.update(type=structured, metavar="JSON")
    command.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, generating a subcommand from each registered job's docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="tablemend", description="Migrate, repair and audit an ERP database."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOB_REGISTRY:
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("source", help="the folder to read")
        for name, parameter in inspect.signature(job).parameters.items():
            if name not in ("source", *PYTHON_ONLY_PARAMS):
                _add_option(command, parameter)
        command.add_argument(
            "--master", metavar="URL", help="the Spark master, such as local[8]"
        )
        command.add_argument(
            "--result",
            metavar="FOLDER",
            help="write the whole result to this new folder",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="otherwise print N rows (default: 20)",
        )
    return parser


def main(argv: abc.Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job, master, result_path, num_rows = (
        options.pop(name) for name in ("job", "master", "result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablemend").setLevel(logging.INFO)
    spark = create_session(master)
    try:
        with temporary_results(spark):
            result_df = job(spark, **options)
            if result_path:
                result_df.write.parquet(result_path)
            elif num_rows:
                result_df.show(num_rows, truncate=60)
    except TablemendError as error:
        print(f"tablemend: {error}", file=sys.stderr)
        return 1
    return 0
