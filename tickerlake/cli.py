"""Command-line interface: ``python -m tickerlake COMMAND --option value``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from enum import Enum
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from tickerlake.commands import COMMANDS
from tickerlake.session import build_session
from tickerlake.sources.scratch import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its scratch tables."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickerlake").setLevel(logging.INFO)
    spark = build_session()
    with temporary_scratch(spark):
        COMMANDS[options.pop("command")](spark, **options)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per registered command and an option per parameter."""
    parser = argparse.ArgumentParser(prog="tickerlake")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_build_option_kwargs(parameter)
            )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return {"action": "store_true"}
    if parameter.default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if get_origin(param_type) is Literal:
        return {
            **kwargs,
            "choices": get_args(param_type),
            "metavar": "NAME",
            "help": "%(choices)s",
        }
    if issubclass(param_type, Enum):
        return {**kwargs, "type": param_type, "choices": list(param_type)}
    return {
        **kwargs,
        "type": {date: date.fromisoformat, dict: json.loads}.get(
            param_type, param_type
        ),
    }
