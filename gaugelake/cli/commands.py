"""Helpers for defining CLI subcommands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

Handler = Callable[[SparkSession, Namespace], None]


def add_command(
    subparsers, name: str, handler: Handler, **required_options: str
) -> ArgumentParser:
    """Register a subcommand and its required options, using the handler's docstring as help."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for option, help_text in required_options.items():
        parser.add_argument(
            f"--{option.replace('_', '-')}", required=True, help=help_text
        )
    return parser


def positive(text: str) -> int:
    """Parse an option value as a positive integer."""
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a whole number above zero")
    return int(text)
