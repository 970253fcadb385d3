"""The ``gaugelake`` CLI: streaming services, lake maintenance and built-in jobs."""

import argparse
import logging
import sys
from collections.abc import Sequence

import gaugelake
from gaugelake.cli import jobs, services, upkeep
from gaugelake.session import RECOMMENDED_CONF, build_session, session_defaults
from gaugelake.streaming.settings import SettingsError

_USAGE_ERROR = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Job failures propagate as exceptions."""
    options = build_parser().parse_args(argv)
    try:
        options.check(options)
        _configure_logging(options.log_file)
        spark = build_session(f"gaugelake {options.command}", dict(options.conf))
        with session_defaults(spark, RECOMMENDED_CONF):
            options.run(spark, options)
    except SettingsError as error:
        print(error, file=sys.stderr)
        return _USAGE_ERROR
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser.

    Each subcommand sets ``run`` and may set a ``check`` that validates options before Spark starts.
    """
    parser = argparse.ArgumentParser(prog="gaugelake", description=gaugelake.__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    parser.add_argument("--log-file", help="also append the log to this local file")
    parser.set_defaults(check=lambda options: None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (services, upkeep, jobs):
        module.add_commands(subparsers)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _configure_logging(log_file: str | None) -> None:
    handlers = [logging.StreamHandler()]
    if log_file:
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger(gaugelake.__name__).setLevel(logging.INFO)
