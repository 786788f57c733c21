"""Command-line interface for running jobs against catalog tables."""

import argparse
import logging
from collections.abc import Sequence

from callsight.cli.commands import COMMANDS
from callsight.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print its result."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("callsight").setLevel(logging.INFO)
    print(options.run(build_session(), options))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="callsight", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser
