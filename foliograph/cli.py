"""Command-line interface. Each public function in `commands` is a subcommand, with its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from foliograph import commands
from foliograph.catalog import all_queries, public_functions
from foliograph.session import get_session
from foliograph.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. If it returns a report, write it alongside the command's output and print a preview."""
    arguments = vars(_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foliograph").setLevel(logging.INFO)
    spark = get_session()
    try:
        report = command(spark, **arguments)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"foliograph: {exc}") from exc
    if report is not None:
        name = arguments.get("name", f"{command.__name__}_report")
        Store(spark, arguments.get("output") or arguments["data"]).write(
            name, report
        ).show(truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foliograph", description=commands.__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in public_functions(commands).items():
        subcommand = subcommands.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subcommand.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_argument(subcommand, parameter)
    _add_query_list_epilog(subcommands.choices["query"])
    return parser


def _add_query_list_epilog(subcommand: argparse.ArgumentParser) -> None:
    subcommand.formatter_class = argparse.RawDescriptionHelpFormatter
    subcommand.epilog = "queries:\n" + "\n".join(
        f"  {name:28}{query.__doc__}" for name, query in all_queries().items()
    )


def _add_argument(
    subcommand: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    help_text = commands.ARGUMENTS[parameter.name]
    if parameter.default is parameter.empty:
        subcommand.add_argument(parameter.name, help=help_text)
        return
    if parameter.default != "":
        help_text += " (default: %(default)s)"
    option = f"--{parameter.name.replace('_', '-')}"
    subcommand.add_argument(
        option, type=parameter.annotation, default=parameter.default, help=help_text
    )
