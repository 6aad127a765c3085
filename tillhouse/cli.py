"""Run the shop's batch and streaming jobs. Each command is a single Spark application and is safe to rerun."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.commands import batch, named, stream
from tillhouse.plans.nightly import CopyFailedError
from tillhouse.plans.quality import ReleaseBlockedError
from tillhouse.session import build_session
from tillhouse.streaming.monitoring import StaleStreamError

logger = logging.getLogger(__name__)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows of the result to show (default: 50)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in (batch.COMMANDS | stream.COMMANDS | named.COMMANDS).items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(option.name, **option.details)
    return parser


def _output_result(result_df: DataFrame | None, options: Namespace) -> None:
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a quality gate, freshness check or source copy fails."""
    options = _build_parser().parse_args(argv)
    try:
        _output_result(options.run(build_session(), options), options)
    except (ReleaseBlockedError, StaleStreamError, CopyFailedError) as error:
        if isinstance(error, ReleaseBlockedError):
            _output_result(error.report, options)
        logger.error("%s", error)
        return 1
    return 0
