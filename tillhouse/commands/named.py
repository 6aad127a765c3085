"""Commands that list and run the named queries."""

import inspect
from argparse import Namespace
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.commands.options import Command, Option, parse_instant
from tillhouse.model import Period
from tillhouse.queries.catalogue import Query, discover_queries


def _parse_period(text: str) -> Period:
    first, _, last = text.partition("/")
    return Period(date.fromisoformat(first), date.fromisoformat(last))


_PARSERS = {date: date.fromisoformat, datetime: parse_instant, Period: _parse_period}


def _parse_query_params(query: Query, assignments: Iterable[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into dates, timestamps and date ranges using the query's type annotations."""
    parameters = inspect.signature(query).parameters.values()
    parsers = {
        param.name: _PARSERS[param.annotation]
        for param in parameters
        if param.annotation in _PARSERS
    }
    raw_values = {
        name: value
        for name, _, value in (assignment.partition("=") for assignment in assignments)
    }
    if unknown_params := raw_values.keys() - parsers.keys():
        raise ValueError(
            f"{query.__name__} takes {sorted(parsers)}, not {sorted(unknown_params)}"
        )
    return {name: parsers[name](text) for name, text in raw_values.items()}


def _list(spark: SparkSession, options: Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one named query."""
    query = discover_queries()[options.name]
    return query(spark, options.data, **_parse_query_params(query, options.set or ()))


_NAME_OPTION = Option(
    "name",
    choices=discover_queries(),
    metavar="NAME",
    help="one of the names that 'list' prints",
)
_DATA_OPTION = Option(
    "--data",
    required=True,
    help="an export of the raw inputs; for reports also a lakehouse or event store",
)
_SET_OPTION = Option(
    "--set",
    action="append",
    metavar="NAME=VALUE",
    help="an ISO date, time or FIRST/LAST period to use",
)

COMMANDS = {
    "list": Command(_list, []),
    "query": Command(_query, [_NAME_OPTION, _DATA_OPTION, _SET_OPTION]),
}
