"""String normalisation and strict parsing of strings into other types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.times import parse_instant

# The only accepted formats. A plain cast would also accept '1e3', '2025-1-5' or a number padded with tabs.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_PATTERNS_BY_TYPE = {
    "tinyint": _INTEGER_PATTERN,
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": r"^[+-]?[0-9]+(\.[0-9]+)?\z",
    "date": r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def title_case(text: Column) -> Column:
    """Trim spaces and capitalise each space-separated word: ``' new ORLA-on-sea'`` gives ``'New Orla-on-sea'``."""
    return F.initcap(F.trim(text))


def normal_email(text: Column) -> Column:
    """Normalise an email address for storage and comparison by trimming spaces and lowercasing it."""
    return F.lower(F.trim(text))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return F.when(text != "", text)


def parse_strictly(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if its format is not accepted or its value is out of range."""
    if data_type == "timestamp":
        return parse_instant(text)
    pattern = _PATTERNS_BY_TYPE.get(data_type.partition("(")[0])
    converted = text.try_cast(data_type)
    return F.when(text.rlike(pattern), converted) if pattern else converted


def parse_csv_cell(cell: Column, data_type: str) -> Column:
    """Trim a CSV cell and parse it strictly as ``data_type``. Empty cells become null."""
    return parse_strictly(F.trim(empty_as_null(cell)), data_type)
