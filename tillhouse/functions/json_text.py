"""Strict parsing of JSON objects in string columns.

Spark's JSON functions stop after the first value and ignore trailing content. To detect it, the text is wrapped in an
array with a checksum as the second element: the text's own hash, which the text cannot contain. The checksum is
parsed as the second element only if the text was exactly one JSON value.

Both parsers are single-row generators. Generators block predicate pushdown, so each string is parsed once instead
of once per filter condition on its fields.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.model import to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Requires an opening brace, and strings that are double-quoted and free of control characters.
_STRICT_QUOTING_PATTERN = r"""^\s*+\{(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\.)*+")*+\z"""


def text_checksum(text: Column) -> Column:
    """Return the hash of ``text`` as a string that is a valid JSON number."""
    return F.xxhash64(text).cast("string")


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object. Duplicate keys are allowed."""
    checksum = text_checksum(text)
    second_element = F.get_json_object(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]")), "$[1]"
    )
    return (
        text.isNotNull()
        & text.rlike(_STRICT_QUOTING_PATTERN)
        & second_element.eqNullSafe(checksum)
    )


def parse_json_object(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse a JSON object into a struct, or null if it is malformed. Missing or mistyped fields are null."""
    wrapped_json = F.concat(
        F.lit('{"pair":['), text, F.lit(',{"_seal":'), text_checksum(text), F.lit("}]}")
    )
    parsed = F.from_json(
        wrapped_json,
        f"pair array<struct<{to_ddl(field_types)}, _seal bigint>>",
        _STRICT_JSON_OPTIONS,
    )

    def verify_and_unwrap(pair: Column) -> Column:
        return F.when(F.get(pair, 1)["_seal"] == F.xxhash64(text), F.get(pair, 0))

    return F.explode(F.transform(F.array(parsed["pair"]), verify_and_unwrap))


def extract_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Extract the named fields of a JSON object as string columns; all are null if the JSON is malformed.

    Unlike ``parse_json_object``, this supports code generation, so rows without text add almost no cost.
    """
    return F.json_tuple(F.when(is_json_object(text), text), *field_names)


def set_json_fields(text: Column, updates: Column) -> Column:
    """Merge the map ``updates`` into a well-formed JSON object as string fields, overwriting matching keys."""
    updates_json = F.to_json(updates)
    existing_keys = F.json_object_keys(text)
    other_fields = F.map_filter(
        F.from_json(text, "map<string, variant>"),
        lambda key, _: ~F.map_contains_key(updates, key),
    )
    # Re-serialise only when a key is overwritten; otherwise existing fields keep their exact formatting.
    base_json = F.when(
        F.arrays_overlap(existing_keys, F.map_keys(updates)), F.to_json(other_fields)
    ).otherwise(text)
    suffix = F.regexp_replace(base_json, r"^\s*+\{\s*+", "")
    prefix = F.left(updates_json, F.length(updates_json) - 1)
    return F.when(
        suffix.startswith('"'), F.concat(prefix, F.lit(","), suffix)
    ).otherwise(updates_json)
