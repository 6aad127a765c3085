"""Column expressions for strict JSON parsing and JSON Schema validation."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.json_text import text_checksum

Schema = Mapping[str, Any]

# Regex matching the start of the canonical JSON text for each JSON Schema type.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "number": r"-?\d",
    "integer": r"-?\d+(\.0)?$",
    "boolean": "true|false",
    "null": "null",
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_json(text: Column) -> Column:
    """Parse text into a variant, returning null if it is not exactly one JSON value or has duplicate keys.

    ``to_json`` serializes a variant canonically, with sorted keys and no whitespace.
    """
    # Spark ignores trailing content. Append a sentinel the text cannot contain; it is only reached if there is none.
    sentinel = text_checksum(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return F.when(
        F.try_variant_get(wrapped, "$[1]", "string") == sentinel,
        F.try_variant_get(wrapped, "$[0]", "variant"),
    )


def non_null_array(*messages: Column) -> Column:
    """Return an array of the non-null messages."""
    return F.array_compact(F.array(*messages).cast("array<string>"))


def find_schema_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's schema violations, such as ``$.limit: not of type integer``. A missing value has none.

    Raises ``ValueError`` for unsupported keywords, so that no rule is silently skipped.
    """
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"{path}: cannot check {', '.join(sorted(unsupported))}")
    text = F.to_json(value)
    fields = value.try_cast("map<string, variant>")
    number = F.when(_has_type(text, ["number"]), value.try_cast("double"))

    error_conditions = {}
    if types := schema.get("type"):
        types = [types] if isinstance(types, str) else types
        error_conditions[f"{path}: not of type {' or '.join(types)}"] = ~_has_type(
            text, types
        )
    if "enum" in schema:
        allowed = [
            F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        ]
        error_conditions[f"{path}: not an allowed value"] = ~text.isin(*allowed)
    if "minimum" in schema:
        error_conditions[f"{path}: below {schema['minimum']}"] = (
            number < schema["minimum"]
        )
    if "maximum" in schema:
        error_conditions[f"{path}: above {schema['maximum']}"] = (
            number > schema["maximum"]
        )
    for name in schema.get("required", ()):
        error_conditions[f"{path}.{name}: missing"] = ~F.map_contains_key(fields, name)
    violations = [
        non_null_array(
            *(
                F.when(condition, message)
                for message, condition in error_conditions.items()
            )
        )
    ]

    properties = schema.get("properties", {})
    additional = schema.get("additionalProperties", True)
    for name, field_schema in properties.items():
        violations.append(
            find_schema_violations(
                F.try_element_at(fields, F.lit(name)), field_schema, f"{path}.{name}"
            )
        )
    extra_fields = F.map_filter(fields, lambda name, _: ~name.isin(*properties))
    if additional is False:
        prefix = F.lit(f"{path}.")
        suffix = F.lit(": unknown")
        violations.append(
            F.transform(
                F.map_keys(extra_fields), lambda name: F.concat(prefix, name, suffix)
            )
        )
    elif additional is not True:
        violations.append(
            _find_element_violations(
                F.map_values(extra_fields), additional, f"{path}.*"
            )
        )
    if "items" in schema:
        violations.append(
            _find_element_violations(
                value.try_cast("array<variant>"), schema["items"], f"{path}[]"
            )
        )
    return F.flatten(F.array_compact(F.array(*violations)))


def _find_element_violations(values: Column, schema: Schema, path: str) -> Column:
    return F.array_distinct(
        F.flatten(
            F.transform(
                values, lambda value: find_schema_violations(value, schema, path)
            )
        )
    )


def _has_type(text: Column, types: list[str]) -> Column:
    return text.rlike(
        f"^({'|'.join(_TYPE_PATTERNS[type_name] for type_name in types)})"
    )
