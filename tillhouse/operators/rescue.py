"""Move values that do not match a schema into the rescued data column, and recover them from it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DatetimeType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from tillhouse.functions.json_text import (
    is_json_object,
    extract_json_fields,
    set_json_fields,
)
from tillhouse.functions.text import empty_as_null, parse_csv_cell, parse_strictly
from tillhouse.model import RESCUED_DATA, to_ddl

# JSON field that preserves existing rescued data when it is not a valid JSON object.
UNPARSED = "_unparsed"


def apply_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast ``df`` to ``schema`` without losing data. Column names are matched case-insensitively.

    Columns that already have the target type are unchanged, and missing columns are null. Non-empty values that fail
    to cast become null. Their raw text is saved in the ``_rescued_data`` JSON object, along with the values of
    undeclared columns, and ``rescued_columns`` lists the column names. Existing ``_rescued_data`` is preserved.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    source_rescued = (
        _quoted_col(source_fields.pop(RESCUED_DATA).name)
        if RESCUED_DATA in source_fields
        else F.lit(None)
    )
    typed_cols, rescued_values = [], {}
    for target in StructType.fromDDL(to_ddl(schema)):
        source = source_fields.pop(target.name.lower(), None)
        value = (
            F.lit(None).cast(target.dataType)
            if source is None
            else _quoted_col(source.name)
        )
        if (
            source is not None
            and source.dataType.simpleString() != target.dataType.simpleString()
        ):
            text, value = empty_as_null(value.cast("string")), _convert_type(
                value, source.dataType, target.dataType
            )
            rescued_values[target.name] = F.when(value.isNull(), text)
        typed_cols.append(value.alias(target.name))
    rescued_values |= {
        field.name: _quoted_col(field.name).cast("string")
        for field in source_fields.values()
    }
    typed_cols.append(source_rescued.cast("string").alias(RESCUED_DATA))
    if not rescued_values:
        return df.select(
            *typed_cols[:-1],
            F.lit(None).cast("string").alias("rescued_columns"),
            typed_cols[-1],
        )

    rescued_map = F.map_from_arrays(
        F.lit([*rescued_values]), F.array(*rescued_values.values())
    )
    existing_rescued = F.col(RESCUED_DATA)
    new_rescued = F.col("_lost")
    existing_json = F.when(
        is_json_object(existing_rescued), existing_rescued
    ).otherwise(
        F.to_json(
            F.struct(existing_rescued.alias(UNPARSED)), {"ignoreNullFields": "true"}
        )
    )
    return df.select(
        *typed_cols,
        F.map_filter(rescued_map, lambda _, text: text.isNotNull()).alias("_lost"),
    ).select(
        *map(_quoted_col, schema),
        empty_as_null(F.array_join(F.map_keys(new_rescued), ",")).alias(
            "rescued_columns"
        ),
        F.when(F.size(new_rescued) > 0, set_json_fields(existing_json, new_rescued))
        .otherwise(existing_rescued)
        .alias(RESCUED_DATA),
    )


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _convert_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast directly between numeric types or between datetime types, and otherwise via string. Failures yield null."""
    if isinstance(source_type, NumericType) and isinstance(target_type, IntegralType):
        return F.when(value.try_cast(target_type) == value, value.try_cast(target_type))
    is_same_family = any(
        isinstance(source_type, base) and isinstance(target_type, base)
        for base in (NumericType, DatetimeType)
    )
    if is_same_family or isinstance(target_type, StringType):
        return value.try_cast(target_type)
    if target_type.typeName() in ("array", "map", "struct"):
        return F.lit(None).cast(target_type)
    return parse_csv_cell(value.cast("string"), target_type.simpleString())


def recover_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore rescued 64-bit integers to their original columns.

    A rescued value takes precedence even over a non-null column value. If the rescued data is missing or malformed,
    or the value is not an integer, the column keeps its existing value.
    """
    if RESCUED_DATA not in df.columns:
        return df
    temp_cols = {name: f"_rescued_{name}" for name in columns}
    parsed = df.select(
        "*",
        extract_json_fields(F.col(RESCUED_DATA), columns).alias(*temp_cols.values()),
    )
    recovered_cols = {
        name: F.coalesce(
            parse_strictly(F.col(temp_col), "bigint"), F.col(name).try_cast("bigint")
        )
        for name, temp_col in temp_cols.items()
    }
    return parsed.withColumns(recovered_cols).drop(*temp_cols.values())
