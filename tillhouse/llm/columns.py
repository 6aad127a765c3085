"""Helpers for adding result columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def document_key() -> dict[str, Column]:
    """Return the composite document key: the id, plus a text hash in case the id is null or duplicated."""
    return {"doc_id": F.col("doc_id"), "variant": F.xxhash64("text")}


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while (name := f"_{name}").lower() in existing_names:
        pass
    return name


def left_join_results(rows: DataFrame, results: DataFrame, **keys: Column) -> DataFrame:
    """Left join the non-key columns of ``results`` onto ``rows``, replacing columns of the same name.

    ``keys`` maps join key columns of ``results`` to expressions over ``rows``. The join is null-safe. Both sides
    are shuffled for this join alone, so adaptive query execution can split skewed partitions.
    """
    result_aliases = {
        name: unique_column_name(rows, f"found_{name}") for name in results.columns
    }
    key_aliases = {name: unique_column_name(rows, f"key_{name}") for name in keys}
    keyed = rows.withColumns({key_aliases[name]: value for name, value in keys.items()})
    join_conditions = [
        F.col(key_aliases[name]).eqNullSafe(F.col(result_aliases[name]))
        for name in keys
    ]
    joined = keyed.join(results.toDF(*result_aliases.values()), join_conditions, "left")
    result_columns = {
        name: F.col(alias) for name, alias in result_aliases.items() if name not in keys
    }
    return joined.withColumns(result_columns).drop(
        *key_aliases.values(), *result_aliases.values()
    )


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing columns of the same name."""
    temp_name = unique_column_name(rows, "result")
    with_struct = rows.withColumn(temp_name, struct)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def make_rowwise_arrow_udf(
    function: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a UDF that receives Arrow batches but converts only one row at a time to Python objects."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    # The UDF is deterministic. The flag only stops the optimizer from duplicating the call in a downstream filter.
    return F.arrow_udf(apply, data_type).asNondeterministic()
