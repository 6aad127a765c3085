"""Helpers to create, union and reshape DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ColumnMapping(NamedTuple):
    """A mapping from a source column to its target name and data type."""

    source: str
    target: str
    data_type: str


def map_columns(df: DataFrame, mapping: Iterable[ColumnMapping]) -> DataFrame:
    """Rename and cast the mapped columns, dropping all others."""
    return df.select(
        *(
            F.col(source).cast(data_type).alias(target)
            for source, target, data_type in mapping
        )
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def labelled(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify a DataFrame's rows after a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def from_values(
    spark: SparkSession,
    schema: Mapping[str, str],
    rows: Sequence[Sequence[object]] = (),
) -> DataFrame:
    """Create a small DataFrame of run metadata, using literals to avoid starting a Python worker."""
    structs = [
        F.struct(
            *(
                F.lit(value).cast(schema[name]).alias(name)
                for name, value in zip(schema, row, strict=True)
            )
        )
        for row in rows or [[None] * len(schema)]
    ]
    return (
        spark.range(0, 1, 1, 1)
        .filter(F.lit(bool(rows)))
        .select(F.inline(F.array(*structs)))
    )
