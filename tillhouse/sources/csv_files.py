"""Read and write CSV files with a header. Quoted fields may contain commas, quotes and line breaks."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import to_ddl

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_raw_csv(spark: SparkSession, path: str, columns: Iterable[str]) -> DataFrame:
    """Read a CSV file or folder with all columns as strings. The read fails if a header differs from ``columns``.

    Multiline CSV files are not splittable, so large inputs should be delivered as many files.
    """
    reader = spark.read.schema(to_ddl(dict.fromkeys(columns, "string")))
    return reader.options(**_CSV_OPTIONS, multiLine="true", enforceSchema="false").csv(
        path
    )


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files whose values round-trip through ``read_raw_csv``."""
    df.write.options(**_CSV_OPTIONS, quoteAll="true").csv(path)
