"""Catalog views over stored tables, for dashboards and other SQL clients that cannot read commit markers."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.sources.files import Folder
from tillhouse.sources.stored import KeyedTable, StoredTable


def create_database(location: Folder, database: str) -> None:
    """Create a database for views if it does not exist. No data is stored in its ``location``."""
    escaped_path = re.sub(r"['\\]", r"\\\g<0>", location.qualified_path())
    location.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION '{escaped_path}'"
    )


def register_tables(
    spark: SparkSession, database: str, tables: Mapping[str, KeyedTable | StoredTable]
) -> None:
    """Register each table's current snapshot as the view ``<database>.<name>``, without copying data.

    A view stays pinned to that snapshot across later writes until it is registered again.
    """
    register_views(
        spark,
        database,
        {name: current_snapshot_sql(table) for name, table in tables.items()},
    )


def register_views(
    spark: SparkSession, database: str, queries: Mapping[str, str]
) -> None:
    """Create or replace a view for each SQL query concurrently. The queries must not depend on one another."""

    def register_view(name: str) -> None:
        view = f"{quote_identifier(database)}.{quote_identifier(name)}"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {queries[name]}")

    map_concurrently(spark, register_view, queries)


def current_snapshot_sql(
    table: KeyedTable | StoredTable, columns: Mapping[str, str] | None = None
) -> str:
    """Return SQL that reads the table's current snapshot.

    If ``columns`` is given, only those columns are selected and the table does not need to exist.
    """
    column_types = {
        quote_identifier(name): dtype
        for name, dtype in (columns or dict(table.read().dtypes)).items()
    }
    live_paths = [
        folder.path.removeprefix(f"{table.folder.path}/")
        for folder in table.live_folders()
    ]
    if not live_paths:
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in column_types.items())} WHERE false"
    path_glob = f"{table.folder.qualified_path()}/{{{','.join(live_paths)}}}"
    return (
        f"SELECT {', '.join(column_types)} FROM parquet.{quote_identifier(path_glob)}"
    )


def list_expirable_folders(table: StoredTable) -> list[Folder]:
    """List a table's superseded folders, excluding those referenced by views that no build has refreshed yet."""
    spark = table.folder.spark
    referenced_names = set()
    pattern = re.compile(rf"{re.escape(table.folder.qualified_path())}/\{{(.*?)\}}")
    for database in spark.catalog.listDatabases():
        for view in (
            spark.sql(f"SHOW VIEWS IN {quote_identifier(database.name)}")
            .filter("NOT isTemporary")
            .collect()
        ):
            (definition,) = spark.sql(
                f"SHOW CREATE TABLE {quote_identifier(database.name)}.{quote_identifier(view.viewName)}"
            ).first()
            referenced_names.update(
                name
                for names in pattern.findall(definition)
                for name in names.split(",")
            )
    retained_paths = {
        (table.folder / part).path
        for name in referenced_names
        for part in (name, name.partition("/")[0])
    }
    return [
        folder
        for folder in table.superseded_folders()
        if folder.path not in retained_paths
    ]


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"
