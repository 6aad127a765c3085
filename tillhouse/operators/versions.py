"""Deduplicate and merge row versions by key: within a load, between a table and a load, and across loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the whole row with the highest ``version``.

    Ties are broken by the highest values of the other columns, in column order, with nulls lowest, so the result is
    independent of row order and task retries. Partial aggregation collapses a hot key's duplicates before the shuffle.
    """
    order_cols = [
        version,
        *(name for name in df.columns if name not in (*keys, version)),
    ]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("_newest"))
    return latest.select(
        *(
            name if name in keys else F.col("_newest")[name].alias(name)
            for name in df.columns
        )
    )


def merge_newer(
    stored: DataFrame, incoming: DataFrame, key: str, version: str
) -> DataFrame:
    """Upsert by key, replacing a whole stored row only if the incoming ``version`` is strictly greater.

    A tie, or a null version on either side, keeps the stored row. Both sides must have one row per key.
    """
    stored_rows = stored.select(key, F.struct(*stored.columns).alias("_old"))
    incoming_rows = incoming.select(key, F.struct(*stored.columns).alias("_new"))
    should_upsert = F.col("_old").isNull() | (
        F.col("_new")[version] > F.col("_old")[version]
    )
    merged_row = F.when(should_upsert, F.col("_new")).otherwise(F.col("_old"))
    return (
        stored_rows.join(incoming_rows, key, "full")
        .select(merged_row.alias("_row"))
        .select("_row.*")
    )


def filter_new_rows(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``. Only the key column of ``stored`` is read."""
    return incoming.join(stored, key, "left_anti").select(*stored.columns)


def merge_insert_only(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Insert the incoming rows with new keys, leaving stored rows unchanged."""
    return stored.unionByName(filter_new_rows(stored, incoming, key))


def merge_latest(
    stored: DataFrame, incoming: DataFrame, key: str, version: str
) -> DataFrame:
    """Union both sides and deduplicate with ``get_latest_per_key``, so the result is independent of load order."""
    return get_latest_per_key(stored.unionByName(incoming), [key], version)


def merge_overwrite(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert all incoming rows, overwriting any stored rows with the same key. Key comparison is null-safe."""
    incoming_keys = incoming.select(*keys).alias("arriving")
    predicates = [
        F.col(f"stored.{key}").eqNullSafe(F.col(f"arriving.{key}")) for key in keys
    ]
    return (
        stored.alias("stored")
        .join(incoming_keys, predicates, "left_anti")
        .unionByName(incoming)
    )


def replay_merges(loads: DataFrame, key: str, version: str, load_col: str) -> DataFrame:
    """Compute, in a single pass, the result of applying ``merge_newer`` to every load in order.

    ``loads`` must have one row per key and load, so rows per key are bounded by the number of loads. In the result,
    ``load_col`` identifies the load that last wrote the row and ``updates`` counts how often the row was replaced.
    """
    key_window = Window.partitionBy(key).orderBy(load_col)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    is_insert = F.row_number().over(key_window) == 1
    # No version compares greater than null, so a row inserted with a null version is never updated.
    is_update = F.first(version).over(preceding_window).isNotNull() & (
        F.col(version) > F.max(version).over(preceding_window)
    )
    upserts = loads.withColumn("_writes", is_insert | is_update).filter("_writes")
    return (
        upserts.withColumns(
            {
                "updates": (F.row_number().over(key_window) - 1).cast("bigint"),
                "_next": F.lead(load_col).over(key_window),
            }
        )
        .filter(F.col("_next").isNull())
        .select(*loads.columns, "updates")
    )
