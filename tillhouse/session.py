"""Spark session setup and the default configuration for the jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to broadcast based on runtime size and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Size estimates from compressed files can be 20x too low, so the static threshold is below the adaptive one.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Unlike Spark's default INT96, this encoding has min/max statistics, so timestamp filters can skip whole files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Deduplication state (event IDs) outgrows the heap, so keep it in RocksDB with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local disk, the default checkpoint manager forks a process per rename. This one avoids that and is equally atomic.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_settings_by_prefix(
    spark: SparkSession, prefix: str, required: Iterable[str] = ()
) -> dict[str, str]:
    """Return the settings under ``prefix``, with the prefix stripped from their keys.

    Raises ``ValueError`` if a required setting is missing or empty.
    """
    settings = {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    if missing := [prefix + name for name in required if not settings.get(name)]:
        raise ValueError(f"missing settings: {', '.join(missing)}")
    return settings


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying defaults for keys not set in ``settings`` or the cluster configuration."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    configured_keys = {key for key, _ in spark.sparkContext.getConf().getAll()}.union(
        settings or ()
    )
    for key, value in (
        DEFAULTS | LOCAL_DEFAULTS if is_local(spark) else DEFAULTS
    ).items():
        if key not in configured_keys:
            spark.conf.set(key, value)
    return spark
