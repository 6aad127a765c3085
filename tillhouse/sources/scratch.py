"""Scratch storage in the cluster's shared checkpoint folder, where data survives executor loss."""

import tempfile
import uuid
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_shared_path(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty temporary folder that is deleted on application exit."""
    folder = (
        Folder(spark, _get_shared_path(spark))
        / f"tillhouse-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This computes them once, truncates their lineage and gives the optimizer their actual size.
    """
    path = (create_scratch_folder(rows.sparkSession, "step") / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_measured(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and also return the value of the ``measure`` aggregate, observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, measure.alias("measure")))
    return materialized_df, observation.get["measure"]
