from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows, settings, collect_values
from tillhouse.operators.versions import merge_newer
from tillhouse.sources import scratch
from tillhouse.sources.bronze import BronzeTable
from tillhouse.sources.catalog import register_tables
from tillhouse.sources.stored import KeyedTable, StoredTable

ROW_SCHEMA = "id bigint, version int"
UPSERT_NEWER = partial(merge_newer, key="id", version="version")
MONDAY = date(2026, 6, 1)
TUESDAY = date(2026, 6, 2)


def inject_failure(df):
    """Return a DataFrame with the same schema that raises when evaluated."""
    return df.filter(F.assert_true(F.col("id") < 0, "made to fail").isNull())


def data_files(folder) -> set[Path]:
    return set(Path(folder.path).rglob("*.parquet"))


def test_replace_accepts_query_over_same_table(spark, folder):
    table = StoredTable(folder)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_df(spark, ROW_SCHEMA, [(1, 1)]))
    original_df = table.read()
    table.replace(
        original_df.withColumn("version", F.col("version") + 1), reason="bump"
    )
    assert (collect_rows(original_df), collect_rows(table.read()), table.notes()) == (
        [(1, 1)],
        [(1, 2)],
        {"reason": "bump"},
    )


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, folder):
    table = KeyedTable(folder, "id")
    updates_df = create_df(spark, ROW_SCHEMA, [(1, 2), (2, 1)])
    table.merge(create_df(spark, ROW_SCHEMA, [(1, 1)]), UPSERT_NEWER)
    with pytest.raises(PySparkException, match="made to fail"):
        table.merge(
            updates_df,
            lambda target_df, source_df: inject_failure(
                UPSERT_NEWER(target_df, source_df)
            ),
        )
    assert collect_rows(table.read()) == [(1, 1)]
    table.merge(updates_df, UPSERT_NEWER)
    assert collect_rows(table.read()) == [(1, 2), (2, 1)]


def test_merge_rewrites_only_affected_key_ranges(spark, folder):
    KeyedTable(folder, "id", range_width=10).replace(
        create_df(spark, ROW_SCHEMA, [(-15, 1), (1, 1), (11, 1), (12, 1), (25, 1)])
    )
    initial_files = data_files(folder)
    reopened_table = KeyedTable(folder, "id")
    reopened_table.merge(create_df(spark, ROW_SCHEMA, [(11, 2), (35, 1)]), UPSERT_NEWER)
    assert collect_rows(reopened_table.read()) == [
        (-15, 1),
        (1, 1),
        (11, 2),
        (12, 1),
        (25, 1),
        (35, 1),
    ]
    assert {path.parent.name for path in data_files(folder) - initial_files} == {
        "key_range=1",
        "key_range=3",
    }
    assert collect_values(
        reopened_table.read_near(create_df(spark, ROW_SCHEMA, [(19, 0)])), "id"
    ) == [11, 12]


def test_insert_writes_only_new_rows_until_range_exceeds_folder_limit(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_FOLDERS_PER_RANGE", 2)
    table = KeyedTable(folder, "id")
    table.insert(create_df(spark, ROW_SCHEMA, [(1, 1), (2, 1)]))
    initial_files = set(table.read().inputFiles())
    table.insert(create_df(spark, ROW_SCHEMA, [(2, 9), (3, 1)]))
    assert collect_rows(
        spark.read.parquet(*set(table.read().inputFiles()) - initial_files)
    ) == [(3, 1)]

    table.insert(create_df(spark, ROW_SCHEMA, [(3, 9), (4, 1)]))
    assert collect_rows(table.read()) == [(1, 1), (2, 1), (3, 1), (4, 1)]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 1
    assert table.last_replaced() == 1


def test_merge_with_many_partitions_writes_one_file_per_small_range(spark, folder):
    table = KeyedTable(folder, "id", range_width=100)
    df = create_df(spark, ROW_SCHEMA, [(key, 1) for key in range(800)])
    table.replace(df)
    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        table.merge(df, lambda target_df, source_df: source_df.repartition(100))
    assert collect_rows(table.read()) == collect_rows(df)
    assert len(table.read().inputFiles()) == 8


def test_reingesting_date_overwrites_only_its_partition(spark, folder):
    table = BronzeTable(folder)
    df = create_df(spark, ROW_SCHEMA, [(1, 1), (1, 1)])
    assert [table.land(df, day) for day in (MONDAY, TUESDAY, TUESDAY)] == [2, 2, 2]
    assert collect_values(table.read(), "ingest_date") == [
        MONDAY,
        MONDAY,
        TUESDAY,
        TUESDAY,
    ]
    monday_files = table.read([MONDAY]).inputFiles()
    assert all("/ingest_date=2026-06-01/" in path for path in monday_files)
    assert table.land(df.limit(0), TUESDAY) == 0
    assert table.read().inputFiles() == monday_files


@pytest.mark.parametrize(
    "declared",
    [None, {"id": "bigint", "version": "int"}],
    ids=["by first load", "declared"],
)
def test_schema_drift_leaves_earlier_partitions_unchanged(spark, folder, declared):
    table = BronzeTable(folder, declared)
    table.land(
        create_df(
            spark, f"{ROW_SCHEMA}, _rescued_data string", [(None, 1, '{"id": 5}')]
        ),
        MONDAY,
    )
    dtypes = table.read().dtypes
    monday_rows = collect_rows(table.read())
    cases = [
        ("id bigint", (7,), (7, None, None)),
        (f"{ROW_SCHEMA}, channel string", (7, 2, "app"), (7, 2, '{"channel":"app"}')),
        ("id string, version string", ("7", "v2"), (7, None, '{"version":"v2"}')),
    ]
    for schema, row, expected_row in cases:
        table.land(create_df(spark, schema, [row]), TUESDAY)
        assert (table.read().dtypes, collect_rows(table.read())) == (
            dtypes,
            [*monday_rows, (*expected_row, TUESDAY)],
        )


def test_superseded_folders_contain_exactly_the_unreferenced_files(spark, folder):
    table = BronzeTable(folder)
    df = create_df(spark, ROW_SCHEMA, [(1, 1)])
    table.land_history(
        create_df(
            spark, f"{ROW_SCHEMA}, ingest_date date", [(1, 1, MONDAY), (2, 1, TUESDAY)]
        )
    )
    table.land(df, TUESDAY)
    table.land(df, TUESDAY)
    superseded_paths = [
        superseded.path.removeprefix(folder.path)
        for superseded in table.superseded_folders()
    ]
    assert superseded_paths == [
        "/table_version=1/ingest_date=2026-06-02",
        "/table_version=2",
    ]
    active_files = {
        Path(path.removeprefix("file://")) for path in table.read().inputFiles()
    }
    assert active_files == data_files(folder).difference(
        *map(data_files, table.superseded_folders())
    )


def test_catalog_view_returns_snapshot_as_of_registration(spark, folder):
    table = KeyedTable(folder / "table", "id", range_width=10)
    empty_table = KeyedTable(folder / "empty", "id")
    table.replace(create_df(spark, ROW_SCHEMA, [(1, 1), (11, 1)]))
    empty_table.replace(create_df(spark, ROW_SCHEMA, []))
    spark.sql(f"CREATE DATABASE shown LOCATION '{folder.path}/database'")
    register_tables(spark, "shown", {"table": table, "empty": empty_table})
    table.merge(create_df(spark, ROW_SCHEMA, [(11, 2)]), UPSERT_NEWER)

    client_session = spark.newSession()
    assert collect_rows(client_session.table("shown.table")) == [(1, 1), (11, 1)]
    register_tables(spark, "shown", {"table": table})
    assert collect_rows(client_session.table("shown.table")) == [(1, 1), (11, 2)]
    assert (
        client_session.table("shown.empty").dtypes,
        client_session.table("shown.empty").count(),
    ) == (empty_table.read().dtypes, 0)


def test_scratch_tables_use_shared_checkpoint_folder(spark, tmp_path):
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        scratch.CHECKPOINT_SETTING: str(tmp_path),
    }
    with settings(spark, conf):
        materialized_df, count = scratch.materialize_measured(
            create_df(spark, ROW_SCHEMA, [(1, 1), (2, 1)]), F.count("*")
        )
    assert count == 2
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.folder")
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.create_scratch_folder(spark, "step")


def test_per_key_merge_compacts_range_at_file_limit(spark, folder, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_FILES_PER_RANGE", 4)
    table = KeyedTable(folder, "id")
    table.replace(
        create_df(spark, ROW_SCHEMA, [(key, 1) for key in range(40)]).repartition(4)
    )
    table.merge(create_df(spark, ROW_SCHEMA, [(0, 2)]), UPSERT_NEWER, per_key=True)
    assert collect_rows(table.read()) == [(0, 2), *((key, 1) for key in range(1, 40))]
    assert len(table.read().inputFiles()) == 1


def test_bronze_and_keyed_tables_use_zstd_compression(spark, folder):
    BronzeTable(folder / "landed").land(create_df(spark, ROW_SCHEMA, [(1, 1)]), MONDAY)
    KeyedTable(folder / "keyed", "id").replace(create_df(spark, ROW_SCHEMA, [(1, 1)]))
    assert [
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in data_files(folder)
    ] == ["ZSTD"] * 2
