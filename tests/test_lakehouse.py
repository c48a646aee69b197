"""Tests for table storage, catalog registration, lakehouse setup and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cartilha.operators.merge import merge, replace_groups
from cartilha.plans.setup import set_up
from cartilha.session import (
    run_concurrently,
    materialize,
    releasing_scratch,
    get_shared_folder,
)
from cartilha.sources.lakehouse import (
    CHECKPOINTS_FOLDER,
    LANDING_FOLDER,
    LAYERS,
    WORKING_FOLDERS,
    Lakehouse,
)
from cartilha.sources.tables import TableSpec
from tests.support import stored, values

UNPARTITIONED_SPEC = TableSpec("gold.plain", "It's a table.")
PARTITIONED_SPEC = TableSpec(
    "gold.by_year", "A partitioned table.", partitions=lambda: {"year": F.col("year")}
)


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "key string, value int, year int"
    )


def list_partition_files(table, year: int) -> list[str]:
    return [path for path in table.read().inputFiles() if f"year={year}/" in path]


@pytest.mark.parametrize(
    "name", ["", "gold.", ".plain", "gold", "gold.a b", "gold.../up"]
)
def test_empty_and_unsafe_names_are_rejected(lake, name):
    for method in (lake.path, lake.table, lake.create_folder):
        with pytest.raises(ValueError):
            method(name)


def test_setup_creates_layers_folders_and_commented_tables(spark, lake):
    set_up(lake)
    assert all(spark.catalog.databaseExists(lake.prefix + layer) for layer in LAYERS)
    assert all(
        Path(lake.path(name).removeprefix("file:")).is_dir() for name in WORKING_FOLDERS
    )
    assert not lake.path(CHECKPOINTS_FOLDER).startswith(lake.path(LANDING_FOLDER))
    for name in map(
        lake.catalog_name,
        ("observability.run_metrics", "observability.quarantine_records"),
    ):
        assert spark.catalog.getTable(name).description
        assert all(column.description for column in spark.catalog.listColumns(name))


def test_setup_syncs_catalog_with_stored_tables(spark, lake, rows):
    other_lake = Lakehouse(spark, lake.root.path, prefix=f"{lake.prefix}again_")
    for key in ("first", "second"):
        lake.publish(PARTITIONED_SPEC, rows((key, 1, 2024), (key, 2, 2025)))
        set_up(other_lake)
        assert values(stored(other_lake, PARTITIONED_SPEC.name), "key", "year") == [
            (key, 2024),
            (key, 2025),
        ]


def test_overwrite_replaces_rows_and_schema_with_snapshot_isolation(spark, lake, rows):
    snapshot_df = lake.publish(UNPARTITIONED_SPEC, rows(("a", 1, 2024)))
    lake.publish(UNPARTITIONED_SPEC, spark.range(2))
    assert values(stored(lake, UNPARTITIONED_SPEC.name), "id") == [0, 1]
    assert values(snapshot_df, "key") == ["a"]
    assert (
        spark.catalog.getTable(lake.catalog_name(UNPARTITIONED_SPEC.name)).description
        == UNPARTITIONED_SPEC.comment
    )


def test_failed_write_leaves_table_unchanged(lake, rows):
    lake.publish(UNPARTITIONED_SPEC, rows(("a", 1, 2024)))
    with pytest.raises(Exception, match="lost"):
        lake.publish(
            UNPARTITIONED_SPEC,
            rows(("b", 2, 2024)).withColumn(
                "key", F.raise_error("lost").cast("string")
            ),
        )
    assert (
        values(stored(lake, UNPARTITIONED_SPEC.name), "key")
        == values(lake.table(UNPARTITIONED_SPEC.name).read(), "key")
        == ["a"]
    )


def test_second_concurrent_writer_fails_to_commit(lake, rows):
    table = lake.snapshot(UNPARTITIONED_SPEC)
    first = table.stage(rows(("a", 1, 2024)))
    second = table.stage(rows(("b", 2, 2024)))
    table.publish(first)
    with pytest.raises(FileExistsError):
        table.publish(second)
    assert values(table.read(), "key") == ["a"]


def test_publish_does_not_drop_non_lakehouse_table(lake, rows):
    lake.create_namespace("gold")
    rows(("theirs", 1, 2024)).write.saveAsTable(
        lake.catalog_name(UNPARTITIONED_SPEC.name)
    )
    file, *_ = stored(lake, UNPARTITIONED_SPEC.name).inputFiles()
    with pytest.raises(ValueError, match="not a lakehouse table"):
        lake.publish(UNPARTITIONED_SPEC, rows(("ours", 2, 2024)))
    assert Path(file.removeprefix("file:")).exists()


def test_append_is_idempotent_per_batch(lake, rows):
    table = lake.log(UNPARTITIONED_SPEC)
    counts = [
        table.append(rows((batch_id, 1, 2024)), batch_id)["rows"]
        for batch_id in ("a/1", "a-1", "a/1")
    ]
    assert counts == [1, 1, 1]
    assert values(stored(lake, UNPARTITIONED_SPEC.name), "key") == ["a-1", "a/1"]


def test_merge_rewrites_only_affected_partitions(lake, rows):
    table = lake.snapshot(PARTITIONED_SPEC)
    table.replace(
        rows(("old", 1, 2022), ("moves", 1, 2023), (None, 1, 2024), ("stays", 1, 2024))
    )
    unaffected_files = list_partition_files(table, 2022)
    for _ in range(2):
        merge(
            table,
            rows(("moves", 2, 2025), (None, None, 2024), ("new", 2, 2025)),
            ["key"],
            rows_move=True,
        )
        assert values(stored(lake, PARTITIONED_SPEC.name), "key", "value", "year") == [
            ("moves", 2, 2025),
            ("new", 2, 2025),
            ("old", 1, 2022),
            ("stays", 1, 2024),
            (None, None, 2024),
        ]
    assert list_partition_files(table, 2022) == unaffected_files != []


def test_replace_groups_deletes_groups_without_replacement_rows(lake, rows):
    table = lake.snapshot(PARTITIONED_SPEC)
    table.replace(
        rows(
            ("a", 1, 2024),
            ("a", 1, 2024),
            (None, 1, 2024),
            ("b", 1, 2024),
            ("a", 1, 2025),
        )
    )
    groups_df = rows(("a", 0, 2024), (None, 0, 2024), ("a", 0, 2025)).drop("value")
    replace_groups(table, groups_df, rows(("a", 2, 2024)))
    assert values(table.read(), "key", "value", "year") == [
        ("a", 2, 2024),
        ("b", 1, 2024),
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_cleanup_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with releasing_scratch(spark):
        scratch_file, *_ = materialize(outer_df).inputFiles()
    assert (
        outer_df.count() == 3 and not Path(scratch_file.removeprefix("file:")).exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
