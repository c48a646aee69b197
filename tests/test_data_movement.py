"""Tests for the shuffle, sort and write behaviour of jobs."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartilha import jobs
from cartilha.bronze.compaction import compact_events
from cartilha.bronze.tables import BRONZE_EVENTS
from cartilha.gold import refresh, releases
from cartilha.gold.marts import INDICATOR_SUMS, MUNICIPALITY_INDICATOR
from cartilha.operators import joins, winners
from cartilha.operators.merge import merge, replace_groups
from cartilha.quality import checks
from cartilha.silver.canonical import SILVER, build_measurements
from cartilha.silver.enrichment import ENRICHED_MEASUREMENTS
from cartilha.silver.withdrawal import withdraw_load
from cartilha.sources.inputs import open_inputs
from cartilha.sources.tables import TableSpec
from tests.support import assert_same_rows, at, values

NUMBERS = TableSpec(
    "silver.numbers", "One row per key.", partitions=lambda: {"part": F.lit(0)}
)


@pytest.fixture
def writes(monkeypatch):
    """Capture Parquet writes and return a function that looks up the written DataFrames by path substring."""
    captured_writes = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path, *args, **kwargs):
        captured_writes.append((path, writer._df))
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return lambda substring: [df for path, df in captured_writes if substring in path]


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def numbers(spark, lake):
    """Create a table of 50,000 keys, each with a SHA-256 digest as its value."""
    table = lake.snapshot(NUMBERS)
    table.replace(
        spark.range(50_000).selectExpr(
            "nullif(id, 0) AS key", "sha2(string(id), 256) AS value"
        )
    )
    return table


def get_shuffle_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input columns of each shuffle in the DataFrame's query plan."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_silver_shuffles_once_without_ids_and_uses_zstd(spark, awkward, lake, writes):
    file, *_ = jobs.silver_measurements(spark, awkward, lake).inputFiles()
    (shuffle_columns,) = get_shuffle_columns(*writes(lake.path(SILVER.name)))
    assert not shuffle_columns & {"record_id", "record_key", "_key"}
    assert (
        pq.read_metadata(file.removeprefix("file:")).row_group(0).column(0).compression
        == "ZSTD"
    )


def test_rows_per_task_are_bounded_under_partition_and_key_skew(spark, monkeypatch):
    monkeypatch.setattr(winners, "ROWS_PER_TASK", 200)
    df = spark.range(6000).selectExpr("if(id < 3000, id, 1) AS key", "id AS version")
    partition = F.expr("if(key % 10 = 1, 'hot', 'large')")
    result_df = winners.greatest_by_partition(df, F.col("key"), ["version"], partition)
    assert_same_rows(result_df, winners.greatest_per_key(df, ["key"], ["version"]))
    assert max(values(result_df.groupBy(F.spark_partition_id()).count(), "count")) < 300
    assert len(get_shuffle_columns(result_df.select("*"))) == 2


def test_large_merge_does_not_shuffle_unchanged_rows(spark, numbers, no_broadcasts):
    changes_df = spark.range(-300, 200).selectExpr(
        "nullif(id, 0) AS key", "'new' AS value"
    )
    bytes_before = get_shuffle_bytes(spark)
    matched_df = merge(numbers, changes_df, ["key"])
    assert get_shuffle_bytes(spark) - bytes_before < 200_000
    assert matched_df.count() == 200 and numbers.read().count() == 50_300
    assert_same_rows(numbers.read().where("key < 200 OR key IS NULL"), changes_df)


@pytest.mark.parametrize("blocks", [1, 8, joins.MAX_FILTER_BLOCKS])
def test_split_by_keys_preserves_all_rows_at_any_filter_size(
    spark, no_broadcasts, monkeypatch, blocks
):
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", blocks)
    df, keys_df = (
        spark.range(0, 3000, step).selectExpr("nullif(id, 0) AS key") for step in (1, 5)
    )
    candidates, unmatched = (
        values(split_df, "key") for split_df in joins.split_by_keys(df, keys_df)
    )
    assert set(values(keys_df, "key")) <= set(candidates) and sorted(
        candidates + unmatched, key=repr
    ) == values(df, "key")


def test_existing_keys_are_filtered_for_large_batches(spark, numbers, no_broadcasts):
    existing_keys = values(
        joins.get_existing_keys(
            spark.range(1, 501).toDF("key"), numbers.read(), ["key"]
        ),
        "key",
    )
    assert set(range(1, 501)) <= set(existing_keys) and len(existing_keys) < 2000


def test_replace_groups_does_not_shuffle_unaffected_groups(
    spark, numbers, no_broadcasts
):
    groups_df = spark.range(500).selectExpr("nullif(id, 0) AS key")
    expected_df = numbers.read().where("key >= 400")
    bytes_before = get_shuffle_bytes(spark)
    replace_groups(numbers, groups_df, joins.filter_by_groups(expected_df, groups_df))
    assert get_shuffle_bytes(spark) - bytes_before < 300_000
    assert_same_rows(numbers.read(), expected_df)


def test_quality_gate_does_not_materialize_municipal_record_ids(
    spark, awkward, lake, writes
):
    jobs.silver_measurements(spark, awkward, lake)
    jobs.blocking_gate(spark, awkward, lake)
    (validated_df,) = (df for df in writes("/rows-") if "is_approved" in df.columns)
    assert set(values(validated_df.where("is_approved"), "record_id")) == {None}


@pytest.mark.parametrize("id_hash", [checks.ID_HASH, "0L"])
def test_duplicate_id_count_is_exact_despite_hash_collisions(
    spark, monkeypatch, id_hash
):
    monkeypatch.setattr(checks, "ID_HASH", id_hash)
    fields = [
        "2024 AS ano",
        "'1' AS id_municipio",
        "true AS is_approved",
        "false AS is_rejected",
    ]
    records_df = spark.range(10).selectExpr(
        "string(nullif(least(id, 7), 0)) AS record_id", *fields
    )
    assert checks.measure_load(records_df, records_df.limit(1)).duplicate_ids == 3


def test_large_withdrawal_rewrites_unaffected_records_without_shuffle(
    spark, awkward, lake, no_broadcasts, writes
):
    inputs = open_inputs(spark, awkward)
    start = at(6, 1)
    end = at(6, 22)
    jobs.silver_measurements(spark, awkward, lake)
    assert not withdraw_load(lake, inputs, start, end).isEmpty()
    plan_nodes = re.findall(
        r"(Union|Exchange) \(\d+\)", get_query_plan(writes(lake.path(SILVER.name))[-1])
    )
    assert plan_nodes[0] == "Union"
    remaining_df = inputs.bronze().where(
        (F.col("_ingestion_timestamp") < start) | (F.col("_ingestion_timestamp") >= end)
    )
    assert_same_rows(
        lake.rows_of(SILVER.name).drop("processed_at"),
        build_measurements(remaining_df).drop("processed_at"),
    )


def test_load_validation_materializes_id_hashes_but_checks_full_ids(
    spark, sample, lake, monkeypatch, writes
):
    monkeypatch.setattr(releases, "ID_HASH", "xxhash64(record_id) % 2")
    inputs = open_inputs(spark, sample)
    assert set(
        values(
            releases.validate_and_publish_loads(lake, inputs, [inputs.bronze()]),
            "published_load",
        )
    ) == {1}
    (records_df,) = (df for df in writes("/rows-") if "is_approved" in df.columns)
    assert dict(records_df.dtypes)["record_id"] == "bigint"


def test_compaction_prunes_month_partitions_and_does_not_sort(
    spark, awkward, lake, writes
):
    table = lake.log(BRONZE_EVENTS)
    table.append(open_inputs(spark, awkward)["eventos_streaming"], "history")
    original_df = table.read()
    compact_events(table)
    plans = [get_query_plan(df) for df in writes("/month_part=")]
    assert plans and all(
        "Sort" not in plan and re.search("PartitionFilters: .*month_part", plan)
        for plan in plans
    )
    assert_same_rows(table.read(), original_df)


def test_enrichment_does_not_shuffle_record_keys_or_string_ids(
    spark, awkward, lake, no_broadcasts, writes
):
    jobs.silver_enriched(spark, awkward, lake)
    (enriched_df,) = writes(lake.path(ENRICHED_MEASUREMENTS.name))
    assert "unhex(sha2(" in get_query_plan(enriched_df) and not any(
        "record_key" in columns for columns in get_shuffle_columns(enriched_df)
    )


def test_large_refresh_shuffles_bronze_rows_once(spark, awkward, no_broadcasts):
    inputs = open_inputs(spark, awkward)
    affected_keys_df = joins.materialize_with_size(
        refresh.get_affected_indicator_keys(inputs.bronze().since(at(6, 1)))
    )
    recomputed_df = refresh.recompute_indicators(
        inputs.bronze(), inputs["uf"], affected_keys_df
    )
    assert (
        sum("_source_file" in columns for columns in get_shuffle_columns(recomputed_df))
        == 1
    )


def test_initial_publish_does_not_shuffle_json_or_record_keys(
    spark, awkward, lake, writes
):
    jobs.serving_document_upsert(spark, awkward, lake)
    initial_df, _ = writes("indicador_municipio_documents")
    assert not set().union(*get_shuffle_columns(initial_df)) & {
        "document",
        "record_key",
    }


def test_full_release_shuffles_sums_once_and_does_not_shuffle_main_mart(
    spark, sample, lake, writes
):
    inputs = open_inputs(spark, sample)
    releases.validate_and_publish_loads(lake, inputs, [inputs.bronze()])
    table_writes = [
        writes(lake.path(spec.name) + "/")
        for spec in (INDICATOR_SUMS, MUNICIPALITY_INDICATOR)
    ]
    assert [len(get_shuffle_columns(df)) for (df,) in table_writes] == [1, 0]
