"""Test code paths and query plans that only large or skewed tables would otherwise exercise."""

import re

import pytest
from pyspark.sql import functions as F

from cartilha import jobs
from cartilha.bronze.tables import BRONZE_EVENTS
from cartilha.gold.marts import build_municipality_indicator
from cartilha.operators import joins, key_index
from cartilha.silver.approval import build_approved_records
from cartilha.sources.inputs import open_inputs
from cartilha.sources.layout import filter_by_period
from tests.support import STATEMENTS, assert_matches_statement, at, read_rows, values

JOINING_OR_SLICING_JOBS = [
    "assessment_revisions",
    "audit_log_upsert",
    "batch_contract_split",
    "bronze_partition_overwrite",
    "census_enriched_indicator",
    "event_duplicate_report",
    "event_out_of_order",
    "executive_rollup",
    "experiment_leaderboard",
    "gate_order_audit",
    "gold_incremental_refresh",
    "municipality_ranking",
    "producer_delay_slo",
    "quarantine_backlog",
    "quarantine_line_replay",
    "quarantine_replay",
    "replay_lineage",
    "run_alerts",
    "serving_document_upsert",
    "silver_enriched",
    "silver_merge_upsert",
    "source_file_registry",
    "stream_dedup_events",
    "stream_enrich_targets",
    "stream_history_alerts",
    "stream_silver_merge",
    "task_duration_stats",
]


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins and lower the skew threshold so any key with a few rows is a hot key."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_INLINE_VALUES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 3)
    monkeypatch.setattr(key_index, "BUCKETS", 8)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plan(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name", JOINING_OR_SLICING_JOBS)
def test_results_do_not_depend_on_table_sizes(
    spark, awkward, nothing_is_small, side_by_side, name
):
    def check(name):
        assert_matches_statement(
            getattr(jobs, name)(spark, awkward).toArrow(), STATEMENTS[name], awkward
        )

    side_by_side(check)


def test_identical_hot_key_rows_are_distributed_across_partitions(
    spark, nothing_is_small
):
    skewed_df = spark.range(6000, numPartitions=60).selectExpr(
        "if(id >= 0, 7, id) AS key"
    )
    joined_df = joins.lookup(
        skewed_df, spark.range(100).selectExpr("id AS key", "-id AS name"), ["key"]
    )
    partition_sizes = values(
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("name").alias("rows")),
        "rows",
    )
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 3000


def test_lookup_broadcasts_only_below_size_limit(
    spark, nothing_is_small, monkeypatch, plan
):
    fact_df = spark.range(100)
    dim_df = spark.range(100).selectExpr("id", "repeat('x', 100) AS name")
    for limit, strategy in ((100_000, "BroadcastHashJoin"), (10_000, "SortMergeJoin")):
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
        assert re.findall(
            r"\(\d+\) (\w+Join)", plan(joins.lookup(fact_df, dim_df, ["id"]))
        ) == [strategy]


def test_municipality_indicator_reduces_map_side_before_both_shuffles(
    spark, awkward, plan
):
    mart_df = build_municipality_indicator(
        build_approved_records(open_inputs(spark, awkward))
    )
    nodes = re.findall(
        r"\(\d+\) (WindowGroupLimit|Exchange|HashAggregate|\w+Join)", plan(mart_df)
    )
    assert nodes == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_incremental_filter_is_pushed_down(spark, awkward, plan):
    inputs = open_inputs(spark, awkward)
    incremental_plan = plan(
        build_approved_records(inputs, inputs.bronze().since(at(6, 1)))
    )
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(_ingestion_timestamp",
                incremental_plan,
            )
        )
        == 2
    )


def test_report_prunes_unused_columns(spark, awkward, plan):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan(jobs.approx_rolling_coverage(spark, awkward))
    )
    assert set(read_schemas) == {
        "id_municipio:string,_ingestion_timestamp:timestamp",
        "_ingestion_timestamp:timestamp",
    }


def test_stored_ids_are_bucketed_once_and_not_shuffled_on_lookup(
    spark, lake, nothing_is_small, plan
):
    def make_events(start: int, end: int):
        return spark.range(start, end).selectExpr("string(id) AS event_id")

    table = lake.log(BRONZE_EVENTS)
    for start in (0, 100):
        table.append(make_events(start, start + 100), f"from {start}")
        matched_df = key_index.lookup_stored_rows(
            table, make_events(90, 110), ["event_id"]
        )
    nodes = re.findall(r"\(\d+\) (Exchange|Sort|\w+Join)", plan(matched_df))
    assert matched_df.count() == 20 and "Bucketed: true" in plan(matched_df)
    assert [node for node in nodes if node != "Exchange"] == ["ShuffledHashJoin"]
    assert re.search(
        r"ShuffledHashJoin.*\n.*Filter.*\n.*Scan parquet", plan(matched_df)
    )


def test_incremental_event_read_prunes_month_partitions(spark, awkward, lake, plan):
    table = lake.log(BRONZE_EVENTS)
    table.append(open_inputs(spark, awkward)["eventos_streaming"], "history")
    since_june_df = filter_by_period(
        table.read(with_layout=True), "_ingestion_timestamp", since=at(6, 1)
    )
    assert re.search(
        r"PartitionFilters: .*month_part#\d+ >= 202606", plan(since_june_df)
    )
    assert (
        since_june_df.count()
        == table.read().where(F.col("_ingestion_timestamp") >= at(6, 1)).count()
        > 0
    )


def test_streaming_aggregates_are_corrected_via_bucketed_index(
    spark, awkward, given, lake, nothing_is_small
):
    events = read_rows(awkward, "eventos_streaming")
    for batch in (events[1::2], events[::2]):
        documents_df = jobs.stream_serving_indicator(
            spark, given(eventos_streaming=batch), lake
        )
    assert_matches_statement(
        documents_df.toArrow(), STATEMENTS["stream_serving_indicator"], awkward
    )
