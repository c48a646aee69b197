"""Row count reconciliation and lineage from bronze to silver and gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import INDICATOR_KEY
from cartilha.gold.marts import MUNICIPALITY_INDICATOR, build_municipality_indicator
from cartilha.operators.columns import alias_columns, union_by_name
from cartilha.operators.joins import join_null_safe
from cartilha.schemas import ASSESSMENTS, EVENTS
from cartilha.session import materialize
from cartilha.silver.approval import (
    IS_APPROVED,
    IS_REJECTED,
    IS_STATE_TOTAL,
    approved,
    with_state_lookup,
)
from cartilha.silver.canonical import SILVER, load_silver_records
from cartilha.sources.inputs import Inputs, open_inputs

_ROUTE_COUNTS = {
    "silver_rows": "count(1)",
    "approved_rows": f"count_if({IS_APPROVED})",
    "quarantined_rows": f"count_if({IS_REJECTED})",
    "state_level_rows": f"count_if({IS_STATE_TOTAL})",
}


def _add_downstream_counts(
    bronze_counts: DataFrame, inputs: Inputs, keys: list[str]
) -> DataFrame:
    """Add each group's count of deduplicated silver records by route, and of the mart rows they feed."""
    records = with_state_lookup(
        load_silver_records(inputs), inputs["uf"]
    ).withColumnRenamed("_source_table", "table_name")
    per_indicator = records.groupBy(*dict.fromkeys([*keys, *INDICATOR_KEY])).agg(
        *alias_columns(**_ROUTE_COUNTS)
    )
    downstream_counts = per_indicator.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _ROUTE_COUNTS),
        F.expr("count_if(approved_rows > 0) AS gold_rows"),
    )
    return join_null_safe(bronze_counts, downstream_counts, keys, "left").fillna(
        0, [*_ROUTE_COUNTS, "gold_rows"]
    )


def layer_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile active bronze rows per year: dropped as duplicates, quarantined, routed to state totals or published.

    Each layer is counted independently, using the stored tables in a lakehouse. `gold_records` is therefore
    lower than `approved_rows` when a load was blocked or the mart has lost rows.
    """
    inputs = open_inputs(spark, data_dir)
    bronze = inputs.bronze()
    silver = inputs.derived(SILVER.name)
    mart = inputs.derived(MUNICIPALITY_INDICATOR.name)
    if silver is None:
        silver = materialize(
            load_silver_records(inputs).drop("record_id", "event_id", "_source_file")
        )
        mart = (
            build_municipality_indicator(approved(silver, inputs["uf"]))
            if mart is None
            else mart
        )
    layers = [
        (bronze.assessments, {"batch_rows": "count(1)"}),
        (bronze.events, {"stream_rows": "count(1)"}),
        (with_state_lookup(silver, inputs["uf"]), _ROUTE_COUNTS),
        (mart, {"gold_rows": "count(1)", "gold_records": "sum(quantidade_registros)"}),
    ]
    counts = union_by_name(
        *(
            df.groupBy("ano").agg(*alias_columns(**aggs))
            for df, aggs in layers
            if df is not None
        )
    )
    total_aggs = {
        name: f"coalesce(sum({name}), 0)" if name in counts.columns else "0L"
        for _, aggs in layers
        for name in aggs
    }
    bronze_columns = list(total_aggs)[:2]
    downstream_columns = list(total_aggs)[2:]
    per_year = counts.groupBy("ano").agg(*alias_columns(**total_aggs))
    return per_year.selectExpr(
        "ano",
        *bronze_columns,
        "batch_rows + stream_rows - silver_rows AS duplicates_dropped",
        *downstream_columns,
    )


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each source file to the silver records and published indicators that depend on it.

    A fully superseded or rejected file appears with zero counts, so it can be retired safely.
    """
    inputs = open_inputs(spark, data_dir)
    keys = ["table_name", "_source_file"]
    file_counts = (
        inputs.labelled(ASSESSMENTS, EVENTS)
        .groupBy(*keys)
        .agg(F.count("*").alias("bronze_rows"))
    )
    return _add_downstream_counts(file_counts, inputs, keys).selectExpr(
        "table_name",
        "_source_file AS source_file",
        "bronze_rows",
        "silver_rows AS silver_records",
        "approved_rows AS approved_records",
        "gold_rows AS indicators",
    )
