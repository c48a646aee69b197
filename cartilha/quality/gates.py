"""Data quality gates between silver and gold. In a lakehouse they validate the stored table without recomputing it."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions import rules
from cartilha.functions.fingerprint import fingerprint
from cartilha.monitoring.audit import now
from cartilha.operators.columns import alias_columns, union_by_name
from cartilha.quality import trends
from cartilha.quality.checks import (
    Check,
    LoadMetrics,
    enforce_checks,
    measure_load,
    record_gate_result,
    with_routing_flags,
)
from cartilha.quarantine.store import REJECTION_COLUMNS, set_aside_new
from cartilha.schemas import BOOLEAN, DOUBLE, TEXT, build_schema
from cartilha.session import run_concurrently, create_local_df, materialize
from cartilha.silver.approval import (
    ADMITTED_STATES,
    IS_VALID_ASSESSMENT,
    STATE_TOTALS,
    Admission,
    compute_state_totals,
    with_validation_results,
)
from cartilha.silver.canonical import SILVER, in_silver_partitions, load_silver_records
from cartilha.silver.upkeep import get_ingestion_stats
from cartilha.sources.inputs import Inputs, open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import Version

# Each check is an aggregate that counts its violations. Nulls pass the format and domain checks.
SILVER_CHECKS = {
    "silver_not_empty": "bigint(count(1) = 0)",
    "record_id_unique": "count(1) - count(DISTINCT record_id)",
    "uf_format": f"count_if(NOT {rules.STATE_FORMAT})",
    "record_id_not_null": "count_if(record_id IS NULL)",
    "municipio_format": f"count_if(NOT {rules.MUNICIPALITY_FORMAT})",
    "rede_domain": f"count_if(NOT {rules.KNOWN_NETWORK})",
    "taxa_domain": f"count_if(NOT {rules.VALID_RATE})",
}

_LOAD_REPORT_SCHEMA = build_schema(
    check_name=TEXT, value=DOUBLE, threshold=DOUBLE, passed=BOOLEAN, gate_passed=BOOLEAN
)


def build_violation_report(silver_df: DataFrame) -> DataFrame:
    """Count all violations in a single scan and return one row per check, with the overall gate result."""
    check_exprs = (
        f"struct('{name}' AS check_name, {name} AS violations, {name} = 0 AS passed)"
        for name in SILVER_CHECKS
    )
    checks_df = silver_df.agg(*alias_columns(**SILVER_CHECKS)).selectExpr(
        f"array({', '.join(check_exprs)}) AS checks"
    )
    return checks_df.selectExpr(
        "inline(checks)", "array_min(checks.passed) AS gate_passed"
    )


def stage_gate_candidate(
    lake: Lakehouse, dimensions: Inputs
) -> tuple[Admission, Version]:
    """Pair the stored silver table with a staged snapshot of the current state codes.

    Returns the candidate and the staged version, which admits the candidate to gold when published.
    """
    silver_table = lake.table(SILVER.name)
    states_table = lake.snapshot(ADMITTED_STATES)
    if (silver_version := silver_table.current()) is None:
        raise FileNotFoundError(
            f"table {SILVER.name} must be built before it can be judged"
        )
    states_df = dimensions["uf"].select("sigla_uf")
    staged = states_table.stage(states_df, fingerprint=fingerprint(states_df.schema))
    sources = {"silver": silver_version.number, "states": staged.facts["fingerprint"]}
    return Admission(silver_table, states_table.read(staged), sources), replace(
        staged, sources=sources
    )


def _materialize_validation_results(
    records_df: DataFrame, states_df: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Materialize only the columns needed for metrics and quarantine, so that validation runs once."""
    routing_flags = alias_columns(is_rejected="rejection_reason IS NOT NULL")
    validated_df = with_validation_results(records_df, states_df)
    return materialize(
        validated_df.select(
            "ano",
            "id_municipio",
            "is_approved",
            *routing_flags,
            *REJECTION_COLUMNS,
            *extra_cols,
        )
    )


def _route_and_measure(
    lake: Lakehouse, candidate: Admission, municipalities_df: DataFrame, recheck: bool
) -> LoadMetrics:
    """Quarantine invalid records and update state totals in changed partitions. Return metrics for all partitions."""
    last_admission = Admission.last_of(lake)
    totals_table = lake.snapshot(STATE_TOTALS)
    totals_sources = totals_table.current().sources if totals_table.current() else {}
    admitted_sources = last_admission.note if last_admission and not recheck else {}
    changed_partitions = candidate.changed_since(
        admitted_sources
    ) | candidate.changed_since(totals_sources)

    assessment_struct = F.struct(
        "sigla_uf",
        "rede",
        "rede_label",
        "media_portugues",
        "taxa_alfabetizacao",
        "alfabetizado",
    )
    assessment = F.when(F.expr(IS_VALID_ASSESSMENT), assessment_struct).alias(
        "assessment"
    )
    state_total_id = F.when(F.isnull("id_municipio"), F.col("record_id")).alias(
        "record_id"
    )
    changed_df = candidate.records(changed_partitions)
    all_df = validated_df = _materialize_validation_results(
        changed_df, candidate.states, assessment, state_total_id
    )
    if unchanged_partitions := candidate.version.partitions - changed_partitions:
        all_df = union_by_name(
            validated_df,
            with_routing_flags(
                candidate.records(unchanged_partitions), candidate.states
            ).drop("record_id"),
        )

    def write_state_totals() -> None:
        updated_df = compute_state_totals(
            validated_df.where("assessment IS NOT NULL").select("*", "assessment.*")
        )
        unchanged_dfs = (
            [totals_table.read().where(~in_silver_partitions(changed_partitions))]
            if totals_sources
            else []
        )
        totals_table.replace(union_by_name(updated_df, *unchanged_dfs), candidate.note)

    compute_metrics = partial(
        measure_load,
        all_df,
        municipalities_df,
        with_routing_flags(changed_df, candidate.states),
    )
    return run_concurrently(
        lake.spark,
        compute_metrics,
        partial(set_aside_new, lake, validated_df, "quality"),
        write_state_totals,
    )[0]


def run_silver_gate(
    lake: Lakehouse,
    dimensions: Inputs,
    bronze: Inputs,
    *,
    started_at: datetime | None = None,
    protect_coverage: bool = False,
    recheck: bool = False,
) -> tuple[list[Check], LoadMetrics]:
    """Route stored silver records, run load-level checks on the approved ones, and admit them to gold if all pass.

    Partitions unchanged since the last admission are only counted, unless `recheck` is set. The load is also
    compared with previously published loads, and its statistics and alerts are recorded. With `protect_coverage`,
    the gate fails if the load covers fewer municipality-year pairs than the last published one. A failure revokes
    an earlier admission of the same silver version.
    """
    candidate, staged = stage_gate_candidate(lake, dimensions)
    metrics, context = run_concurrently(
        lake.spark,
        lambda: _route_and_measure(lake, candidate, dimensions["municipio"], recheck),
        lambda: trends.get_load_context(
            lake, get_ingestion_stats(candidate.version, lake, bronze)
        ),
    )
    stats = trends.compute_load_stats(metrics, context, started_at or now())
    checks = metrics.checks()
    if protect_coverage and "coverage_loss" in stats["alerts"]:
        checks.append(
            Check(
                "coverage_loss",
                stats["covered"],
                stats["previous_covered"],
                passed=False,
            )
        )
    passed = all(check.passed for check in checks)
    states_table = lake.snapshot(ADMITTED_STATES)
    if passed:
        states_table.publish(replace(staged, facts={"approved": metrics.approved}))
    elif (current := states_table.current()) and current.sources[
        "silver"
    ] == candidate.note["silver"]:
        states_table.publish(
            replace(
                current,
                number=current.number + 1,
                sources=current.sources | {"states": None},
            )
        )
    trends.record_load_stats(lake, candidate.note["silver"], stats, passed)
    return checks, metrics


def run_gate_if_unchecked(lake: Lakehouse, inputs: Inputs) -> None:
    """Run the gate on the current silver version and raise on failure. Skip versions that already have a result."""
    if not trends.has_gate_result(lake, lake.table(SILVER.name).current().number):
        enforce_checks(run_silver_gate(lake, inputs, inputs)[0])


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven blocking checks on all of silver: volume, record ids, key formats and domains.

    The report is returned even when the gate fails; use `enforce_checks` to raise an error.
    """
    return build_violation_report(load_silver_records(open_inputs(spark, data_dir)))


def blocking_gate(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Quarantine invalid records, check whether the rest can be published, and log the gate result.

    Individual invalid records do not fail the gate, but an empty load, duplicate ids, too many unknown codes
    or low coverage do. If `lake` has a silver table, it is admitted to gold when the gate passes. The report
    is returned even when the gate fails; use `enforce_checks` to raise an error.
    """
    lake = lake or Lakehouse.scratch(spark)
    inputs = open_inputs(spark, data_dir)
    if lake.table(SILVER.name).current():
        checks, _ = run_silver_gate(lake, inputs, inputs, recheck=True)
    else:
        validated_df = _materialize_validation_results(
            load_silver_records(inputs),
            inputs["uf"],
            F.unhex("record_id").alias("record_id"),
        )
        set_aside_new(lake, validated_df, "quality")
        checks = measure_load(validated_df, inputs["municipio"]).checks()
    passed = record_gate_result(lake, "blocking_gate", checks)
    return create_local_df(
        spark,
        ({**check._asdict(), "gate_passed": passed} for check in checks),
        _LOAD_REPORT_SCHEMA,
    )
