"""Load-level data quality checks. All checks are evaluated before the gate passes or fails."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartilha.monitoring import audit
from cartilha.operators.columns import alias_columns, union_by_name
from cartilha.operators.joins import lookup
from cartilha.quality.errors import QualityGateError
from cartilha.session import materialize
from cartilha.silver.approval import IS_APPROVED, IS_REJECTED, with_state_lookup
from cartilha.sources.lakehouse import Lakehouse

MIN_INTEGRITY = 0.98
MIN_COVERAGE = 0.9

# Distinct hashes imply distinct IDs, so an 8-byte hash is enough to confirm uniqueness.
ID_HASH = "if(record_id IS NULL, NULL, xxhash64(record_id))"


class Check(NamedTuple):
    """The result of comparing a metric with its threshold."""

    check_name: str
    value: float
    threshold: float
    passed: bool


class LoadMetrics(NamedTuple):
    """Quality gate metrics for a load. `covered_years` counts covered (registered municipality, year) pairs."""

    records: int
    approved: int
    rejected: int
    duplicate_ids: int
    registered_records: int
    municipalities: int
    covered: int
    covered_years: int

    def checks(self) -> list[Check]:
        """Check the approved records for volume, uniqueness, referential integrity and municipality coverage."""
        integrity = self.registered_records / self.approved if self.approved else 0.0
        coverage = self.covered / self.municipalities if self.municipalities else 0.0
        return [
            Check("volume", self.approved, 1, self.approved >= 1),
            Check("duplicate_ids", self.duplicate_ids, 0, self.duplicate_ids == 0),
            Check("integrity", integrity, MIN_INTEGRITY, integrity >= MIN_INTEGRITY),
            Check("coverage", coverage, MIN_COVERAGE, coverage >= MIN_COVERAGE),
        ]


def with_routing_flags(silver: DataFrame, states: DataFrame) -> DataFrame:
    """Add `is_approved` and `is_rejected`, and decode `record_id` to 32 bytes to halve its storage and shuffle size."""
    routing_columns = {
        "is_approved": F.expr(IS_APPROVED),
        "is_rejected": F.expr(IS_REJECTED),
        "record_id": F.unhex("record_id"),
    }
    return with_state_lookup(silver, states).withColumns(routing_columns)


def _count_duplicate_ids(records: DataFrame) -> int:
    """Count records with a null or duplicate ID. Full IDs are compared only when their hashes match."""
    hashed_ids = records.selectExpr("record_id", "xxhash64(record_id) AS id_hash")
    flagged_hashes = hashed_ids.groupBy("id_hash").agg(
        F.expr("count(1) > 1 OR count(record_id) = 0 AS is_suspect")
    )
    possible_duplicates = lookup(
        hashed_ids,
        materialize(flagged_hashes.where("is_suspect").select("id_hash")),
        ["id_hash"],
        "semi",
    )
    return possible_duplicates.selectExpr(
        "count(1) - count(DISTINCT record_id)"
    ).first()[0]


def measure_load(
    records: DataFrame, municipalities: DataFrame, unchecked: DataFrame | None = None
) -> LoadMetrics:
    """Compute load metrics from the output of `with_routing_flags`.

    Pass `unchecked` when only that subset can contain duplicate IDs, to avoid reading or shuffling the other IDs.
    """
    records_to_check = (records if unchecked is None else unchecked).where(
        "is_approved"
    )
    id_hashes = records_to_check.selectExpr(f"{ID_HASH} AS id_hash")
    duplicate_stats = id_hashes.agg(
        F.expr("count(1) - count(DISTINCT id_hash) AS duplicate_ids")
    )
    municipality_aggregations = alias_columns(
        records="count(1)",
        approved="count_if(is_approved)",
        rejected="count_if(is_rejected)",
        years="count(DISTINCT if(is_approved, ano, NULL))",
    )
    municipality_lookup = municipalities.selectExpr(
        "id_municipio", "true AS is_registered"
    )
    load_aggregations = alias_columns(
        **{name: f"sum({name})" for name in ("records", "approved", "rejected")},
        registered_records="sum(approved) FILTER (WHERE is_registered)",
        municipalities="count(is_registered)",
        covered="count_if(is_registered AND approved > 0)",
        covered_years="sum(years) FILTER (WHERE is_registered)",
    )
    load_stats = (
        records.groupBy("id_municipio")
        .agg(*municipality_aggregations)
        .join(municipality_lookup, "id_municipio", "full")
        .agg(*load_aggregations)
    )
    metric_rows = union_by_name(duplicate_stats, load_stats).collect()
    metrics = LoadMetrics(
        *(sum(row[name] or 0 for row in metric_rows) for name in LoadMetrics._fields)
    )
    return (
        metrics._replace(duplicate_ids=_count_duplicate_ids(records_to_check))
        if metrics.duplicate_ids
        else metrics
    )


def enforce_checks(checks: Iterable[Check | Row]) -> None:
    """Raise a single `QualityGateError` listing all failed checks, if any."""
    failed_checks = [check.check_name for check in checks if not check.passed]
    if failed_checks:
        raise QualityGateError(failed_checks)


def record_gate_result(lake: Lakehouse, subject: str, checks: list[Check]) -> bool:
    """Write the quality gate result to the audit log and return whether the gate passed."""
    try:
        with audit.audited(lake, audit.finding_task_name(subject)) as attempt:
            attempt.rows_read = next(
                int(check.value) for check in checks if check.check_name == "volume"
            )
            enforce_checks(checks)
    except QualityGateError:
        return False
    return True
