"""The end-to-end pipeline under a single run ID, from source files and events to served marts.

Tasks exchange data only through tables, and each can be retried without duplicating rows. A run
restarted with the same ID skips the tasks that the audit log marks as successful.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain, takewhile

from pyspark.sql import DataFrame, SparkSession

from cartilha.bronze.loads import load_assessments, load_dimensions
from cartilha.bronze.tables import BRONZE_ASSESSMENTS, BRONZE_EVENTS, import_history
from cartilha.bronze.validation import ingest_validated_lines
from cartilha.gold.marts import MUNICIPALITY_INDICATOR, STATE_SUMMARY
from cartilha.gold.releases import release_validated_silver, read_released_mart
from cartilha.models.experiments import log_baseline
from cartilha.monitoring.audit import AUDIT_LOG, Attempt, audited, has_succeeded
from cartilha.monitoring.volumes import MONITORED_TABLES, record_table_volumes
from cartilha.plans.resume import STAGES
from cartilha.plans.setup import set_up
from cartilha.quality.checks import enforce_checks
from cartilha.quality.errors import QualityGateError
from cartilha.quality.gates import run_silver_gate
from cartilha.quarantine.store import QUARANTINE
from cartilha.serving.changes import serve_release
from cartilha.serving.stores import DocumentStore, LakehouseStore
from cartilha.session import run_concurrently
from cartilha.silver.approval import ADMITTED_STATES
from cartilha.silver.upkeep import merge_new_batches, rebuild_silver
from cartilha.sources.inputs import CatalogInputs, Inputs, LakehouseInputs, open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import TableSpec
from cartilha.streaming.ingest import ingest_new_events, ingest_raw_events

# The stages downstream of bronze, regardless of how bronze was loaded.
POST_BRONZE_STAGES = (("silver",), ("quality",), ("gold",))


@dataclass(frozen=True)
class Workflow:
    """A pipeline run. Each task is a method of the same name that records its row counts on the attempt.

    An `incremental` run merges only new batches from the lakehouse's bronze layer into silver and serves only
    changed documents. With `protect_coverage`, the quality gate fails if coverage is lower than in the last
    publication. Data freshness is measured as of `started_at`, which defaults to the current time.
    """

    lake: Lakehouse
    data: str | Inputs
    store: DocumentStore | None = None
    stages: Sequence[Sequence[str]] = STAGES
    incremental: bool = False
    protect_coverage: bool = False
    started_at: datetime | None = None

    @property
    def inputs(self) -> Inputs:
        """The source files and landed events, reopened on each access as setup may have just created their folders."""
        return open_inputs(self.lake.spark, self.data)

    @property
    def registers(self) -> Inputs:
        """The reference tables: states, municipalities and targets."""
        return self.inputs

    @property
    def bronze(self) -> Inputs:
        """The tables that silver is built from."""
        return LakehouseInputs(self.lake)

    def run(self) -> None:
        """Run the outstanding tasks stage by stage. A failed quality gate raises and stops all downstream tasks."""
        for stage in self.stages:
            run_concurrently(
                self.lake.spark, *(partial(self.run_task, task) for task in stage)
            )

    def publishes(self) -> bool:
        """Run the workflow and return whether the quality gate passed. The gate result is in the audit log."""
        try:
            self.run()
        except QualityGateError:
            return False
        return True

    def run_task(self, task: str) -> None:
        """Run and log a task unless it already succeeded in this run. External schedulers may call this directly.

        Raises unless all upstream tasks have succeeded, so the quality gate cannot be bypassed.
        """
        if has_succeeded(self.lake, task):
            return
        upstream_tasks = chain(*takewhile(lambda stage: task not in stage, self.stages))
        if pending_tasks := [
            name for name in upstream_tasks if not has_succeeded(self.lake, name)
        ]:
            raise RuntimeError(
                f"run {self.lake.run_id} must do {', '.join(pending_tasks)} before {task}"
            )
        with audited(self.lake, task) as attempt:
            getattr(self, task)(attempt)

    def setup(self, attempt: Attempt) -> None:
        """Set up the lakehouse. If it owns its inputs, also load the reference tables both ingestion tasks need."""
        set_up(self.lake)
        import_history(self.lake, self.inputs, BRONZE_ASSESSMENTS, BRONZE_EVENTS)
        if self.inputs.belong_to(self.lake):
            load_dimensions(self.lake, self.inputs["raw_files"])
            if self.inputs["uf"].isEmpty():
                raise ValueError(
                    "deliver the state register first; without it every record would be quarantined"
                )

    def _added(self, spec: TableSpec, id_prefix: str) -> DataFrame:
        """Return the rows this run appended to a table, including those from interrupted attempts."""
        return self.lake.log(spec).added_by_run(id_prefix)

    def _count_events(self, attempt: Attempt) -> None:
        metrics = self._added(BRONZE_EVENTS, BRONZE_EVENTS.name).selectExpr(
            "count(1)", "max(unix_micros(event_time))"
        )
        attempt.rows_written, attempt.max_event_time = metrics.first()

    def bronze_batch(self, attempt: Attempt) -> None:
        """Validate new assessment files and ingest them into bronze."""
        ingest_validated_lines(
            self.lake, self.inputs["raw_files"], self.registers["uf"]
        )
        attempt.rows_written = self._added(BRONZE_ASSESSMENTS, "claim").count()
        attempt.rows_rejected = self._added(QUARANTINE, attempt.task_name).count()
        attempt.rows_read = attempt.rows_written + attempt.rows_rejected

    def bronze_streaming(self, attempt: Attempt) -> None:
        """Validate and deduplicate newly landed events and ingest them into bronze."""
        ingest_new_events(self.lake, self.inputs)
        self._count_events(attempt)
        attempt.rows_rejected = self._added(QUARANTINE, attempt.task_name).count()
        (valid_count,) = (
            self._added(AUDIT_LOG, BRONZE_EVENTS.name)
            .selectExpr("coalesce(sum(rows_read), 0)")
            .first()
        )
        attempt.rows_read = valid_count + attempt.rows_rejected

    def silver(self, attempt: Attempt) -> None:
        """Update the canonical table from both bronze tables by incremental merge or full rebuild."""
        bronze = self.bronze
        is_merge = self.incremental and bronze.belong_to(self.lake)
        counts = (
            merge_new_batches(self.lake)
            if is_merge
            else rebuild_silver(self.lake, bronze)
        )
        attempt.rows_read, attempt.rows_written, attempt.rows_rejected = counts

    def quality(self, attempt: Attempt) -> None:
        """Route the stored silver records, then validate the approved set as a whole and against previous loads."""
        checks, metrics = run_silver_gate(
            self.lake,
            self.registers,
            self.bronze,
            started_at=self.started_at,
            protect_coverage=self.protect_coverage,
        )
        attempt.rows_read, attempt.rows_rejected = metrics.records, metrics.rejected
        attempt.rows_written = metrics.records - metrics.rejected
        enforce_checks(checks)

    def gold(self, attempt: Attempt) -> None:
        """Publish all marts in a single release, built from the records that passed the quality gate."""
        attempt.rows_written = release_validated_silver(self.lake, self.registers)
        attempt.rows_read = (
            self.lake.table(ADMITTED_STATES.name).current().facts["approved"]
        )

    def serving(self, attempt: Attempt) -> None:
        """Upsert the municipality mart into the document store."""
        attempt.rows_written = serve_release(
            self.lake, self.store or LakehouseStore(self.lake), self.incremental
        )
        attempt.rows_read = read_released_mart(
            self.lake, MUNICIPALITY_INDICATOR
        ).count()

    def ml(self, attempt: Attempt) -> None:
        """Log the baseline experiment on the municipality mart."""
        mart = read_released_mart(self.lake, MUNICIPALITY_INDICATOR)
        log_baseline(self.lake, mart)
        attempt.rows_read, attempt.rows_written = mart.count(), 1

    def monitoring(self, attempt: Attempt) -> None:
        """Log the size of each monitored table."""
        record_table_volumes(self.lake)
        attempt.rows_read = attempt.rows_written = len(MONITORED_TABLES)


@dataclass(frozen=True)
class CatalogWorkflow(Workflow):
    """A workflow up to gold that resolves tables by catalog name, so reference tables can be managed externally.

    Bronze stores raw files and events; all validation is deferred to silver and the quality gate.
    """

    stages: Sequence[Sequence[str]] = (*STAGES[:2], *POST_BRONZE_STAGES)

    @property
    def registers(self) -> Inputs:
        """The lakehouse's catalog tables. Setup runs first so that a new session sees tables from upstream tasks."""
        set_up(self.lake)
        return CatalogInputs(self.lake.spark, self.lake.prefix)

    bronze = registers

    def setup(self, attempt: Attempt) -> None:
        """Set up the lakehouse."""
        set_up(self.lake)

    def bronze_batch(self, attempt: Attempt) -> None:
        """Load the latest assessment files without validation."""
        attempt.rows_read = attempt.rows_written = load_assessments(
            self.lake, self.inputs["raw_files"]
        )

    def bronze_streaming(self, attempt: Attempt) -> None:
        """Load newly landed events without validation."""
        ingest_raw_events(self.lake, self.inputs)
        self._count_events(attempt)
        attempt.rows_read = attempt.rows_written


@dataclass(frozen=True)
class ExternalBronzeWorkflow(Workflow):
    """A workflow that runs silver, the quality gate and gold on externally loaded bronze tables, which may shrink."""

    stages: Sequence[Sequence[str]] = POST_BRONZE_STAGES
    protect_coverage: bool = True

    @property
    def bronze(self) -> Inputs:
        """The input tables, used directly as the bronze layer."""
        return self.inputs


def workflow_full_run(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run setup, both ingestion tasks, silver, the quality gate, gold, serving, the ML experiment and monitoring.

    Returns the published state summary. If the gate fails, the result is recorded in the audit log and gold
    is left unchanged, so a failed first run returns no rows.
    """
    lake = lake or Lakehouse.scratch(spark)
    if not Workflow(lake, data_dir).publishes():
        record_table_volumes(lake)
    return read_released_mart(lake, STATE_SUMMARY).drop("updated_at")
