"""Re-export all jobs from a single namespace.

Each job takes a SparkSession and the directory of its input tables, and returns a DataFrame. Jobs that write
also accept a `lake`; if it is omitted, they use a new lakehouse in the shared scratch directory.
"""

from cartilha.bronze.drift import csv_schema_drift
from cartilha.bronze.loads import bronze_batch_assessments, bronze_batch_dimensions
from cartilha.bronze.register_changes import municipality_register_changes
from cartilha.bronze.registry import incremental_file_ingest, source_file_registry
from cartilha.bronze.reissues import bronze_partition_overwrite
from cartilha.bronze.validation import (
    batch_contract_split,
    rate_unit_audit,
    source_count_reconciliation,
)
from cartilha.gold.census import census_enriched_indicator, census_municipality_profile
from cartilha.gold.publishing import (
    gold_municipality_indicator,
    gold_state_summary,
    gold_target_vs_result,
    gold_temporal_evolution,
)
from cartilha.gold.rankings import (
    executive_rollup,
    municipality_ranking,
    state_top_municipalities,
)
from cartilha.gold.refresh import gold_incremental_refresh, indicator_regression_diff
from cartilha.gold.series import yearly_rate_change
from cartilha.gold.targets import state_national_targets, target_trend_outlook
from cartilha.models.anomalies import history_anomalies, measurement_outlier_screening
from cartilha.models.clusters import cluster_count_selection, vulnerability_clusters
from cartilha.models.evaluation import (
    model_comparison,
    model_error_slices,
    model_feature_importance,
)
from cartilha.models.experiments import experiment_run_log
from cartilha.models.features import model_features
from cartilha.models.leaderboard import experiment_leaderboard
from cartilha.models.movement import learned_anomaly_scores
from cartilha.models.regression import model_batch_scoring, rate_regression
from cartilha.monitoring.costs import run_cost_estimate
from cartilha.monitoring.producers import (
    daily_volume_anomaly,
    event_duplicate_report,
    event_out_of_order,
    producer_delay_slo,
    source_freshness,
)
from cartilha.monitoring.runs import (
    gate_order_audit,
    run_alerts,
    run_totals,
    task_duration_stats,
)
from cartilha.monitoring.task_status import audit_log_upsert
from cartilha.plans.resume import run_resume_plan
from cartilha.plans.setup import setup_lakehouse
from cartilha.plans.workflow import workflow_full_run
from cartilha.profiling.columns import (
    approx_source_profile,
    source_profile,
    source_top_values,
)
from cartilha.profiling.grain import assessment_grain_check
from cartilha.profiling.reach import approx_rolling_coverage
from cartilha.profiling.sample import versioned_test_sample
from cartilha.quality.coverage import coverage_regression, yearly_coverage_integrity
from cartilha.quality.gates import blocking_gate, quality_gate
from cartilha.quality.networks import network_total_consistency
from cartilha.quality.raw_keys import (
    critical_field_completeness,
    referential_orphans,
    state_code_audit,
)
from cartilha.quality.target_plans import target_plan_audit
from cartilha.quarantine.line_replay import quarantine_line_replay
from cartilha.quarantine.replay import quarantine_replay
from cartilha.quarantine.reports import (
    quarantine_backlog,
    quarantine_reason_summary,
    replay_lineage,
)
from cartilha.serving.documents import (
    serving_document_upsert,
    serving_municipality_history,
)
from cartilha.silver.approval import (
    silver_approved,
    silver_quarantine,
    silver_state_level,
)
from cartilha.silver.business_keys import (
    batch_stream_agreement,
    silver_business_key_latest,
)
from cartilha.silver.enrichment import silver_enriched
from cartilha.silver.lineage import layer_count_reconciliation, source_file_lineage
from cartilha.silver.revisions import assessment_revisions
from cartilha.silver.upkeep import silver_measurements, silver_merge_upsert
from cartilha.streaming.drift import event_schema_drift
from cartilha.streaming.health import (
    approx_delay_percentiles,
    stream_delay_windows,
    stream_ingest_metrics,
    stream_producer_silences,
)
from cartilha.streaming.horizon import stream_dedup_bounded_state
from cartilha.streaming.ingest import (
    bronze_stream_events,
    stream_contract_split,
    stream_dedup_events,
)
from cartilha.streaming.lookups import stream_enrich_targets, stream_history_alerts
from cartilha.streaming.upserts import stream_serving_indicator, stream_silver_merge

__all__ = sorted(name for name in dir() if not name.startswith("_"))
