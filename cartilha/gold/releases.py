"""Publish the four gold marts as a single release, using only records that passed the quality gate.

Records are scanned once and aggregated into sums per indicator key, from which every mart is derived. Later releases
are incremental: they scan only the changed silver partitions and rewrite only the keys whose records differ. No change
log is required, so a release also picks up changes from failed runs, replays and withdrawn records.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import INDICATOR_KEY, SERIES_KEY
from cartilha.functions.fingerprint import fingerprint
from cartilha.gold.marts import (
    INDICATOR_SUMS,
    MUNICIPALITY_INDICATOR,
    STATE_KEY,
    STATE_SUMMARY,
    build_indicator_sums,
    state_summary,
)
from cartilha.gold.series import (
    TEMPORAL_EVOLUTION,
    build_temporal_evolution,
    compute_yearly_rates,
)
from cartilha.gold.targets import TARGET_VS_RESULT, build_target_vs_result
from cartilha.gold.touched_keys import get_last_full_release, write_affected_keys
from cartilha.operators.columns import union_by_name
from cartilha.operators.joins import filter_by_groups, materialize_with_size
from cartilha.operators.merge import stage_group_replacement
from cartilha.quality.checks import (
    ID_HASH,
    measure_load,
    record_gate_result,
    with_routing_flags,
)
from cartilha.quality.errors import NOT_ADMITTED, QualityGateError
from cartilha.schemas import LINEAGE_SCHEMA
from cartilha.session import run_concurrently, create_local_df, materialize
from cartilha.silver.approval import Admission, approved
from cartilha.silver.canonical import SILVER, in_silver_partitions, build_measurements
from cartilha.silver.enrichment import get_yearly_targets
from cartilha.sources.inputs import Bronze, Inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.releases import Release
from cartilha.sources.tables import TableSpec, Version


class _Mart(NamedTuple):
    spec: TableSpec
    key: list[str]
    from_sums: Callable[[DataFrame], DataFrame]


def _define_marts(targets: DataFrame) -> list[_Mart]:
    return [
        _Mart(
            MUNICIPALITY_INDICATOR,
            INDICATOR_KEY,
            lambda sums: sums.drop("rate_sum", "rated", "checksum"),
        ),
        _Mart(STATE_SUMMARY, STATE_KEY, state_summary),
        _Mart(
            TARGET_VS_RESULT,
            ["ano", "id_municipio"],
            lambda sums: build_target_vs_result(sums, targets),
        ),
        _Mart(
            TEMPORAL_EVOLUTION,
            SERIES_KEY,
            lambda sums: build_temporal_evolution(compute_yearly_rates(sums)),
        ),
    ]


def _release(
    lake: Lakehouse,
    before: Release | None,
    load_id: str,
    inputs: Inputs,
    stage_sums: Callable[[], tuple[Version, DataFrame | None]],
    note: Mapping[str, Any],
) -> int:
    """Stage the sums, then the marts (for the affected keys or in full), and publish once all are staged."""
    targets = get_yearly_targets(inputs, "municipio")
    fingerprint_targets = targets.agg(fingerprint(targets.schema)).first
    (sums_version, affected_keys), (targets_fingerprint,) = run_concurrently(
        lake.spark, stage_sums, fingerprint_targets
    )
    all_sums = lake.snapshot(INDICATOR_SUMS).read(sums_version)

    def stage_mart(mart: _Mart) -> tuple[str, Version]:
        table = lake.snapshot(mart.spec)
        if affected_keys is None or (
            mart.spec is TARGET_VS_RESULT
            and before.sources["targets"] != targets_fingerprint
        ):
            return mart.spec.name, table.stage(
                mart.from_sums(all_sums), arranged=mart.key == INDICATOR_KEY
            )
        groups = (
            affected_keys
            if mart.key == INDICATOR_KEY
            else materialize_with_size(affected_keys.select(*mart.key).distinct())
        )
        return mart.spec.name, stage_group_replacement(
            table, groups, mart.from_sums(filter_by_groups(all_sums, groups))
        )

    mart_versions = dict(
        run_concurrently(
            lake.spark, *(partial(stage_mart, mart) for mart in _define_marts(targets))
        )
    )
    release_number = before.number + 1 if before else 1
    sources = {
        "admission": note,
        "targets": targets_fingerprint,
        "last_whole": release_number,
    }
    if affected_keys is not None:
        write_affected_keys(lake, release_number, affected_keys)
        sources["last_whole"] = get_last_full_release(before)
    lake.releases.publish(
        before, load_id, {**mart_versions, INDICATOR_SUMS.name: sums_version}, sources
    )
    return sum(
        version.facts["rows"]
        for name, version in mart_versions.items()
        if not before or version != before.versions[name]
    )


def _stage_full_sums(lake: Lakehouse, records: DataFrame) -> tuple[Version, None]:
    # Approved records span few years, so each aggregation task writes its own files to avoid another shuffle.
    return (
        lake.snapshot(INDICATOR_SUMS).stage(
            build_indicator_sums(records), arranged=True
        ),
        None,
    )


def _stage_incremental_sums(
    lake: Lakehouse, admission: Admission, partitions: set[str]
) -> tuple[Version, DataFrame]:
    table = lake.snapshot(INDICATOR_SUMS)
    new_sums = materialize(
        build_indicator_sums(approved(admission.records(partitions), admission.states))
    )
    grouped_sums = union_by_name(
        new_sums, table.read().where(in_silver_partitions(partitions))
    ).groupBy(*INDICATOR_KEY)
    checksum_diff = grouped_sums.agg(
        F.expr("count(1) = 1 OR min(checksum) != max(checksum) AS differs")
    )
    affected_keys = materialize_with_size(
        checksum_diff.where("differs").drop("differs")
    )
    return (
        stage_group_replacement(
            table, affected_keys, filter_by_groups(new_sums, affected_keys)
        ),
        affected_keys,
    )


def release_records(lake: Lakehouse, admission: Admission, inputs: Inputs) -> int:
    """Refresh all marts from the admitted records and return the number of rows written."""
    before = lake.releases.current()
    if before and before.sources["admission"]:
        stage_sums = partial(
            _stage_incremental_sums,
            lake,
            admission,
            admission.changed_since(before.sources["admission"]),
        )
    else:
        stage_sums = partial(
            _stage_full_sums, lake, approved(admission.records(), admission.states)
        )
    return _release(lake, before, lake.run_id, inputs, stage_sums, admission.note)


def release_validated_silver(lake: Lakehouse, inputs: Inputs) -> int:
    """Publish the marts from the silver table. Raise QualityGateError unless its current state has passed the gate."""
    admission = Admission.last_of(lake)
    if admission is None or not admission.is_in_force:
        raise QualityGateError([NOT_ADMITTED])
    return release_records(lake, admission, inputs)


def read_released_mart(lake: Lakehouse, spec: TableSpec) -> DataFrame:
    """Read the published version of a mart, or return an empty DataFrame if there is no release yet."""
    if (published_mart := lake.rows_of(spec.name)) is not None:
        return published_mart
    empty_records = create_local_df(lake.spark, [], SILVER.schema)
    empty_targets = empty_records.selectExpr(
        "ano", "id_municipio", "double(NULL) AS meta"
    )
    return next(
        mart for mart in _define_marts(empty_targets) if mart.spec is spec
    ).from_sums(build_indicator_sums(empty_records))


def validate_and_publish_loads(
    lake: Lakehouse, inputs: Inputs, loads: Iterable[Bronze]
) -> DataFrame:
    """Publish loads to gold in order. A load that passes the quality gate replaces all marts; any other is skipped.

    Each gate result is logged. Returns the state summary visible to readers after each load (numbered from 1),
    along with the load it was computed from, which is null if the release came from an earlier run. Loads are
    validated concurrently because their checks are independent.
    """

    def validate_load(load: Bronze) -> tuple[DataFrame, list]:
        approved_records = with_routing_flags(
            build_measurements(load, arranged=True), inputs["uf"]
        ).where("is_approved")
        # The marts only need a hash of each ID. The gate rechecks the original IDs if it finds duplicate hashes.
        pruned_records = approved_records.drop(
            "event_id", "event_time", *LINEAGE_SCHEMA.names
        ).withColumn("record_id", F.expr(ID_HASH))
        records = materialize(pruned_records)
        metrics = measure_load(records, inputs["municipio"])
        if metrics.duplicate_ids:
            metrics = measure_load(records, inputs["municipio"], approved_records)
        return records, metrics.checks()

    summaries, published_load = [], "NULL"
    for load_number, (records, checks) in enumerate(
        run_concurrently(lake.spark, *(partial(validate_load, load) for load in loads)),
        1,
    ):
        if record_gate_result(lake, f"blocking_gate:load_{load_number}", checks):
            load_id = f"{lake.run_id}/{load_number}"
            published_load = load_number
            _release(
                lake,
                lake.releases.current(),
                load_id,
                inputs,
                partial(_stage_full_sums, lake, records),
                {},
            )
        summary = read_released_mart(lake, STATE_SUMMARY)
        summaries.append(
            summary.selectExpr(
                f"{load_number} AS after_load",
                f"int({published_load}) AS published_load",
                "*",
            )
        )
    return union_by_name(*summaries).drop("updated_at")
