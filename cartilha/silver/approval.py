"""Row-level validation that splits silver into approved records, state totals and quarantined records."""

from collections.abc import Collection, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import BATCH_SOURCE, LITERACY_RULE_VERSION, TOTAL_NETWORK
from cartilha.functions import rules
from cartilha.functions.json_text import to_lossless_json
from cartilha.operators.columns import alias_columns
from cartilha.operators.joins import with_membership_flag
from cartilha.quality.errors import NOT_ADMITTED, QualityGateError
from cartilha.quarantine.store import set_aside_new
from cartilha.session import materialize
from cartilha.silver.canonical import (
    MEASUREMENT_SCHEMA,
    SILVER,
    build_measurements,
    load_silver_records,
)
from cartilha.sources.inputs import Bronze, Inputs, open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import Table, TableSpec, Version

APPROVED = TableSpec(
    "silver.approved_measurements", "One row per record_id that meets the row contract."
)
STATE_TOTALS = TableSpec(
    "silver.state_totals", "One row per assessment record that describes a whole state."
)
ADMITTED_STATES = TableSpec(
    "silver.admitted_states", "The states with which silver last passed the gate."
)

RECORD_RULES = {
    "ano": rules.VALID_YEAR,
    "sigla_uf": "known_state",
    "id_municipio": rules.MUNICIPALITY_FORMAT,
    "rede": rules.KNOWN_NETWORK,
    "taxa_alfabetizacao": rules.optional("taxa_alfabetizacao", rules.VALID_RATE),
    "source": "source IS NOT NULL",
    "schema_version": "schema_version IS NOT NULL",
}
_STATE_TOTAL_RULES = {
    **RECORD_RULES,
    "id_municipio": "id_municipio IS NULL",
    "source": f"source = '{BATCH_SOURCE}'",
}

# Routing predicates. Exactly one of these three is true for each record.
IS_APPROVED = rules.all_rules_pass(RECORD_RULES)
IS_STATE_TOTAL = rules.all_rules_pass(_STATE_TOTAL_RULES)
IS_REJECTED = f"NOT ({IS_APPROVED} OR {IS_STATE_TOTAL})"

IS_VALID_ASSESSMENT = f"source = '{BATCH_SOURCE}' AND NOT ({IS_REJECTED})"


def with_state_lookup(silver: DataFrame, states: DataFrame) -> DataFrame:
    """Add the `known_state` flag required by the routing predicates."""
    return with_membership_flag(
        silver, "known_state", F.col("sigla_uf"), states.select("sigla_uf")
    )


def approved(silver: DataFrame, states: DataFrame) -> DataFrame:
    """Return the records that pass row-level validation, tagged with the literacy rule version."""
    valid_df = with_state_lookup(silver, states).where(IS_APPROVED)
    return valid_df.selectExpr(
        *silver.columns, f"'{LITERACY_RULE_VERSION}' AS alfabetizacao_rule_version"
    )


def with_validation_results(silver: DataFrame, states: DataFrame) -> DataFrame:
    """Add `is_approved` and, for rejected records, all failure `reasons`, the first reason and the JSON payload."""
    rejection_details = {
        "reasons": rules.all_failed_rules(RECORD_RULES),
        "rejection_reason": rules.first_failed_rule(RECORD_RULES),
        "payload": to_lossless_json(*MEASUREMENT_SCHEMA.names),
    }
    rejection_columns = {
        name: F.when(F.expr(IS_REJECTED), value)
        for name, value in rejection_details.items()
    }
    return with_state_lookup(silver, states).withColumns(
        {"is_approved": F.expr(IS_APPROVED), **rejection_columns}
    )


def rejected(silver: DataFrame, states: DataFrame) -> DataFrame:
    """Return the records to quarantine, with all failure `reasons`, the first reason and the JSON payload."""
    invalid_df = with_validation_results(silver, states).where(IS_REJECTED)
    return invalid_df.select(
        "record_id",
        "source",
        "rejection_reason",
        "reasons",
        "payload",
        "_ingestion_timestamp",
    )


def compute_state_totals(assessments: DataFrame) -> DataFrame:
    """Compare each state total (a valid assessment with no municipality) with its state's mean municipal rate.

    The input is scanned once: each total forms its own group, and municipal records are grouped by state.
    """
    keys = ["ano", "sigla_uf", "rede"]
    value_columns = [
        "rede_label",
        "media_portugues",
        "taxa_alfabetizacao",
        "alfabetizado",
    ]
    total_struct = F.when(
        F.isnull("id_municipio"), F.struct("record_id", *value_columns)
    ).alias("total")
    rate_aggs = alias_columns(
        rated="count(taxa_alfabetizacao)", municipal_mean="avg(taxa_alfabetizacao)"
    )
    groups = materialize(assessments.groupBy(*keys, total_struct).agg(*rate_aggs))
    totals = groups.where("total IS NOT NULL").select(*keys, "total.*")
    municipal = groups.where("total IS NULL")
    return totals.join(municipal, keys, "left").selectExpr(
        "record_id",
        *keys,
        *value_columns,
        "coalesce(rated, 0) AS municipal_records",
        "municipal_mean",
        "round(taxa_alfabetizacao - municipal_mean, 10) AS difference",
    )


def build_approved_records(
    inputs: Inputs, bronze: Bronze | None = None, *, arranged: bool = False
) -> DataFrame:
    """Build approved records from the inputs' bronze rows, or from the given subset; see `build_measurements`."""
    return approved(
        build_measurements(bronze or inputs.bronze(), arranged=arranged), inputs["uf"]
    )


class Admission(NamedTuple):
    """A silver table version and the states it is validated against.

    Silver files are immutable, so the `note` metadata for the two identifies the approved records without copying them.
    """

    silver: Table
    states: DataFrame
    note: dict[str, Any]

    @classmethod
    def last_of(cls, lake: Lakehouse) -> "Admission | None":
        """Return the latest admission to pass the lakehouse's quality gate, if any."""
        table = lake.table(ADMITTED_STATES.name)
        version = table.current()
        return (
            cls(lake.table(SILVER.name), table.read(version), version.sources)
            if version
            else None
        )

    @property
    def version(self) -> Version:
        """The silver version referenced by `note`."""
        return self.silver.version(self.note["silver"])

    @property
    def is_in_force(self) -> bool:
        """Whether this silver version is still current and no later gate result has cleared the states from `note`."""
        return self.note["states"] is not None and self.version == self.silver.current()

    def records(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read this version's records, valid or not, optionally limited to the given partitions."""
        return self.silver.read(self.version, partitions)

    def changed_since(self, previous: Mapping[str, Any]) -> set[str]:
        """Return the partitions whose approved records may have changed since a previous, possibly empty, `note`."""
        version = self.version
        previous_version = self.silver.version(previous["silver"]) if previous else None
        changed = version.changed_since(previous_version)
        return (
            changed
            if previous.get("states") == self.note["states"]
            else changed | version.partitions
        )


def read_gated_records(
    inputs: Inputs, lake: Lakehouse | None = None
) -> DataFrame | None:
    """Read the approved records that last passed the gate in `lake` or `inputs.lake`; None if neither has silver."""
    for lakehouse in filter(None, (lake, inputs.lake)):
        if admission := Admission.last_of(lakehouse):
            return approved(admission.records(), admission.states)
        if lakehouse.table(SILVER.name).current():
            raise QualityGateError([NOT_ADMITTED])
    return None


def get_published_records(
    inputs: Inputs,
    lake: Lakehouse | None = None,
    key_part: int | None = None,
    *,
    arranged: bool = False,
) -> DataFrame:
    """Return the approved records that marts, reports and models are built from.

    If a silver table exists, only a version that passed the quality gate is used. For plain tables, records are
    derived from bronze; see `build_measurements` for `key_part` and `arranged`.
    """
    gated = read_gated_records(inputs, lake)
    return (
        approved(load_silver_records(inputs, key_part, arranged=arranged), inputs["uf"])
        if gated is None
        else gated
    )


def get_published_totals(inputs: Inputs, lake: Lakehouse | None = None) -> DataFrame:
    """Return the published records that cover all of a municipality's networks combined."""
    return get_published_records(inputs, lake, TOTAL_NETWORK).where(
        f"rede = {TOTAL_NETWORK}"
    )


def silver_approved(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the canonical records that pass row-level validation; marts use them once they pass the quality gate.

    Deduplication runs first, so an older valid version never replaces an invalid revision.
    """
    inputs = open_inputs(spark, data_dir)
    published = (lake or Lakehouse.scratch(spark)).publish(
        APPROVED, approved(load_silver_records(inputs), inputs["uf"])
    )
    return published.select(*MEASUREMENT_SCHEMA.names, "alfabetizacao_rule_version")


def silver_quarantine(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Quarantine each canonical record that fails row-level validation once, with all its failure reasons."""
    lake = lake or Lakehouse.scratch(spark)
    inputs = open_inputs(spark, data_dir)
    records = materialize(rejected(load_silver_records(inputs), inputs["uf"]))
    set_aside_new(lake, records, "quality")
    return records.drop("_ingestion_timestamp")


def silver_state_level(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write state totals to a separate table, comparing each with the mean rate of its municipalities."""
    inputs = open_inputs(spark, data_dir)
    records = with_state_lookup(
        load_silver_records(inputs, key_part=BATCH_SOURCE), inputs["uf"]
    )
    totals = compute_state_totals(records.where(IS_VALID_ASSESSMENT))
    return (lake or Lakehouse.scratch(spark)).publish(STATE_TOTALS, totals)
