"""Candidate key uniqueness checks to determine the grain of a source table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.keys import normalised_keys
from cartilha.operators.columns import alias_columns
from cartilha.schemas import ASSESSMENTS
from cartilha.sources.inputs import open_inputs

ASSESSMENT_KEYS = {
    "municipality": ["ano", "id_municipio"],
    "network": ["ano", "id_municipio", "rede"],
    "state": ["ano", "id_municipio", "rede", "sigla_uf"],
    "file": ["ano", "id_municipio", "rede", "sigla_uf", "_source_file"],
}


def profile_candidate_keys(
    df: DataFrame, candidate_keys: Mapping[str, Sequence[str]], measures: Sequence[str]
) -> DataFrame:
    """Count each candidate key's distinct values, duplicated values and duplicates with conflicting `measures`."""
    key_columns = list(
        dict.fromkeys(name for key in candidate_keys.values() for name in key)
    )
    # A measure conflicts if its min and max differ or only some rows are null, so no distinct count is needed.
    has_conflict = " OR ".join(
        f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(1))"
        for name in measures
    )
    key_stats = df.groupingSets(list(candidate_keys.values()), *key_columns).agg(
        *alias_columns(
            grouping="grouping_id()", size="count(1)", conflicting=f"({has_conflict})"
        )
    )

    def build_summary_sql(candidate: str) -> str:
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(key_columns))
            if name not in candidate_keys[candidate]
        )
        in_grouping_set = f"grouping = {grouping_id}"
        return f"""struct(
            '{candidate}' AS candidate,
            count_if({in_grouping_set}) AS key_count,
            count_if({in_grouping_set} AND size > 1) AS repeated_keys,
            count_if({in_grouping_set} AND conflicting) AS conflicting_keys,
            coalesce(sum(if({in_grouping_set}, size - 1, 0)), 0) AS surplus_rows,
            coalesce(max(if({in_grouping_set}, size, 0)), 0) AS max_rows_per_key)"""

    summaries = key_stats.agg(
        F.expr(
            f"array({', '.join(map(build_summary_sql, candidate_keys))}) AS summaries"
        )
    )
    return summaries.selectExpr("inline(summaries)").selectExpr(
        "*", "repeated_keys = 0 AS is_unique"
    )


def assessment_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check four candidate keys to determine the grain of the assessments and what deduplication drops."""
    assessments = open_inputs(spark, data_dir)[ASSESSMENTS].withColumns(
        normalised_keys()
    )
    return profile_candidate_keys(
        assessments, ASSESSMENT_KEYS, ["media_portugues", "taxa_alfabetizacao"]
    )
