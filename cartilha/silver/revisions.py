"""Change history for reissued assessment files. Silver keeps only a record's latest version; bronze keeps all."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import INDICATOR_KEY
from cartilha.functions.keys import normalised_keys
from cartilha.operators.ordered import with_range_slices, with_preceding_max
from cartilha.operators.winners import greatest_per_key
from cartilha.schemas import ASSESSMENTS
from cartilha.sources.inputs import open_inputs

_VALUE_COLUMNS = ["taxa_alfabetizacao", "media_portugues"]
_VERSION_KEY = [*INDICATOR_KEY, "_ingestion_timestamp"]


def find_revisions(assessments: DataFrame) -> DataFrame:
    """Return each record version whose rate or score differs from the previous version.

    Duplicates within a single load are resolved with the same tie-breakers as in silver.
    """
    versions = greatest_per_key(
        assessments.withColumns(normalised_keys()),
        _VERSION_KEY,
        [*_VALUE_COLUMNS, "_source_file"],
    )
    version_struct = F.struct("_ingestion_timestamp", *_VALUE_COLUMNS)
    with_previous = with_preceding_max(
        with_range_slices(versions, _VERSION_KEY),
        INDICATOR_KEY,
        ["_ingestion_timestamp"],
        "slice",
        version_struct,
    )
    is_unchanged = " AND ".join(
        f"preceding.{name} <=> {name}" for name in _VALUE_COLUMNS
    )
    return with_previous.where(
        f"preceding IS NOT NULL AND NOT ({is_unchanged})"
    ).selectExpr(
        *INDICATOR_KEY,
        "_ingestion_timestamp AS revised_at",
        "_source_file AS source_file",
        "preceding._ingestion_timestamp AS previous_at",
        "preceding.taxa_alfabetizacao AS old_rate",
        "taxa_alfabetizacao AS new_rate",
        "preceding.media_portugues AS old_score",
        "media_portugues AS new_score",
    )


def assessment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change a later load made to an assessment's rate or score, with the old and new values.

    This explains why a previously published figure differs from the current one. Values are shown as
    ingested, valid or not. Returns one row per year, state, municipality, network and `revised_at`.
    """
    return find_revisions(open_inputs(spark, data_dir)[ASSESSMENTS])
