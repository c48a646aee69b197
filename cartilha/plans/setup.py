"""Lakehouse setup. Every step is idempotent and preserves existing data, so setup is safe before every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.bronze.tables import import_history
from cartilha.monitoring.audit import AUDIT_LOG
from cartilha.operators.columns import union_by_name
from cartilha.quarantine.store import QUARANTINE
from cartilha.sources import catalog
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import LAYERS, WORKING_FOLDERS, Lakehouse
from cartilha.sources.tables import TableSpec

OBSERVABILITY_TABLES = (AUDIT_LOG, QUARANTINE)


def set_up(lake: Lakehouse) -> None:
    """Create the namespaces, working folders, audit log and quarantine table if they do not exist.

    Stored tables with a missing or stale catalog entry are re-registered. The lakehouse therefore
    needs no persistent metastore and can recover from a crash immediately after publishing.
    """
    lake.note_prefix()
    for layer in LAYERS:
        lake.create_namespace(layer)
    for folder in WORKING_FOLDERS:
        lake.create_folder(folder)
    for spec in OBSERVABILITY_TABLES:
        lake.log(spec)
    release = lake.releases.current()
    if release:
        lake.releases.register(release)
    for table in map(
        lake.table,
        set(lake.table_names()).difference(release.versions if release else ()),
    ):
        version = table.current()
        if version and catalog.get_table_property(
            lake.spark, table.catalog_name, "version"
        ) != str(version.number):
            table.register(version)


def _describe_table(lake: Lakehouse, spec: TableSpec) -> DataFrame:
    df = lake.spark.table(lake.catalog_name(spec.name))
    stack_args = ", ".join(
        f"'{name}', {ordinal}, '{data_type}'"
        for ordinal, (name, data_type) in enumerate(df.dtypes, 1)
    )
    return df.agg(F.count("*").alias("table_rows")).selectExpr(
        f"'{spec.name.partition('.')[2]}' AS table_name",
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, ordinal, data_type)",
        "table_rows",
    )


def setup_lakehouse(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Set up a lakehouse and import the audit and quarantine history from the inputs.

    Setup then runs again, as it will before every subsequent run. Returns the resulting columns and row
    counts of both tables, read through the catalog, to show that no data was lost.
    """
    lake = lake or Lakehouse.scratch(spark)
    set_up(lake)
    import_history(lake, open_inputs(spark, data_dir), *OBSERVABILITY_TABLES)
    set_up(lake)
    return union_by_name(
        *(_describe_table(lake, spec) for spec in OBSERVABILITY_TABLES)
    )
