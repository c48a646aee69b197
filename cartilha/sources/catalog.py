"""Register Parquet folders in the Spark catalog so they can be queried with SQL.

All catalog tables are external: dropping or replacing one never modifies its data files.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _column_definition(field: StructField) -> str:
    comment = field.metadata.get("comment")
    definition = f"`{field.name}` {field.dataType.simpleString()}"
    return f"{definition} COMMENT {_quote_literal(comment)}" if comment else definition


def _partition_clause(path: str, depth: int) -> str:
    pairs = (segment.split("=") for segment in path.split("/")[-depth:])
    partition_spec = ", ".join(
        f"`{column}` = {_quote_literal(value)}" for column, value in pairs
    )
    return f"PARTITION ({partition_spec}) LOCATION {_quote_literal(path)}"


def _unregister(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not a lakehouse table, and dropping it could delete its data; use another prefix"
        )
    spark.sql(f"DROP TABLE {name}")


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_quote_literal(location)}"
    )


def get_table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """Return a table property, or None if the table or property does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(key)


def refresh_table(spark: SparkSession, name: str) -> None:
    """Refresh the table, if registered, so queries in this session see newly added files."""
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)


def create_or_replace_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    *,
    comment: str,
    properties: Mapping[str, object],
    partition_by: Sequence[str],
    partition_paths: Sequence[str],
) -> None:
    """Register an external table over all files under `location`, or over `partition_paths` if partitioned.

    A replacement is built under a staging name first, so readers never see a partially registered table.
    """
    table_exists = spark.catalog.tableExists(name)
    staging_name = f"{name}__next" if table_exists else name
    if table_exists and spark.catalog.tableExists(staging_name):
        _unregister(spark, staging_name)

    columns_sql = ", ".join(_column_definition(field) for field in schema)
    properties_sql = ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(str(value))}"
        for key, value in properties.items()
    )
    partition_by_sql = f"PARTITIONED BY ({', '.join(partition_by)})"
    spark.sql(f"""
        CREATE TABLE {staging_name} ({columns_sql}) USING parquet
        {partition_by_sql if partition_by else "OPTIONS (recursiveFileLookup true)"}
        COMMENT {_quote_literal(comment)} LOCATION {_quote_literal(location)} TBLPROPERTIES ({properties_sql})
    """)
    if partition_by and partition_paths:
        clauses = " ".join(
            _partition_clause(path, len(partition_by)) for path in partition_paths
        )
        spark.sql(f"ALTER TABLE {staging_name} ADD {clauses}")

    if table_exists:
        _unregister(spark, name)
        spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog if it exists."""
    if spark.catalog.tableExists(name):
        _unregister(spark, name)


def create_or_replace_view(
    spark: SparkSession, name: str, query: str, comment: str
) -> None:
    """Create or replace a view over the query. An existing view is updated atomically."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "VIEW":
            spark.sql(f"ALTER VIEW {name} AS {query}")
            return
        _unregister(spark, name)
    spark.sql(f"CREATE VIEW {name} COMMENT {_quote_literal(comment)} AS {query}")
