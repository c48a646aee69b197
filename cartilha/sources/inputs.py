"""Job input tables, read from a directory of Parquet exports, a catalog, or a live lakehouse."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.keys import rate_scale, normalise_state_code
from cartilha.operators.columns import conform_to_schema, union_by_name
from cartilha.operators.joins import lookup
from cartilha.operators.winners import greatest_per_key
from cartilha.schemas import (
    ASSESSMENTS,
    DIMENSION_KEYS,
    EVENTS,
    INPUT_TABLE_SCHEMAS,
    INT,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from cartilha.session import create_local_df
from cartilha.sources.claims import ingest_landing_files
from cartilha.sources.delivered_files import read_deliveries
from cartilha.sources.files import Folder
from cartilha.sources.lakehouse import QUARANTINE_FOLDER, RAW_FILES_FOLDER, Lakehouse
from cartilha.sources.layout import filter_by_period
from cartilha.sources.tables import APPENDED_BATCH_PREFIX, TableSpec

CATALOG_SCHEME = "catalog:"

WITHDRAWALS = TableSpec(
    "bronze.withdrawals",
    "Periods of ingestion whose rows silver leaves out: of both sources, or only those of one assessment edition.",
    build_schema(
        start=TIMESTAMP,
        end=TIMESTAMP,
        edition=build_schema(ano=INT, state=TEXT),
        reason=TEXT,
        run_id=TEXT,
    ),
)


def assessment_slice_key() -> Column:
    """Return the (year, state) key by which assessments are published and republished."""
    return F.struct("ano", F.coalesce(normalise_state_code(), F.lit("")).alias("state"))


def _normalise_rate_units(assessments: DataFrame) -> DataFrame:
    """Convert rates to fractions and drop rows with an unknown unit. Assume fractions if there is no unit column."""
    if "rate_unit" not in assessments.columns:
        return assessments
    converted_df = assessments.withColumn(
        "taxa_alfabetizacao", F.col("taxa_alfabetizacao") / rate_scale()
    )
    return converted_df.where(rate_scale().isNotNull())


class Bronze(NamedTuple):
    """The two bronze measurement sources, with all rates expressed as fractions."""

    assessments: DataFrame
    events: DataFrame

    @classmethod
    def of(cls, assessments: DataFrame, events: DataFrame) -> "Bronze":
        """Build from the stored tables, normalising the rate units and schema of the assessments."""
        return cls(
            conform_to_schema(
                _normalise_rate_units(assessments), INPUT_TABLE_SCHEMAS[ASSESSMENTS]
            ),
            events,
        )

    def before(self, cutoff: datetime) -> "Bronze":
        """Return the rows ingested before `cutoff`."""
        return Bronze(
            *(
                filter_by_period(df, "_ingestion_timestamp", before=cutoff)
                for df in self
            )
        )

    def since(self, cutoff: datetime) -> "Bronze":
        """Return the rows ingested at or after `cutoff`."""
        return Bronze(
            *(filter_by_period(df, "_ingestion_timestamp", since=cutoff) for df in self)
        )

    def where(self, condition: Column) -> "Bronze":
        """Filter both sources by `condition`."""
        return Bronze(*(df.where(condition) for df in self))

    def without(self, withdrawals: DataFrame | None) -> "Bronze":
        """Exclude withdrawn rows. Whole-period withdrawals are manual, so there are few enough to collect."""
        if withdrawals is None:
            return self
        ingested_at = F.col("_ingestion_timestamp")
        remaining = self
        for start, end in (
            withdrawals.where("edition IS NULL")
            .select(*map(F.unix_micros, ("start", "end")))
            .collect()
        ):
            remaining = remaining.where(
                ~F.unix_micros(ingested_at).between(start, end - 1)
            )
        by_edition = withdrawals.where("edition IS NOT NULL").groupBy("edition")
        periods_df = by_edition.agg(
            F.collect_set(F.struct("start", "end")).alias("periods")
        )
        joined_df = lookup(
            remaining.assessments.withColumn("edition", assessment_slice_key()),
            periods_df,
            ["edition"],
        )
        is_withdrawn = F.exists(
            "periods",
            lambda period: (ingested_at >= period.start) & (ingested_at < period.end),
        )
        return Bronze(
            joined_df.where(~is_withdrawn.eqNullSafe(True)).select(
                *self.assessments.columns
            ),
            remaining.events,
        )


def _qualify_table_name(name: str) -> str:
    return f"{'observability' if name.startswith(('run_', 'quarantine_', 'experiment_')) else 'bronze'}.{name}"


class Inputs:
    """Input tables stored as `<location>/<name>.parquet`, each a single file or a directory."""

    # The lakehouse that owns these tables, if any.
    lake: Lakehouse | None = None

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def stored(self, name: str) -> DataFrame:
        """Read the table as stored, possibly with extra columns."""
        return self.spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
            f"{self.location}/{name}.parquet"
        )

    def __getitem__(self, name: str) -> DataFrame:
        df = (
            _normalise_rate_units(self.stored(name))
            if name == ASSESSMENTS
            else self.stored(name)
        )
        return (
            df
            if df.schema == INPUT_TABLE_SCHEMAS[name]
            else conform_to_schema(df, INPUT_TABLE_SCHEMAS[name])
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream."""
        # The braces turn the path into a glob, because readStream rejects a plain path to a single file.
        return self.spark.readStream.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
            f"{self.location}/{{{name}.parquet}}"
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return Folder(self.spark, self.location).has(f"{name}.parquet")

    def derived(self, table_name: str) -> DataFrame | None:
        """Read a `layer.table` derived from and stored with these inputs. Always None for Parquet exports."""
        return None

    def belong_to(self, lake: Lakehouse) -> bool:
        """Return whether these tables belong to `lake`."""
        return self.lake is not None and self.lake.root.path == lake.root.path

    def or_empty(self, name: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self[name]
            if self.has(name)
            else create_local_df(self.spark, [], INPUT_TABLE_SCHEMAS[name])
        )

    def all_bronze(self) -> Bronze:
        """Read both measurement sources, treating a missing events table as empty."""
        return Bronze(
            self[ASSESSMENTS],
            self.stored(EVENTS) if self.has(EVENTS) else self.or_empty(EVENTS),
        )

    def bronze(self) -> Bronze:
        """Read both measurement sources, excluding withdrawn rows."""
        return self.all_bronze().without(self.derived(WITHDRAWALS.name))

    def labelled(self, *names: str) -> DataFrame:
        """Union the given tables, adding a `table_name` column that identifies each row's source."""
        return union_by_name(
            *(self[name].selectExpr(f"'{name}' AS table_name", "*") for name in names)
        )


class CatalogInputs(Inputs):
    """Tables or views of any format and owner, named `<prefix>bronze.<name>` or `<prefix>observability.<name>`.

    The prefix may include a catalog name, e.g. `main.`. Missing columns are filled with nulls.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, prefix)
        if spark.catalog.databaseExists(f"{prefix}silver"):
            root = (
                spark.catalog.getDatabase(f"{prefix}silver").locationUri or ""
            ).rpartition("/")[0]
            self.lake = (
                Lakehouse(spark, root, prefix=prefix)
                if root and _is_lakehouse(spark, root)
                else None
            )

    def stored(self, name: str) -> DataFrame:
        """Read the table from the catalog as stored."""
        return self.spark.table(self.location + _qualify_table_name(name))

    def all_bronze(self) -> Bronze:
        """Read both measurement sources, conformed to their expected schemas."""
        return Bronze(self[ASSESSMENTS], self.or_empty(EVENTS))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream. Its format must support streaming reads."""
        return conform_to_schema(
            self.spark.readStream.table(self.location + _qualify_table_name(name)),
            INPUT_TABLE_SCHEMAS[name],
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.location + _qualify_table_name(name))

    def derived(self, table_name: str) -> DataFrame | None:
        """Read a derived table from the catalog, or return None if it does not exist."""
        catalog_name = self.location + table_name
        return (
            self.spark.table(catalog_name)
            if self.spark.catalog.tableExists(catalog_name)
            else None
        )


class LakehouseInputs(Inputs):
    """Input tables stored in a lakehouse, with deliveries and events read from its working folders.

    Dimension and target tables are deduplicated to the latest row per key. Operators submit corrections
    as JSON Lines in the quarantine folder; only the latest correction per event is used.
    """

    def __init__(self, lake: Lakehouse):
        super().__init__(lake.spark, lake.root.path)
        self.lake = lake

    def _corrections(self) -> DataFrame:
        corrections_df = self.spark.read.json(
            self.lake.path(QUARANTINE_FOLDER),
            INPUT_TABLE_SCHEMAS["quarantine_corrections"],
        )
        return corrections_df.withColumn(
            "submitted_at", F.col("_metadata.file_modification_time")
        )

    def stored(self, name: str) -> DataFrame:
        """Read the table from the lakehouse. The events table includes its partition columns."""
        if name == "streaming_landing":
            return ingest_landing_files(self.lake).read()
        if name == "quarantine_corrections":
            return self._corrections().where("correction_id IS NOT NULL")
        df = self.lake.table(_qualify_table_name(name)).read(with_layout=name == EVENTS)
        if name == "quarantine_records":
            latest_corrections_df = greatest_per_key(
                self._corrections(), ["payload"], ["submitted_at"]
            )
            return lookup(
                df, latest_corrections_df.select("payload", "correction"), ["payload"]
            )
        if name in DIMENSION_KEYS:
            keys = DIMENSION_KEYS[name]
            return greatest_per_key(
                df.dropna(subset=keys), keys, ["_ingestion_timestamp"]
            )
        return df

    def __getitem__(self, name: str) -> DataFrame:
        if name == "raw_files":
            return read_deliveries(self.spark, self.lake.path(RAW_FILES_FOLDER))
        return super().__getitem__(name)

    def stream(self, name: str) -> DataFrame:
        """Stream the landing messages or a table's appended batches. Compaction does not re-emit rows."""
        table = (
            ingest_landing_files(self.lake)
            if name == "streaming_landing"
            else self.lake.table(_qualify_table_name(name))
        )
        reader = self.spark.readStream.schema(INPUT_TABLE_SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(table.folder / f"load=*/{APPENDED_BATCH_PREFIX}*")

    def has(self, name: str) -> bool:
        """Return whether the table has been published."""
        return self.lake.table(_qualify_table_name(name)).current() is not None

    def derived(self, table_name: str) -> DataFrame | None:
        """Read a derived table from the lakehouse, or return None if it has not been published."""
        return self.lake.rows_of(table_name)


def _is_lakehouse(spark: SparkSession, root: str) -> bool:
    return Folder(spark, root).has("observability/run_metrics")


def open_inputs(spark: SparkSession, source: str | Inputs) -> Inputs:
    """Open the input tables at a lakehouse root, a directory of Parquet exports, or `catalog:<prefix>`."""
    if isinstance(source, Inputs):
        return source
    if source.startswith(CATALOG_SCHEME):
        return CatalogInputs(spark, source.removeprefix(CATALOG_SCHEME))
    return (
        LakehouseInputs(Lakehouse.at(spark, source))
        if _is_lakehouse(spark, source)
        else Inputs(spark, source)
    )
