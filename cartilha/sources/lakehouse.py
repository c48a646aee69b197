"""A lakehouse: four layers of tables and their working folders under one root."""

import re
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartilha.session import scratch_path
from cartilha.sources import catalog
from cartilha.sources.files import Folder
from cartilha.sources.releases import ReleasedTable, Releases
from cartilha.sources.tables import AppendTable, SnapshotTable, Table, TableSpec

LAYERS = ("bronze", "silver", "gold", "observability")

# Keep checkpoints outside the landing folder, where a stream would read them as events.
RAW_FILES_FOLDER = "bronze.raw_files"
LANDING_FOLDER = "bronze.streaming_landing"
CHECKPOINTS_FOLDER = "observability.checkpoints"
QUARANTINE_FOLDER = "observability.quarantine"
WORKING_FOLDERS = (
    RAW_FILES_FOLDER,
    LANDING_FOLDER,
    CHECKPOINTS_FOLDER,
    QUARANTINE_FOLDER,
)

_CATALOG_PREFIX_FILE = "_catalog_prefix"


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"namespaces, tables and folders need a snake_case name, not {name!r}"
        )
    return name


def _split_qualified_name(qualified_name: str) -> tuple[str, str]:
    layer, _, name = qualified_name.partition(".")
    return _validate_name(layer), _validate_name(name)


class Lakehouse:
    """A handle to the lakehouse at `root`, scoped to one run.

    Tables and folders are addressed as `layer.name`. Each layer maps to the catalog namespace
    `<prefix><layer>`, which lets several lakehouses share a metastore. All writes through this
    object are attributed to `run_id`; open the lakehouse with the same ID to restart a run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_id: str | None = None,
        prefix: str = "",
    ):
        if not root:
            raise ValueError("a lakehouse needs a root folder")
        self.spark = spark
        self.root = Folder(spark, root)
        self.run_id = run_id or str(uuid.uuid4())
        self.prefix = prefix
        self._namespaces: set[str] = set()
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the shared scratch directory, with a unique namespace prefix."""
        return cls(
            spark,
            scratch_path(spark, "lakehouse"),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Lakehouse":
        """Open an existing lakehouse using the catalog prefix saved at its initial setup."""
        folder = Folder(spark, root)
        return cls(
            spark,
            root,
            prefix=(
                folder.read_text(_CATALOG_PREFIX_FILE)
                if folder.has(_CATALOG_PREFIX_FILE)
                else ""
            ),
        )

    def note_prefix(self) -> None:
        """Save the catalog prefix under the lakehouse root, unless one is already saved."""
        if not self.root.has(_CATALOG_PREFIX_FILE):
            self.root.write_text(_CATALOG_PREFIX_FILE, self.prefix)

    def for_run(self, run_id: str | None = None) -> "Lakehouse":
        """Return a handle to the same lakehouse for another run, generating a run ID by default."""
        return Lakehouse(self.spark, self.root.path, run_id, self.prefix)

    def create_namespace(self, layer: str) -> None:
        """Create the layer's catalog namespace if it does not exist."""
        with self._lock:
            if layer not in self._namespaces:
                catalog.create_namespace(
                    self.spark,
                    _validate_name(self.prefix + _validate_name(layer)),
                    self.root / layer,
                )
                self._namespaces.add(layer)

    def catalog_name(self, table_name: str) -> str:
        """Return the table's qualified name in the catalog."""
        return self.prefix + ".".join(_split_qualified_name(table_name))

    def path(self, name: str) -> str:
        """Return the storage path of a table or working folder."""
        return self.root / "/".join(_split_qualified_name(name))

    def create_folder(self, name: str) -> None:
        """Create a working folder if it does not exist."""
        self.root.make("/".join(_split_qualified_name(name)))

    def _own_table(self, spec: TableSpec) -> SnapshotTable:
        return SnapshotTable(
            self.spark, spec, self.path(spec.name), self.catalog_name(spec.name)
        )

    def _opened(self, spec: TableSpec) -> SnapshotTable:
        table = self._own_table(spec)
        release = spec.name.startswith("gold.") and self.releases.current()
        return (
            ReleasedTable(table, release.versions[spec.name])
            if release and spec.name in release.versions
            else table
        )

    @property
    def releases(self) -> Releases:
        """The release manager for gold tables that are published together."""
        return Releases(lambda name: self._own_table(TableSpec(name, "")))

    def table(self, name: str) -> Table:
        """Open a table by name for reading."""
        return self._opened(TableSpec(name, ""))

    def rows_of(self, name: str) -> DataFrame | None:
        """Read the current version of a table, or return None if it does not exist."""
        table = self.table(name)
        version = table.current()
        return table.read(version) if version else None

    def table_names(self) -> list[str]:
        """List the stored tables across all layers."""
        release = self.releases.current()
        standalone_tables = {
            ".".join(path.split("/")[:2]) for path in self.root.glob("*/*/_versions")
        }
        return sorted(standalone_tables.union(release.versions if release else ()))

    def snapshot(self, spec: TableSpec) -> SnapshotTable:
        """Open a snapshot table for overwrites or merges."""
        self.create_namespace(_split_qualified_name(spec.name)[0])
        return self._opened(spec)

    def log(self, spec: TableSpec) -> AppendTable:
        """Open an append-only table, creating it if it is missing and the spec declares a schema."""
        self.create_namespace(_split_qualified_name(spec.name)[0])
        table = AppendTable(
            self.spark,
            spec,
            self.path(spec.name),
            self.catalog_name(spec.name),
            self.run_id,
        )
        if spec.schema:
            table.create()
        return table

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Create or replace a table and return its stored rows."""
        table = self.snapshot(spec)
        return table.read(table.replace(df))
