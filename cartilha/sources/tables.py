"""Plain Parquet tables that stay consistent when a job is interrupted or retried.

Spark writes each load to a new folder, and a single rename commits it:

* a `SnapshotTable` commits a new manifest file that lists the folders to read;
* an `AppendTable` commits a subfolder named after the batch, which makes appends idempotent.

Files are never modified or deleted. Like streaming checkpoints, this requires atomic renames.
"""

import hashlib
import json
import logging
import re
import threading
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.operators.columns import alias_columns, conform_to_schema
from cartilha.session import PARQUET_CODEC, run_concurrently, create_local_df
from cartilha.sources import catalog
from cartilha.sources.files import Folder, last_of

APPENDED_BATCH_PREFIX = "batch=id-"

_LOG = logging.getLogger(__name__)
_CREATE_LOCK = threading.Lock()


@dataclass(frozen=True)
class TableSpec:
    """A table's name (`layer.table`), comment, schema and partitioning.

    `partitions` builds the expression for each partition column. Values become folder names, so they
    must be low-cardinality, non-null numbers, dates or plain words. Partition columns that are not in
    the input data are hidden on read. Rows are rebalanced into well-sized files, so a large
    partition is written by many tasks.
    """

    name: str
    comment: str
    schema: StructType | None = None
    partitions: Callable[[], dict[str, Column]] = dict

    def partition_name(self) -> Column:
        """Return an expression for each row's partition path, which is '' for an unpartitioned table."""
        segments = [
            F.concat(F.lit(f"{name}="), value.cast("string"))
            for name, value in self.partitions().items()
        ]
        return F.concat_ws("/", *segments)


@dataclass(frozen=True)
class Version:
    """A table version as stored in a manifest file, including the metrics observed on write (`facts`).

    After a partial overwrite, `base` is the last fully written version. Jobs record their
    input offsets in `sources`, so that offsets and data are committed atomically.
    """

    number: int
    comment: str
    schema: StructType
    folders: list[str]
    partition_by: list[str] = field(default_factory=list)
    hidden: list[str] = field(default_factory=list)
    facts: dict[str, Any] = field(default_factory=dict)
    base: int | None = None
    sources: dict[str, Any] = field(default_factory=dict)

    @property
    def partitions(self) -> set[str]:
        """The paths of the non-empty partitions."""
        return set(map(_get_partition_path, self.folders))

    def changed_since(self, previous: "Version | None") -> set[str]:
        """Return the partitions added, rewritten or removed since the `previous` version."""
        return set(
            map(
                _get_partition_path,
                set(self.folders) ^ set(previous.folders if previous else ()),
            )
        )

    def folders_of(self, partitions: Collection[str] | None) -> list[str]:
        """Return the folders to read for `partitions` (all if None). A full load is faster to list from its root."""
        if partitions is not None and not self.partitions <= set(partitions):
            return [
                folder
                for folder in self.folders
                if _get_partition_path(folder) in partitions
            ]
        if self.partition_by and self.base is None:
            return sorted({folder.partition("/")[0] for folder in self.folders})
        return self.folders

    def to_values(self) -> dict[str, Any]:
        """Serialise the version to a dict for a manifest file."""
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_values(cls, manifest: Mapping[str, Any]) -> "Version":
        """Deserialise a version from a parsed manifest file."""
        return cls(**{**manifest, "schema": StructType.fromJson(manifest["schema"])})


def _new_load_folder() -> str:
    return f"load={uuid.uuid4()}"


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _compacted_batch_name(batches: Collection[str]) -> str:
    return f"batch=compacted-{_digest(' '.join(sorted(batches)))}"


def _build_stats_columns(facts: Mapping[str, Column]) -> list[Column]:
    return alias_columns(rows="count(1)", **facts)


class Table:
    """Base class for snapshot and append tables that handles manifests, reads and catalog registration."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, path: str, catalog_name: str
    ):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)
        self.catalog_name = catalog_name

    def version(self, number: int) -> Version:
        """Load a published version. Version numbers start at 1."""
        return Version.from_values(
            json.loads(self.folder.read_text(f"_versions/{number:010d}.json"))
        )

    def current(self) -> Version | None:
        """Return the latest published version, or None if the table does not exist."""
        latest = last_of(
            lambda number: self.folder.has(f"_versions/{number:010d}.json")
        )
        return self.version(latest) if latest else None

    def publish(self, version: Version) -> Version:
        """Commit `version`, making it visible to readers. Fails if another writer committed since staging began."""
        self.folder.write_text(
            f"_versions/{version.number:010d}.json", json.dumps(version.to_values())
        )
        self.register(version)
        _LOG.info(
            "published version %d of %s: %s",
            version.number,
            self.spec.name,
            version.facts,
        )
        return version

    def register(self, version: Version, name: str | None = None) -> None:
        """Register `version` in the catalog under `name`, which defaults to the table's catalog name."""
        paths = [self.folder / folder for folder in version.folders]
        location = (
            paths[0]
            if paths and not version.partition_by
            else self.folder.make("empty")
        )
        catalog.create_or_replace_table(
            self.spark,
            name or self.catalog_name,
            version.schema,
            location,
            comment=version.comment,
            properties={
                "version": version.number,
                **({} if version.base else version.facts),
            },
            partition_by=version.partition_by,
            partition_paths=paths,
        )

    def read(
        self,
        version: Version | None = None,
        partitions: Collection[str] | None = None,
        with_layout: bool = False,
    ) -> DataFrame:
        """Read a version (the current one by default), optionally restricted to `partitions`.

        `with_layout` also exposes the partition columns, so that filters on them can prune partitions.
        """
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(
                f"table {self.spec.name} does not exist at {self.folder.path}"
            )
        folders = version.folders_of(partitions)
        if not folders:
            return create_local_df(self.spark, [], version.schema).drop(*version.hidden)
        discover_partitions = version.partition_by or with_layout
        read_options = (
            {"basePath": self.folder.path}
            if discover_partitions
            else {"recursiveFileLookup": "true"}
        )
        reader = self.spark.read.schema(version.schema).options(**read_options)
        df = reader.parquet(*(self.folder / name for name in folders))
        return (
            df
            if with_layout
            else df.select(
                *(name for name in version.schema.names if name not in version.hidden)
            )
        )


class SnapshotTable(Table):
    """A table that supports atomic overwrites of all its data or of selected partitions."""

    def create(self, schema: StructType) -> Version:
        """Create an empty table if it does not exist, and return the current version."""
        return self.current() or self.publish(Version(1, self.spec.comment, schema, []))

    def stage(
        self,
        rows: DataFrame,
        unmoved: DataFrame | None = None,
        *,
        arranged: bool = False,
        **facts: Column,
    ) -> Version:
        """Write the next version without publishing it, observing the row count and the metrics in `facts`.

        `unmoved` holds additional rows read directly from the table's partitions, which need no shuffle.
        Set `arranged` to also skip the shuffle for `rows` when each task already holds only a few table partitions.
        """
        previous = self.current()
        load_folder = _new_load_folder()
        observation = Observation()
        partition_cols = self.spec.partitions()
        output_df = rows.withColumns(partition_cols)
        if partition_cols and not arranged:
            output_df = output_df.hint("rebalance", *partition_cols)
        if unmoved is not None:
            output_df = output_df.unionByName(unmoved.withColumns(partition_cols))
        observed_df = output_df.observe(observation, *_build_stats_columns(facts))
        observed_df.write.partitionBy(*partition_cols).parquet(
            self.folder / load_folder, compression=PARQUET_CODEC
        )
        return Version(
            number=previous.number + 1 if previous else 1,
            comment=self.spec.comment,
            schema=output_df.schema,
            folders=self.folder.glob(
                "/".join([load_folder, *(f"{name}=*" for name in partition_cols)])
            ),
            partition_by=list(partition_cols),
            hidden=[name for name in partition_cols if name not in rows.columns],
            facts=observation.get,
        )

    def replace(
        self, rows: DataFrame, sources: Mapping[str, Any] | None = None, **facts: Column
    ) -> Version:
        """Create the table from `rows`, or overwrite its data and schema."""
        return self.publish(
            replace(self.stage(rows, **facts), sources=dict(sources or {}))
        )

    def patched(
        self, previous: Version, partitions: Collection[str], staged: Version
    ) -> Version:
        """Build the next version, overwriting `partitions` with `staged` and reusing the other files of `previous`."""
        retained_folders = [
            folder
            for folder in previous.folders
            if _get_partition_path(folder) not in partitions
        ]
        if conflicting_partitions := staged.partitions & set(
            map(_get_partition_path, retained_folders)
        ):
            raise ValueError(
                f"rows fall into partitions that are to be kept: {sorted(conflicting_partitions)}"
            )
        base = previous.base or previous.number
        folders = retained_folders + staged.folders
        return replace(
            staged,
            number=previous.number + 1,
            base=base,
            folders=folders,
            sources=previous.sources,
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition paths that `rows` map to."""
        return {
            name
            for (name,) in rows.select(self.spec.partition_name()).distinct().collect()
        }


class AppendTable(Table):
    """A table with atomic, idempotent batch appends. Different batches may be appended concurrently.

    Each batch folder contains its partitions and an empty marker file identifying the run that appended it.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        catalog_name: str,
        run_id: str,
    ):
        super().__init__(spark, spec, path, catalog_name)
        self._run_mark = f"_run-{_digest(run_id)}"

    @staticmethod
    def _readable(batch_id: str) -> str:
        return f"{APPENDED_BATCH_PREFIX}{re.sub(r'[^A-Za-z0-9]+', '-', batch_id)[:100]}"

    def _folder_name(self, batch_id: str) -> str:
        return f"{self._readable(batch_id)}-{_digest(batch_id)}"

    def _write(
        self, rows: DataFrame, folder: str, facts: Mapping[str, Column], rebalance: bool
    ) -> dict[str, Any]:
        partition_cols = self.spec.partitions()
        observation = Observation()
        output_df = conform_to_schema(
            rows, self.create(rows.schema).schema
        ).withColumns(partition_cols)
        if rebalance:
            output_df = output_df.hint("rebalance", *partition_cols)
        observed_df = output_df.observe(observation, *_build_stats_columns(facts))
        observed_df.write.partitionBy(*partition_cols).parquet(
            self.folder / folder, compression=PARQUET_CODEC
        )
        return observation.get

    def create(self, schema: StructType | None = None) -> Version:
        """Create an empty table if it does not exist. `schema` is used only if the spec declares none."""
        version = self.current()
        if version:
            return version
        with _CREATE_LOCK:
            load_folder = _new_load_folder()
            self.folder.make(load_folder)
            initial_version = Version(
                1, self.spec.comment, self.spec.schema or schema, [load_folder]
            )
            return self.current() or self.publish(initial_version)

    def batches(self) -> list[str]:
        """List the batch names in the current version."""
        return [
            _get_partition_path(folder)
            for folder in self.folder.glob(f"{self.create().folders[0]}/batch=*")
        ]

    def batches_after(
        self, previous_batches: Collection[str]
    ) -> tuple[list[str], list[str] | None]:
        """Return the current batches and those added since `previous_batches` (None if the table was overwritten)."""
        current_batches = self.batches()
        compacted_name = _compacted_batch_name(previous_batches)
        seen = (
            {compacted_name}
            if compacted_name in current_batches
            else set(previous_batches)
        )
        return current_batches, (
            [name for name in current_batches if name not in seen]
            if seen <= set(current_batches)
            else None
        )

    def read_batches(self, batch_names: Collection[str]) -> DataFrame:
        """Read the named batches (see `batches`) without listing any other folder."""
        version = self.create()
        return self.read(
            replace(
                version,
                folders=[f"{version.folders[0]}/{name}" for name in batch_names],
            )
        )

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the existing data in the partitions that `rows` map to."""
        existing_df = self.read(with_layout=True)
        partition_cols = self.spec.partitions()
        if partition_cols.keys() <= set(existing_df.columns):
            for name, values in zip(
                partition_cols,
                rows.select(*map(F.collect_set, partition_cols.values())).first(),
            ):
                existing_df = existing_df.where(F.col(name).isin(values))
        return existing_df.select(*self.current().schema.names)

    def read_batch(self, batch_id: str) -> DataFrame | None:
        """Read the rows appended under `batch_id`, or return None if there is no such batch."""
        folders = self.folder.glob(f"load=*/{self._folder_name(batch_id)}")
        return self.read(replace(self.current(), folders=folders)) if folders else None

    def has_batch(self, batch_id: str) -> bool:
        """Return whether `batch_id` has been appended, even if it was later compacted."""
        return self.folder.count(f"load=*/{self._folder_name(batch_id)}") > 0

    def has_batch_like(self, id_prefix: str) -> bool:
        """Return whether any appended batch ID starts with `id_prefix`."""
        return self.folder.count(f"load=*/{self._readable(id_prefix)}*") > 0

    def last_numbered(self, make_batch_id: Callable[[int], str]) -> int:
        """Return the highest appended batch number, or 0 if none. Numbers must be consecutive from 1."""
        return last_of(lambda number: self.has_batch(make_batch_id(number)))

    def added_by_run(self, id_prefix: str = "") -> DataFrame:
        """Read this run's batches whose IDs start with `id_prefix`, including those from interrupted attempts."""
        markers = self.folder.glob(
            f"load=*/{self._readable(id_prefix)}*/{self._run_mark}*"
        )
        return self.read(
            replace(
                self.create(), folders=[marker.rpartition("/")[0] for marker in markers]
            )
        )

    def append(self, rows: DataFrame, batch_id: str, **facts: Column) -> dict[str, Any]:
        """Append a batch unless its ID already exists. In both cases, return its `rows` count and `facts` metrics."""
        existing_df = self.read_batch(batch_id)
        if existing_df is not None:
            return existing_df.agg(*_build_stats_columns(facts)).first().asDict()
        # A batch spans few time partitions. With a second partition column, rebalance or every task writes every folder.
        staging_folder = f"_draft-{uuid.uuid4()}"
        metrics = self._write(
            rows, staging_folder, facts, rebalance=len(self.spec.partitions()) > 1
        )
        self.folder.create(f"{staging_folder}/{self._run_mark}", "")
        self.folder.rename(
            staging_folder, f"{self.current().folders[0]}/{self._folder_name(batch_id)}"
        )
        catalog.refresh_table(self.spark, self.catalog_name)
        return metrics

    def _stage(
        self,
        rows: DataFrame,
        batch_name: str,
        facts: Mapping[str, Column],
        rebalance: bool,
    ) -> Version:
        previous = self.create(rows.schema)
        load_folder = _new_load_folder()
        metrics = self._write(rows, f"{load_folder}/{batch_name}", facts, rebalance)
        return replace(
            previous,
            number=previous.number + 1,
            folders=[load_folder],
            facts=metrics,
            base=previous.number,
        )

    def stage_overwrite(self, rows: DataFrame, **facts: Column) -> Version:
        """Stage an unpublished version that replaces all batches with `rows`."""
        return self._stage(rows, f"batch=all-{uuid.uuid4().hex}", facts, rebalance=True)

    def stage_compaction(
        self, rows: DataFrame, batches: Collection[str], rebalance: bool
    ) -> Version:
        """Stage an unpublished version that compacts the `rows` of all `batches` into a single batch."""
        return self._stage(rows, _compacted_batch_name(batches), {}, rebalance)

    def stage_compacted_partitions(
        self, partitions: Mapping[str, DataFrame], batches: Collection[str]
    ) -> Version:
        """Like `stage_compaction`, with one DataFrame per partition. Each task writes one file without sorting."""
        previous = self.create()
        load_folder = _new_load_folder()

        def write_partition(partition_path: str, rows: DataFrame) -> int:
            observation = Observation()
            observed_df = conform_to_schema(rows, previous.schema).observe(
                observation, *_build_stats_columns({})
            )
            observed_df.write.parquet(
                self.folder
                / f"{load_folder}/{_compacted_batch_name(batches)}/{partition_path}",
                compression=PARQUET_CODEC,
            )
            return observation.get["rows"]

        metrics = {
            "rows": sum(
                run_concurrently(
                    self.spark,
                    *(partial(write_partition, *item) for item in partitions.items()),
                )
            )
        }
        return replace(
            previous,
            number=previous.number + 1,
            folders=[load_folder],
            facts=metrics,
            base=previous.number,
        )
