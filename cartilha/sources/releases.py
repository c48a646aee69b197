"""Atomic releases of gold tables, through a single manifest file and, for SQL readers, a single view.

Each release registers its tables with the release number as a suffix. The `current_release` view unions the latest
release's tables, and each table name is a filtered view over it. Catalyst prunes queries to a single table scan.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from cartilha.session import run_concurrently
from cartilha.sources import catalog
from cartilha.sources.files import last_of
from cartilha.sources.tables import SnapshotTable, Table, Version

RELEASE_POINTER = "gold.current_release"


@dataclass(frozen=True)
class Release:
    """A set of table versions built together from one load."""

    number: int
    load_id: str
    versions: dict[str, Version]
    sources: dict[str, Any] = field(default_factory=dict)


class ReleasedTable(SnapshotTable):
    """A table pinned to the release that was current when it was opened."""

    def __init__(self, table: Table, version: Version):
        super().__init__(table.spark, table.spec, table.folder.path, table.catalog_name)
        self._version = version

    def current(self) -> Version:
        """Return the pinned version."""
        return self._version

    def publish(self, version: Version) -> Version:
        """Raise ValueError, because publishing a single table would expose readers to a mix of two loads."""
        raise ValueError(
            f"{self.spec.name} is part of a release, and changes only with all the others"
        )


class Releases:
    """Manages a lakehouse's releases, using `open_table` to resolve tables by name."""

    def __init__(self, open_table: Callable[[str], Table]):
        self._open = open_table
        self._pointer = open_table(RELEASE_POINTER)

    def current(self) -> Release | None:
        """Return the latest committed release, or None if there is none."""
        release_number = last_of(
            lambda number: self._pointer.folder.has(f"{number:010d}.json")
        )
        if not release_number:
            return None
        manifest = json.loads(
            self._pointer.folder.read_text(f"{release_number:010d}.json")
        )
        versions = {
            name: Version.from_values(version)
            for name, version in manifest.pop("versions").items()
        }
        return Release(versions=versions, **manifest)

    def publish(
        self,
        previous: Release | None,
        load_id: str,
        versions: Mapping[str, Version],
        sources: Mapping[str, Any],
    ) -> Release:
        """Commit the staged versions as a new release. Fails if another release was committed after `previous`."""
        release = Release(
            previous.number + 1 if previous else 1,
            load_id,
            dict(versions),
            dict(sources),
        )
        manifest = vars(release) | {
            "versions": {
                name: version.to_values() for name, version in versions.items()
            }
        }
        self._pointer.folder.write_text(
            f"{release.number:010d}.json", json.dumps(manifest)
        )
        self.register(release)
        return release

    def register(self, release: Release) -> None:
        """Register the release's tables and views in the catalog, unless already registered."""
        spark = self._pointer.spark
        release_view = self._pointer.catalog_name
        if catalog.get_table_property(spark, release_view, "version") == str(
            release.number
        ):
            return
        tables = {
            name.partition(".")[2]: (self._open(name), version)
            for name, version in release.versions.items()
        }

        def register_union_branch(name: str) -> str:
            table, version = tables[name]
            table.register(version, f"{table.catalog_name}__{release.number}")
            row_struct = f"struct({', '.join(version.schema.names)})"
            columns = ", ".join(
                f"{row_struct if alias == name else 'NULL'} AS {alias}"
                for alias in tables
            )
            return f"SELECT '{name}' AS part, {columns} FROM {table.catalog_name}__{release.number}"

        def publish_table_view(name: str) -> None:
            table, version = tables[name]
            view_sql = f"SELECT {name}.* FROM {release_view} WHERE part = '{name}'"
            catalog.create_or_replace_view(
                spark, table.catalog_name, view_sql, version.comment
            )
            if release.number > 2:
                catalog.drop_table(spark, f"{table.catalog_name}__{release.number - 2}")

        union_branches = run_concurrently(
            spark, *(partial(register_union_branch, name) for name in tables)
        )
        catalog.create_or_replace_view(
            spark,
            release_view,
            " UNION ALL ".join(union_branches),
            "All tables of the last release.",
        )
        run_concurrently(spark, *(partial(publish_table_view, name) for name in tables))
        spark.sql(
            f"ALTER VIEW {release_view} SET TBLPROPERTIES ('version' = '{release.number}')"
        )
