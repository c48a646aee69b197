"""Upsert into a table by key, reading and rewriting only the affected partitions."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.columns import union_by_name
from cartilha.operators.joins import (
    filter_by_groups,
    is_broadcastable,
    join_null_safe,
    materialize_with_size,
    split_by_keys,
)
from cartilha.session import run_concurrently
from cartilha.sources.tables import SnapshotTable, Version


def merge(
    table: SnapshotTable,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    resolve: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    rows_move: bool = False,
    sources: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Upsert `changes` into `table` and return the existing rows that matched.

    Both must have one row per key, and matching is null-safe. If given, `resolve(matched, changes)` combines
    the matched rows with the changes, and must return unmatched changes unmodified.
    Set `rows_move` if a key can move between partitions; the table's keys are then scanned to find the rows
    to replace. `sources` is merged into the table version's source metadata.

    The merge is atomic and idempotent: readers see the previous version until it completes, and reapplying
    the same changes yields the same rows. `changes` is read several times, so materialize it first.
    """
    current_version = table.current()
    if current_version is None:
        table.replace(changes, sources)
        return changes.limit(0)

    change_keys = changes.select(*keys)
    can_broadcast, partitions = run_concurrently(
        table.spark,
        lambda: is_broadcastable(change_keys),
        lambda: table.partitions_of(changes),
    )
    lookup_keys = F.broadcast(change_keys) if can_broadcast else change_keys
    if rows_move:
        partitions |= table.partitions_of(
            join_null_safe(table.read(current_version), lookup_keys, keys, "semi")
        )
    merged_sources = current_version.sources | dict(sources or {})
    if not partitions:
        if merged_sources != current_version.sources:
            table.publish(
                replace(
                    current_version,
                    number=current_version.number + 1,
                    sources=merged_sources,
                )
            )
        return changes.limit(0)

    existing = table.read(current_version, partitions)
    # Filtering with a broadcast lets unchanged rows be copied to the new files without a shuffle.
    if can_broadcast:
        matched, unchanged = (
            join_null_safe(existing, lookup_keys, keys, how) for how in ("semi", "anti")
        )
        unmatched_dfs = []
    else:
        candidates, unchanged = split_by_keys(existing, change_keys)
        changes, inserts = split_by_keys(
            changes, materialize_with_size(candidates.select(*keys))
        )
        matched, false_positives = (
            join_null_safe(candidates, changes.select(*keys), keys, how)
            for how in ("semi", "anti")
        )
        unmatched_dfs = [inserts, false_positives]
    output_dfs = [resolve(matched, changes) if resolve else changes, *unmatched_dfs]
    staged = table.stage(
        union_by_name(*(df.select(*existing.columns) for df in output_dfs)),
        unmoved=unchanged,
    )
    table.publish(
        replace(
            table.patched(current_version, partitions, staged), sources=merged_sources
        )
    )
    return matched


def stage_group_replacement(
    table: SnapshotTable,
    groups: DataFrame,
    replacements: DataFrame,
    partitions: Collection[str] | None = None,
) -> Version:
    """Stage an unpublished table version in which the rows of `groups` are replaced with `replacements`.

    `groups` holds one row of key columns per group. Those columns must also determine the partition, unless
    `partitions` is given and covers all groups. Returns the current version if there are no groups.
    """
    current_version = table.current()
    partitions = table.partitions_of(groups) if partitions is None else partitions
    if not partitions:
        return current_version
    candidates, unchanged = split_by_keys(
        table.read(current_version, partitions), groups
    )
    if is_broadcastable(groups):
        false_positives = candidates.limit(0)
    else:
        unmatched_groups = join_null_safe(
            candidates.select(*groups.columns).distinct(),
            groups,
            groups.columns,
            "anti",
        )
        false_positives = filter_by_groups(
            candidates, materialize_with_size(unmatched_groups)
        )
    return table.patched(
        current_version,
        partitions,
        table.stage(false_positives.unionByName(replacements), unmoved=unchanged),
    )


def replace_groups(
    table: SnapshotTable, groups: DataFrame, replacements: DataFrame
) -> None:
    """Atomically delete all existing rows of `groups` and insert any `replacements`."""
    current_version = table.current()
    staged_version = stage_group_replacement(table, groups, replacements)
    if staged_version.number != current_version.number:
        table.publish(staged_version)
