"""Incrementally sync a document store to the current release."""

import hashlib

from pyspark.sql import DataFrame

from cartilha.gold.marts import MUNICIPALITY_INDICATOR
from cartilha.gold.touched_keys import get_last_full_release, read_affected_keys
from cartilha.operators.joins import filter_by_groups
from cartilha.serving.documents import INDICATORS, build_indicator_documents
from cartilha.serving.stores import DocumentStore
from cartilha.sources.files import Folder
from cartilha.sources.lakehouse import CHECKPOINTS_FOLDER, Lakehouse
from cartilha.sources.tables import SnapshotTable, Version


def get_changed_documents(
    mart: SnapshotTable, version: Version, affected_keys_df: DataFrame
) -> DataFrame:
    """Build documents from the given mart version for the affected keys, reading only their year partitions."""
    keys_df = affected_keys_df.select(*INDICATORS.key).distinct()
    return build_indicator_documents(
        filter_by_groups(mart.read(version, mart.partitions_of(keys_df)), keys_df)
    )


def serve_release(
    lake: Lakehouse, store: DocumentStore, changes_only: bool = True
) -> int:
    """Upsert the current release's municipality mart, and return the number of documents sent.

    A checkpoint per store records the last fully synced release. Later releases may have been partially written, so
    a document is skipped only if none of them affected it. Pass `changes_only=False` to repair a store that lost data.
    """
    release = lake.releases.current()
    if release is None:
        return 0
    mart = lake.snapshot(MUNICIPALITY_INDICATOR)
    version = release.versions[MUNICIPALITY_INDICATOR.name]
    documents_df = build_indicator_documents(mart.read(version))
    if store.address is None:
        return store.upsert(INDICATORS, documents_df, lake.run_id)

    store_id = hashlib.sha256(store.address.encode()).hexdigest()[:16]
    checkpoints = Folder(
        lake.spark, f"{lake.path(CHECKPOINTS_FOLDER)}/served-{store_id}"
    )
    recent_releases = range(release.number, get_last_full_release(release) - 1, -1)
    if changes_only and (
        last_synced := next(
            (number for number in recent_releases if checkpoints.has(f"{number:010d}")),
            None,
        )
    ):
        documents_df = get_changed_documents(
            mart,
            version,
            read_affected_keys(lake, range(last_synced + 1, release.number + 1)),
        )
    sent_count = store.upsert(INDICATORS, documents_df, lake.run_id)
    checkpoints.make(f"{release.number:010d}")
    return sent_count
