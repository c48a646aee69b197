"""Document stores. Publishing always upserts by key, so readers never see a truncated collection."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.functions.json_text import to_lossless_json
from cartilha.operators.columns import alias_columns, with_columns_evaluated_once
from cartilha.operators.merge import merge
from cartilha.schemas import TEXT, build_schema
from cartilha.session import create_local_df, materialize_with_metric
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.tables import SnapshotTable, TableSpec

_PUBLICATIONS_SCHEMA = build_schema(first_publication=TEXT, last_publication=TEXT)


@dataclass(frozen=True)
class Collection:
    """A document collection. `partition_by` lists low-cardinality key fields that a store may partition on."""

    name: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()


class DocumentStore(Protocol):
    """A store that serves documents to applications. Incremental publishing requires an `address` to identify it."""

    address: str | None

    def upsert(
        self, collection: Collection, documents: DataFrame, publication: str
    ) -> int:
        """Upsert one document per row by key, setting all fields including nulls. Return the number of upserts."""


class LakehouseStore:
    """A store that needs no server: each collection is a gold table of keys and JSON documents."""

    address = "lakehouse"

    def __init__(self, lake: Lakehouse):
        self.lake = lake

    def _table(self, collection: Collection) -> SnapshotTable:
        spec = TableSpec(
            f"gold.{collection.name}_documents",
            f"One JSON document per {', '.join(collection.key)}.",
            partitions=lambda: {name: F.col(name) for name in collection.partition_by},
        )
        return self.lake.snapshot(spec)

    def upsert(
        self, collection: Collection, documents: DataFrame, publication: str
    ) -> int:
        """Upsert the documents by key, tracking the first and last publication that wrote each one."""
        table = self._table(collection)
        keys = list(collection.key)
        audit_columns = {
            name: F.lit(publication) for name in _PUBLICATIONS_SCHEMA.names
        }
        output_columns = [
            *keys,
            *alias_columns(
                document=to_lossless_json(*documents.columns), **audit_columns
            ),
        ]
        if table.current() is None:
            # Rebalance before serializing, since the raw fields are much smaller to shuffle than their JSON.
            rebalanced = (
                documents.hint("rebalance", *collection.partition_by)
                if collection.partition_by
                else documents
            )
            return table.publish(
                table.stage(rebalanced.select(*output_columns), arranged=True)
            ).facts["rows"]

        def keep_first_publication(matched: DataFrame, changes: DataFrame) -> DataFrame:
            joined = changes.join(
                matched.selectExpr(*keys, "first_publication AS since"), keys, "left"
            )
            return joined.withColumn(
                "first_publication", F.coalesce("since", "first_publication")
            ).drop("since")

        documents, upsert_count = materialize_with_metric(documents, F.count("*"))
        merge(
            table,
            documents.select(*output_columns),
            keys,
            resolve=keep_first_publication,
        )
        return upsert_count

    def has(self, collection: Collection) -> bool:
        """Return whether the collection has ever been published."""
        return self._table(collection).current() is not None

    def read(self, collection: Collection, schema: StructType) -> DataFrame:
        """Return the parsed document fields, along with `first_publication` and `last_publication`."""
        if not self.has(collection):
            return create_local_df(
                self.lake.spark, [], build_schema(schema, _PUBLICATIONS_SCHEMA)
            )
        parsed = with_columns_evaluated_once(
            self._table(collection).read(), fields=F.from_json("document", schema)
        )
        return parsed.select("fields.*", *_PUBLICATIONS_SCHEMA.names)


def read_collection(
    store: DocumentStore, collection: Collection, upserted_df: DataFrame
) -> DataFrame:
    """Read via `LakehouseStore.read`. For a write-only store, return `upserted_df` with null publication columns."""
    if isinstance(store, LakehouseStore):
        return store.read(collection, upserted_df.schema)
    return upserted_df.withColumns(
        dict.fromkeys(_PUBLICATIONS_SCHEMA.names, F.lit(None).cast("string"))
    )
