"""Look up incoming keys in a large append-only table without shuffling the table."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import is_broadcastable
from cartilha.sources.files import Folder, last_of
from cartilha.sources.tables import AppendTable

BUCKETS = 1024


def _sync_bucketed_index(
    table: AppendTable, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Copy `columns` from new batches into an index table bucketed by `keys`, and return the index.

    A manifest of indexed batches is written after each copy. A failure in between can duplicate rows but loses none.
    """
    spark = table.spark
    folder = Folder(table.spark, table.folder / "_keys")
    latest_version = last_of(lambda version: folder.has(f"{version:010d}.json"))
    manifest = (
        json.loads(folder.read_text(f"{latest_version:010d}.json"))
        if latest_version
        else None
    )
    all_batches, new_batches = table.batches_after(
        manifest["batches"] if manifest else ()
    )
    if manifest is None or new_batches is None:
        manifest = {"copy": uuid.uuid4().hex, "buckets": BUCKETS}
        new_batches = all_batches

    index_name = f"{table.catalog_name}__keys_{manifest['copy']}"
    new_rows = table.read_batches(new_batches).select(*columns)
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {index_name} ({", ".join(" ".join(column) for column in new_rows.dtypes)}) USING parquet
        CLUSTERED BY ({", ".join(keys)}) INTO {manifest["buckets"]} BUCKETS LOCATION {json.dumps(folder.make(manifest["copy"]))}
    """)
    if new_batches:
        new_rows.distinct().repartition(manifest["buckets"], *keys).write.insertInto(
            index_name
        )
        folder.write_text(
            f"{latest_version + 1:010d}.json",
            json.dumps(manifest | {"batches": all_batches}),
        )
    spark.catalog.refreshTable(index_name)
    return spark.table(index_name)


def lookup_stored_rows(
    table: AppendTable, incoming: DataFrame, keys: Sequence[str], *more: str
) -> DataFrame:
    """Return the key and `more` columns of stored rows that match an incoming key, possibly with duplicates.

    A small set of incoming keys is broadcast to filter a scan of those columns. A large one is shuffled to join
    a bucketed index of them, which is created on first use and updated incrementally. Always request the same
    columns for a given table.
    """
    incoming_keys = incoming.select(*keys)
    columns = [*keys, *more]
    if is_broadcastable(incoming_keys):
        return (
            table.read()
            .select(*columns)
            .join(F.broadcast(incoming_keys), list(keys), "semi")
        )
    bucketed_index = _sync_bucketed_index(table, keys, columns)
    return bucketed_index.join(
        incoming_keys.distinct().hint("shuffle_hash"), list(keys), "semi"
    )
