"""Upserts to a remote document database, sent directly from the executors."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.serving.stores import Collection

# Sends one bulk request of (key fields, document) pairs.
BulkUpsert = Callable[[list[tuple[dict, dict]]], object]


@dataclass(frozen=True)
class RemoteStore:
    """A store for any database with bulk upserts. Each task opens its own connection via `connect(collection name)`.

    Upserts are idempotent, so task retries are safe.
    """

    connect: Callable[[str], AbstractContextManager[BulkUpsert]]
    bulk_size: int = 1000
    address: str | None = None

    def upsert(
        self, collection: Collection, documents: DataFrame, publication: str
    ) -> int:
        """Upsert the documents in bulk requests. Only the upsert count is returned to the driver."""

        def upsert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with self.connect(collection.name) as bulk_upsert:
                for batch in batches:
                    for offset in range(0, batch.num_rows, self.bulk_size):
                        chunk = batch.slice(offset, self.bulk_size).to_pylist()
                        bulk_upsert(
                            [
                                ({name: doc[name] for name in collection.key}, doc)
                                for doc in chunk
                            ]
                        )
                    yield pa.record_batch({"upserts": [batch.num_rows]})

        return (
            documents.mapInArrow(upsert_partition, "upserts bigint")
            .agg(F.sum("upserts"))
            .first()[0]
            or 0
        )


@contextmanager
def _connect_mongo_collection(
    uri_variable: str, database: str, collection: str
) -> Iterator[BulkUpsert]:
    try:
        import pymongo
    except ImportError as error:
        raise ImportError(
            "serving to MongoDB needs the pymongo package on the executors"
        ) from error

    with pymongo.MongoClient(os.environ[uri_variable]) as client:
        target = client[database][collection]
        yield lambda pairs: target.bulk_write(
            [
                pymongo.UpdateOne(key, {"$set": document}, upsert=True)
                for key, document in pairs
            ],
            ordered=False,
        )


def create_mongo_store(database: str, uri_variable: str) -> RemoteStore:
    """Create a MongoDB store. Executors read the connection string from the environment variable
    named by `uri_variable`, which keeps it out of the code and out of Spark's plans and logs.
    """
    return RemoteStore(
        partial(_connect_mongo_collection, uri_variable, database),
        address=f"mongodb:{uri_variable}/{database}",
    )
