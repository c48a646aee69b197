"""Run streaming queries with the available-now trigger and exactly-once writes to lakehouse tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cartilha.operators.merge import merge
from cartilha.session import materialize
from cartilha.sources.lakehouse import CHECKPOINTS_FOLDER, Lakehouse
from cartilha.sources.tables import TableSpec

BatchHandler = Callable[[DataFrame, str], object]


def run_available_now(
    lake: Lakehouse,
    checkpoint_name: str,
    stream: DataFrame,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the named checkpoint, then stop.

    `handler` receives each micro-batch and its id. A failed batch is replayed with the same rows and id,
    so writes keyed by the id are idempotent. A batch is recomputed on every action, so a handler that
    reuses an expensive batch should materialize it first.
    """

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        # The query id is stored in the checkpoint, so a new checkpoint never reuses an old batch id.
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch, f"{checkpoint_name}/{query_id}/{batch_number}")

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=f"{lake.path(CHECKPOINTS_FOLDER)}/{checkpoint_name}"
    ).awaitTermination()


def append_stream_to_table(
    lake: Lakehouse,
    spec: TableSpec,
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append the stream to a table exactly once and return the table's contents.

    If `transform` is given, each batch is materialized and then transformed before it is written.
    """
    table = lake.log(spec)

    def append_batch(batch: DataFrame, batch_id: str) -> None:
        table.append(
            transform(materialize(batch, lake.spark)) if transform else batch, batch_id
        )

    run_available_now(lake, spec.name, stream, append_batch)
    return table.read()


def upsert_stream_aggregate(
    lake: Lakehouse, spec: TableSpec, aggregate: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate's changed rows into a table after each batch and return the table's contents."""
    table = lake.snapshot(spec)
    run_available_now(
        lake,
        spec.name,
        aggregate,
        lambda updates, _: merge(table, materialize(updates, lake.spark), keys),
        "update",
    )
    return table.read(table.create(aggregate.schema))
