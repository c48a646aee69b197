"""Exactly-once file ingestion: each file is claimed in a write-ahead ledger before it is loaded."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.schemas import INPUT_TABLE_SCHEMAS
from cartilha.sources.delivered_files import landed_messages, list_files
from cartilha.sources.lakehouse import LANDING_FOLDER, Lakehouse
from cartilha.sources.layout import by_month
from cartilha.sources.tables import AppendTable, TableSpec

LANDED_FILES = TableSpec(
    "observability.landed_files",
    "The files of the landing folder that have been taken in.",
)
LANDED_MESSAGES = TableSpec(
    "bronze.landed_messages",
    "One row per message of those files, unparsed. Event streams read it.",
    INPUT_TABLE_SCHEMAS["streaming_landing"],
    partitions=lambda: by_month("arrived_at"),
)


class Claim(NamedTuple):
    """A batch of files to load, identified by the same `batch_id` in the ledger and the target table."""

    number: int
    batch_id: str
    files: DataFrame


def claim_new_files(
    ledger: AppendTable, entries: DataFrame, target: AppendTable
) -> Iterator[Claim]:
    """Claim the files not yet in the ledger, and yield the claims that the caller must load.

    `entries` has one row per `file_id`. A claim is written before loading starts, and is committed by
    appending to `target` under its batch id. An uncommitted claim from an interrupted run is yielded first,
    with its original set of files, so no file is lost or loaded twice.
    """

    def format_batch_id(number: int) -> str:
        return f"claim/{ledger.spec.name}/{number}"

    def read_claim(number: int) -> Claim:
        return Claim(
            number, format_batch_id(number), ledger.read_batch(format_batch_id(number))
        )

    last_number = ledger.last_numbered(format_batch_id)
    if last_number and not target.has_batch(format_batch_id(last_number)):
        yield read_claim(last_number)
    new_files = (
        entries.join(ledger.read(), "file_id", "anti") if last_number else entries
    )
    ledger.append(
        new_files.withColumn("claim", F.lit(last_number + 1)),
        format_batch_id(last_number + 1),
    )
    yield read_claim(last_number + 1)


def ingest_landing_files(lake: Lakehouse) -> AppendTable:
    """Split new files in the landing folder into messages, append them, and return the messages table.

    Streaming directly from the folder would skip empty files and could not number lines across file splits.
    """
    messages = lake.log(LANDED_MESSAGES)
    for claim in claim_new_files(
        lake.log(LANDED_FILES),
        list_files(lake.spark, lake.path(LANDING_FOLDER)),
        messages,
    ):
        messages.append(landed_messages(claim.files), claim.batch_id)
    return messages
