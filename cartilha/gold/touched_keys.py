"""Track the indicator keys rewritten by each release, stored as plain Parquet for downstream consumers of the marts."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cartilha.domain import INDICATOR_KEY
from cartilha.session import create_local_df
from cartilha.silver.canonical import SILVER
from cartilha.sources.lakehouse import CHECKPOINTS_FOLDER, Lakehouse
from cartilha.sources.releases import Release


def _affected_keys_path(lake: Lakehouse) -> str:
    return f"{lake.path(CHECKPOINTS_FOLDER)}/touched_keys"


def get_last_full_release(release: Release) -> int:
    """Return the number of the latest full release at or before this one. Full releases record no affected keys."""
    return release.sources.get("last_whole", release.number)


def write_affected_keys(lake: Lakehouse, release_number: int, keys: DataFrame) -> None:
    """Write a release's affected keys before it is published. Output from an aborted attempt only adds extra keys."""
    keys.write.partitionBy("ano").parquet(
        f"{_affected_keys_path(lake)}/release={release_number}/attempt={uuid.uuid4()}"
    )


def read_affected_keys(lake: Lakehouse, release_numbers: Sequence[int]) -> DataFrame:
    """Read the keys affected by the given releases. The result may contain duplicates."""
    schema = StructType([SILVER.schema[name] for name in INDICATOR_KEY])
    if not release_numbers:
        return create_local_df(lake.spark, [], schema)
    reader = lake.spark.read.schema(schema).option(
        "basePath", _affected_keys_path(lake)
    )
    return reader.parquet(
        *(f"{_affected_keys_path(lake)}/release={number}" for number in release_numbers)
    ).select(*INDICATOR_KEY)
