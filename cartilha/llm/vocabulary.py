"""Load published byte-level BPE vocabularies in tiktoken's rank format."""

import base64
import os

from pyspark.sql import SparkSession

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Return a mapping from each token to its id, which is also its merge rank.

    `path` is read through Spark, so it can be on any supported filesystem. Without it, the default file is read from
    the driver's local `$TOKENIZER_DIR`, which does not need to exist on executors.
    """
    if path is not None:
        lines = [line for (line,) in spark.read.text(path).collect()]
    elif "TOKENIZER_DIR" in os.environ:
        with open(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE),
            encoding="ascii",
        ) as file:
            lines = file.read().splitlines()
    else:
        raise ValueError("pass the path of a rank file, or set TOKENIZER_DIR")
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split(" ") for line in lines if line)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks
