"""Content hashes for rows and tables."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

# Doubles are quantized to this many steps per unit. Means of decimal rates often fall exactly halfway
# between two steps, where rounding would depend on summation order; the irrational offset avoids that.
_QUANTIZATION_SCALE = 1e9
_QUANTIZATION_OFFSET = (5**0.5 - 2) / 2


def row_hash(expressions: Iterable[str]) -> str:
    """Build SQL for a null-safe row hash. Plain `xxhash64` skips nulls, so (1, null) and (null, 1) would collide."""
    return f"xxhash64({', '.join(f'{expr}, {expr} IS NULL' for expr in expressions)})"


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Build a checksum that detects added, removed or changed rows, ignoring row order and floating-point noise."""
    expressions = [
        (
            f"rint({field.name} * {_QUANTIZATION_SCALE}D + {_QUANTIZATION_OFFSET}D)"
            if isinstance(field.dataType, DoubleType)
            else field.name
        )
        for field in fields
    ]
    checksum = f"sum(cast({row_hash(expressions)} AS decimal(28, 0)))"
    return F.expr(f"md5(concat_ws(':', string(count(1)), string({checksum})))")
