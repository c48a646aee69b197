"""Partition columns for tables whose values are not validated.

A file with misaligned columns can contain a million distinct "years". To bound partition cardinality,
all invalid values go to a single fallback partition. The original column values are left unchanged.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import FIRST_YEAR, LAST_YEAR
from cartilha.functions.keys import normalise_state_code
from cartilha.functions.rules import VALID_YEAR
from cartilha.functions.times import utc_date


def by_state(column: str = "sigla_uf") -> dict[str, Column]:
    """Partition by two-letter state code, falling back to `other` for any other value."""
    state = normalise_state_code(column)
    return {
        "sigla_uf_part": F.when(state.rlike(r"^[A-Z]{2}\z"), state).otherwise("other")
    }


def by_year_and_state(column: str = "sigla_uf") -> dict[str, Column]:
    """Partition by year (0 if invalid), then by state."""
    return {"ano_part": F.expr(f"if({VALID_YEAR}, ano, 0)"), **by_state(column)}


def by_month(timestamp_col: str) -> dict[str, Column]:
    """Partition by UTC month (e.g. 202606), falling back to 0 for null or out-of-range years."""
    date = utc_date(timestamp_col)
    year = F.year(date)
    return {
        "month_part": F.when(
            year.between(FIRST_YEAR, LAST_YEAR), year * 100 + F.month(date)
        ).otherwise(0)
    }


def by_leading_year_and_state(key: Column) -> dict[str, Column]:
    """Like `by_year_and_state`, using the first two fields of a `|`-delimited key. Equal keys share a partition."""
    year = F.substring_index(key, "|", 1).try_cast("int")
    state = F.regexp_extract(key, r"^[^|]*\|([A-Z]{2})(?:\||\z)", 1)
    return {
        "ano_part": F.when(year.between(FIRST_YEAR, LAST_YEAR), year).otherwise(0),
        "sigla_uf_part": F.when(state != "", state).otherwise("other"),
    }


def filter_by_period(
    df: DataFrame,
    timestamp_col: str,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Filter rows to the interval [since, before), pruning partitions if `month_part` is present."""

    def to_month_partition(timestamp: datetime) -> int:
        return int(timestamp.astimezone(timezone.utc).strftime("%Y%m"))

    if since:
        df = df.where(F.col(timestamp_col) >= since)
    if before:
        df = df.where(F.col(timestamp_col) < before)
    if "month_part" in df.columns:
        first_month = to_month_partition(since) if since else 0
        last_month = to_month_partition(before) if before else LAST_YEAR * 100 + 12
        df = df.where(
            f"month_part = 0 OR (month_part >= {first_month} AND month_part <= {last_month})"
        )
    return df
