"""Normalisation of the keys and values shared by all sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.domain import MUNICIPALITY_CODE_DIGITS, NETWORK_LABELS, RATE_SCALES


def normalise_state_code(column: str = "sigla_uf") -> Column:
    """Uppercase the state code and trim spaces. Tabs and line breaks are left for validation to reject."""
    return F.upper(F.trim(column))


def normalise_municipality_code(column: str = "id_municipio") -> Column:
    """Left-pad the code with zeros. Overlong codes are not truncated, which could make them look valid."""
    return F.expr(
        f"lpad({column}, greatest({MUNICIPALITY_CODE_DIGITS}, length({column})), '0')"
    )


def normalised_keys() -> dict[str, Column]:
    """Return the normalised state and municipality columns, for use with `withColumns`."""
    return {
        "sigla_uf": normalise_state_code(),
        "id_municipio": normalise_municipality_code(),
    }


def network_label(column: str = "rede") -> Column:
    """Map a school network code to its label, or null for an unknown code."""
    branches = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in NETWORK_LABELS.items()
    )
    return F.expr(f"CASE {column} {branches} END")


def rate_scale(column: str = "rate_unit") -> Column:
    """Return the divisor that converts a rate in the declared unit to a fraction, or null for an unknown unit."""
    branches = " ".join(
        f"WHEN '{unit}' THEN {scale}" for unit, scale in RATE_SCALES.items()
    )
    return F.expr(f"CASE {column} {branches} END")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs({column}) < double('Infinity'), {column}, NULL)")


def hash_digit(text: Column | str) -> Column:
    """Return the first hex digit of the text's SHA-256 as a bucket in 0..15, reproducible across engines."""
    return F.conv(F.substring(F.sha2(text, 256), 1, 1), 16, 10).cast("int")
