"""Shared codes, keys and thresholds for the literacy data."""

from datetime import datetime, timezone

# Source school network codes and their labels.
NETWORK_LABELS = {0: "total", 2: "estadual", 3: "municipal", 5: "privada"}
TOTAL_NETWORK = 0

# Minimum mean Portuguese score that counts as literate. Changing it requires a new rule version.
LITERACY_CUT = 743
LITERACY_RULE_VERSION = "1.0"

# The supported version of the data contract, and the source name of the yearly assessment.
SCHEMA_VERSION = "1.0"
BATCH_SOURCE = "batch_inep"

FIRST_YEAR = 2000
LAST_YEAR = 2100
MUNICIPALITY_CODE_DIGITS = 7

# Divisor that converts a source rate to a fraction, by declared unit.
RATE_SCALES = {"fraction": 1, "percent": 100}

BUSINESS_KEY = ["ano", "id_municipio", "rede"]
INDICATOR_KEY = ["ano", "sigla_uf", "id_municipio", "rede"]
SERIES_KEY = ["id_municipio", "rede"]

# Service-level thresholds. Spark SQL parses the ratios as decimal literals, so comparisons with counts are exact.
MAX_REJECTION_RATE = 0.05
MIN_VOLUME_RATIO = 0.7
MAX_VOLUME_RATIO = 1.3
RECENT_PERIODS = 7
DELAY_LIMIT_SECONDS = 15 * 60
CLOCK_SKEW_SECONDS = 24 * 60 * 60

# Default reporting period for jobs. Rows ingested at or after its start form the incremental load,
# and ages are measured relative to its end.
PERIOD_START = datetime(2026, 6, 1, tzinfo=timezone.utc)
PERIOD_END = datetime(2026, 7, 1, tzinfo=timezone.utc)
