"""Consistency check between the reported total rate and the rates of individual school networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import TOTAL_NETWORK
from cartilha.gold.series import compute_yearly_rates
from cartilha.operators.columns import alias_columns
from cartilha.silver.approval import build_approved_records
from cartilha.sources.inputs import open_inputs

CONSISTENCY_TOLERANCE = 0.05


def compare_total_to_networks(rates_df: DataFrame, tolerance: float) -> DataFrame:
    """Compute how far the total rate falls outside the range of network rates, per year and municipality.

    Only groups with a total and at least two networks are included.
    """
    is_single_network = f"rede != {TOTAL_NETWORK}"
    agg_exprs = alias_columns(
        total_rate=f"max(rate) FILTER (WHERE NOT {is_single_network})",
        networks=f"count_if({is_single_network})",
        lowest_rate=f"min(rate) FILTER (WHERE {is_single_network})",
        highest_rate=f"max(rate) FILTER (WHERE {is_single_network})",
    )
    deviation = F.expr(
        "round(greatest(lowest_rate - total_rate, total_rate - highest_rate, 0), 10)"
    )
    comparable_df = (
        rates_df.groupBy("ano", "id_municipio")
        .agg(*agg_exprs)
        .where("total_rate IS NOT NULL AND networks >= 2")
    )
    return comparable_df.withColumns(
        {"outside_by": deviation, "consistent": deviation <= tolerance}
    )


def network_total_consistency(
    spark: SparkSession, data_dir: str, tolerance: float = CONSISTENCY_TOLERANCE
) -> DataFrame:
    """Check that each municipality's total rate lies between the rates of its school networks.

    The total is a weighted mean of the network rates, so a value well outside their range suggests swapped
    network codes, an unreported network or an incorrect rate. Row-level validation cannot detect this.
    """
    return compare_total_to_networks(
        compute_yearly_rates(build_approved_records(open_inputs(spark, data_dir))),
        tolerance,
    )
