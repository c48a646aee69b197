"""Municipality coverage of the event feed over rolling windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.keys import normalise_municipality_code
from cartilha.functions.rules import MUNICIPALITY_FORMAT
from cartilha.functions.times import DAY, period_number
from cartilha.operators.columns import alias_columns
from cartilha.profiling.columns import DISTINCT_SKETCH_BITS
from cartilha.schemas import EVENTS
from cartilha.sources.inputs import open_inputs

ROLLING_DAYS = (1, 7, 30)


def estimate_rolling_coverage(events: DataFrame) -> DataFrame:
    """Estimate distinct municipalities per rolling window, exploding daily HLL sketches instead of raw events."""
    dated_events = events.select(
        *alias_columns(
            day=period_number("_ingestion_timestamp", DAY),
            id_municipio=normalise_municipality_code(),
        )
    )
    daily_sketches = (
        dated_events.where(MUNICIPALITY_FORMAT)
        .groupBy("day")
        .agg(
            *alias_columns(
                events="count(1)",
                codes=f"hll_sketch_agg(id_municipio, {DISTINCT_SKETCH_BITS})",
            )
        )
    )
    estimates = {
        f"covered_{days}d": f"hll_sketch_estimate(hll_union_agg(codes) FILTER (WHERE age < {days}))"
        for days in ROLLING_DAYS
    }
    rolling_coverage = (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(ROLLING_DAYS) - 1})) AS age"
        )
        .groupBy(F.expr("day + age AS day"))
        .agg(*alias_columns(events="sum(events) FILTER (WHERE age = 0)", **estimates))
    )
    date_spine = dated_events.agg(
        F.expr("sequence(min(day), max(day)) AS days")
    ).selectExpr("explode(days) AS day")
    filled_coverage = date_spine.join(rolling_coverage, "day", "left").fillna(0)
    return filled_coverage.selectExpr(
        "date_from_unix_date(day) AS ingestion_date", "events", *estimates
    )


def approx_rolling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, within 5%, how many municipalities reported in the 1, 7 and 30 days ending on each date."""
    return estimate_rolling_coverage(open_inputs(spark, data_dir)[EVENTS])
