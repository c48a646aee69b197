"""Streaming health metrics for the event feed: volume, delay and producer inactivity.

All are streaming aggregations that are partially aggregated before the shuffle and are independent
of arrival order. They set no watermark, since an event that is weeks late must still count; their
state grows with the time range and the number of producers, never with the number of events.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import DELAY_LIMIT_SECONDS, MAX_REJECTION_RATE
from cartilha.functions.times import HOUR, delivery_delay, seconds_between
from cartilha.operators.columns import alias_columns
from cartilha.schemas import EVENTS
from cartilha.sources.inputs import open_inputs
from cartilha.sources.lakehouse import Lakehouse
from cartilha.sources.layout import by_month
from cartilha.sources.tables import TableSpec
from cartilha.streaming.events import read_validated_stream
from cartilha.streaming.runner import upsert_stream_aggregate

SILENCE_THRESHOLD_SECONDS = 6 * HOUR
DELAY_BUCKET_RATIO = 1.01


def _by_month() -> dict[str, Column]:
    return by_month("window_start")


INGEST_METRICS = TableSpec(
    "observability.ingest_metrics", "One row per hour of arrival.", partitions=_by_month
)
DELAY_WINDOWS = TableSpec(
    "observability.delay_windows",
    "One row per event hour and producer.",
    partitions=_by_month,
)
PRODUCER_ACTIVITY = TableSpec(
    "observability.signs_of_life",
    "First and last ingestion per producer and six hours.",
)
DELAY_HISTOGRAM = TableSpec(
    "observability.delay_histogram", "Events per producer and 1%-wide range of delay."
)


def _aggregate_by_window(
    df: DataFrame,
    time_col: str,
    window_seconds: int,
    keys: list[str],
    **aggregations: str,
) -> DataFrame:
    windowed = df.groupBy(F.window(time_col, f"{window_seconds} seconds"), *keys).agg(
        *alias_columns(**aggregations)
    )
    return windowed.selectExpr("window.start AS window_start", *keys, *aggregations)


def _with_delay(events: DataFrame) -> DataFrame:
    return events.where("event_time IS NOT NULL").withColumn("delay", delivery_delay())


def find_activity_gaps(activity: DataFrame) -> DataFrame:
    """Return each producer's gaps over the silence threshold, including from its last activity to the stream's end."""
    next_activity = F.lead("first_sign").over(
        Window.partitionBy("source").orderBy("window_start")
    )
    gaps = activity.where("source IS NOT NULL").select(
        "source", *alias_columns(silent_since="last_sign", resumed_at=next_activity)
    )
    stream_end = activity.agg(F.max("last_sign")).scalar()
    gap_seconds = seconds_between("silent_since", F.coalesce("resumed_at", stream_end))
    return gaps.withColumn("silence_seconds", gap_seconds).where(
        f"silence_seconds > {SILENCE_THRESHOLD_SECONDS}"
    )


def compute_histogram_percentiles(histogram: DataFrame) -> DataFrame:
    """Estimate each delay percentile per producer as the maximum delay in the bucket that contains it."""
    producer_window = Window.partitionBy("source")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("events").over(producer_window.orderBy("longest")),
            "total": F.sum("events").over(producer_window),
        }
    )
    percentiles = {
        f"p{pct}_seconds": f"min(longest) FILTER (WHERE so_far * 100 >= total * {pct})"
        for pct in (50, 95, 99)
    }
    return cumulative.groupBy("source").agg(
        *alias_columns(events="sum(events)", max_seconds="max(longest)", **percentiles)
    )


def stream_ingest_metrics(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Track hourly volume, failures and freshness of the landing zone, flagging rejection rates over 5%."""
    hourly_metrics = _aggregate_by_window(
        read_validated_stream(open_inputs(spark, data_dir)),
        "_ingestion_timestamp",
        HOUR,
        [],
        rows_read="count(1)",
        rows_accepted="count(1) - count(rejection_reason)",
        rows_rejected="count(rejection_reason)",
        rows_malformed="count_if(rejection_reason = 'malformed')",
        rejection_rate="count(rejection_reason) / count(1)",
        alert=f"count(rejection_reason) > {MAX_REJECTION_RATE} * count(1)",
        max_event_time="max(if(rejection_reason IS NULL, event_time, NULL))",
    )
    return upsert_stream_aggregate(
        lake or Lakehouse.scratch(spark),
        INGEST_METRICS,
        hourly_metrics,
        ["window_start"],
    )


def stream_delay_windows(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Track event-to-ingestion delay per producer and event hour against a 15-minute SLA.

    Late rows update their original event-time window, so state is never evicted. On a cluster, keep it
    off-heap by setting `spark.sql.streaming.stateStore.providerClass` to the RocksDB provider.
    """
    hourly_delays = _aggregate_by_window(
        _with_delay(open_inputs(spark, data_dir).stream(EVENTS)),
        "event_time",
        HOUR,
        ["source"],
        events="count(1)",
        early_events="count_if(event_time > _ingestion_timestamp)",
        late_events=f"count_if(delay > {DELAY_LIMIT_SECONDS})",
        mean_delay_seconds="avg(delay)",
        max_delay_seconds="max(delay)",
        sla_breached=f"max(delay) > {DELAY_LIMIT_SECONDS}",
    )
    return upsert_stream_aggregate(
        lake or Lakehouse.scratch(spark),
        DELAY_WINDOWS,
        hourly_delays,
        ["window_start", "source"],
    )


def stream_producer_silences(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Detect producers that stop sending for more than six hours, including those still inactive.

    No such gap fits inside a six-hour window, so the stream state only needs the first and last
    ingestion timestamp of each window.
    """
    activity = _aggregate_by_window(
        open_inputs(spark, data_dir).stream(EVENTS),
        "_ingestion_timestamp",
        SILENCE_THRESHOLD_SECONDS,
        ["source"],
        first_sign="min(_ingestion_timestamp)",
        last_sign="max(_ingestion_timestamp)",
    )
    return find_activity_gaps(
        upsert_stream_aggregate(
            lake or Lakehouse.scratch(spark),
            PRODUCER_ACTIVITY,
            activity,
            ["window_start", "source"],
        )
    )


def approx_delay_percentiles(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Track approximate delay percentiles per producer in bounded memory, overestimating by at most 1%.

    Delays are counted in logarithmic buckets that grow by 1%; fewer than 4,500 cover every possible delay.
    """
    events = _with_delay(open_inputs(spark, data_dir).stream(EVENTS))
    bucket = F.expr(
        f"if(delay = 0, -1, ceil(log({DELAY_BUCKET_RATIO}, delay * 1e6))) AS bucket"
    )
    histogram = events.groupBy("source", bucket).agg(
        *alias_columns(events="count(1)", longest="max(delay)")
    )
    stored_histogram = upsert_stream_aggregate(
        lake or Lakehouse.scratch(spark),
        DELAY_HISTOGRAM,
        histogram,
        ["source", "bucket"],
    )
    return compute_histogram_percentiles(stored_histogram)
