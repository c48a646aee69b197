"""Reports on the sources that feed bronze: duplicates, lateness, volume and freshness."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import (
    BATCH_SOURCE,
    DELAY_LIMIT_SECONDS,
    MAX_VOLUME_RATIO,
    MIN_VOLUME_RATIO,
    PERIOD_END,
    RECENT_PERIODS,
)
from cartilha.functions.keys import normalise_state_code
from cartilha.functions.times import (
    DAY,
    HOUR,
    delivery_delay,
    seconds_between,
    non_negative_seconds_between,
    utc_date,
    utc_week,
)
from cartilha.operators.columns import alias_columns
from cartilha.operators.joins import with_membership_flag, lookup
from cartilha.operators.ordered import (
    build_frequency_distribution,
    exact_percentile,
    with_range_slices,
    with_preceding_max,
)
from cartilha.operators.winners import least_per_key
from cartilha.schemas import ASSESSMENTS, EVENT_SCHEMA, EVENTS
from cartilha.session import materialize
from cartilha.sources.inputs import open_inputs

ON_TIME_OBJECTIVE = 0.95
STALE_AFTER_SECONDS = {EVENTS: DAY, ASSESSMENTS: 90 * DAY}


def build_duplicate_report(events_df: DataFrame) -> DataFrame:
    """Classify duplicate events. Ids are counted first, so full payloads are compared only for the few duplicates."""
    id_counts_df = events_df.where("event_id IS NOT NULL").groupBy("event_id").count()
    duplicate_ids_df = materialize(id_counts_df.where("count > 1").select("event_id"))
    aggregations = alias_columns(
        copies="count(1)",
        variants=F.count_distinct(
            F.struct(*(name for name in EVENT_SCHEMA.names if name != "event_id"))
        ),
        files="count(DISTINCT _source_file)",
        first_ingested_at="min(_ingestion_timestamp)",
        last_ingested_at="max(_ingestion_timestamp)",
    )
    kind_expr = """CASE
        WHEN variants > 1 THEN 'conflict'
        WHEN first_ingested_at < last_ingested_at THEN 'resend'
        ELSE 'repeat'
    END"""
    duplicates_df = lookup(events_df, duplicate_ids_df, ["event_id"], "semi")
    return (
        duplicates_df.groupBy("event_id")
        .agg(*aggregations)
        .withColumn("kind", F.expr(kind_expr))
    )


def build_out_of_order_report(events_df: DataFrame) -> DataFrame:
    """Aggregate out-of-order events per producer and day.

    High-water marks are computed per load (source and ingestion timestamp), then joined back to the events.
    """
    valid_df = events_df.where("event_time <= _ingestion_timestamp").select(
        "source", "_ingestion_timestamp", "event_time"
    )
    loads_df = valid_df.groupBy("source", "_ingestion_timestamp").agg(
        F.max("event_time").alias("newest")
    )
    sliced_df = with_range_slices(loads_df, ["source", "_ingestion_timestamp"])
    # A struct join key is null-safe, so loads with a null source still match.
    load_key = F.struct("source", "_ingestion_timestamp").alias("load")
    high_water_marks_df = with_preceding_max(
        sliced_df, ["source"], ["_ingestion_timestamp"], "slice", "newest"
    )
    joined_df = lookup(
        valid_df.select(load_key, "event_time"),
        materialize(high_water_marks_df.select(load_key, "preceding")),
        ["load"],
    )
    aggregations = alias_columns(
        events="count(1)",
        out_of_order="count_if(lateness > 0)",
        over_one_hour=f"count_if(lateness > {HOUR})",
        over_one_day=f"count_if(lateness > {DAY})",
        max_lateness_seconds="max(lateness)",
    )
    return (
        joined_df.withColumn(
            "lateness", non_negative_seconds_between("event_time", "preceding")
        )
        .groupBy(
            "load.source", utc_date("load._ingestion_timestamp").alias("ingestion_date")
        )
        .agg(*aggregations)
    )


def compute_weekly_delays(events_df: DataFrame) -> DataFrame:
    """Compute exact delay percentiles and the on-time share per producer and week, from each event's first delivery."""
    order_cols = ["_ingestion_timestamp", "event_time"]
    deliveries_df = events_df.dropna(subset=["event_id", "event_time"]).select(
        "source", "event_id", *order_cols
    )
    delays_df = least_per_key(deliveries_df, ["source", "event_id"], order_cols).select(
        "source",
        *alias_columns(
            week_start=utc_week("_ingestion_timestamp"), delay=delivery_delay()
        ),
    )
    group_keys = ["source", "week_start"]
    on_time_count = f"sum(if(delay <= {DELAY_LIMIT_SECONDS}, frequency, 0))"
    aggregations = alias_columns(
        events="sum(frequency)",
        **{
            f"p{percentile}_seconds": exact_percentile("delay", percentile)
            for percentile in (50, 95, 99)
        },
        on_time_share=f"{on_time_count} / sum(frequency)",
        slo_met=f"{on_time_count} >= {ON_TIME_OBJECTIVE} * sum(frequency)",
    )
    return (
        build_frequency_distribution(delays_df, group_keys, "delay")
        .groupBy(*group_keys)
        .agg(*aggregations)
    )


def compute_daily_volumes(events_df: DataFrame) -> DataFrame:
    """Compare each producer's daily event count with its trailing mean.

    Events are pre-aggregated by day, so the window functions run over daily counts instead of raw rows.
    """
    ingestion_date = utc_date("_ingestion_timestamp").alias("ingestion_date")
    daily_counts_df = materialize(
        events_df.groupBy("source", ingestion_date).agg(F.count("*").alias("events"))
    )
    source_window = Window.partitionBy("source").orderBy("ingestion_date")
    max_date = daily_counts_df.agg(F.max("ingestion_date")).scalar()
    gap_filled_df = (
        daily_counts_df.withColumn(
            "next_active", F.lead("ingestion_date").over(source_window)
        )
        .withColumn("silent_until", F.coalesce(F.date_sub("next_active", 1), max_date))
        .selectExpr(
            "*", "explode(sequence(0, datediff(silent_until, ingestion_date))) AS later"
        )
        .selectExpr(
            "source",
            "date_add(ingestion_date, later) AS ingestion_date",
            "if(later = 0, events, 0) AS events",
        )
    )
    trailing_sum = F.sum("events").over(source_window.rowsBetween(-RECENT_PERIODS, -1))
    status_expr = f"""CASE
        WHEN recent IS NULL THEN 'warmup'
        WHEN {RECENT_PERIODS} * events < {MIN_VOLUME_RATIO} * recent THEN 'drop'
        WHEN {RECENT_PERIODS} * events > {MAX_VOLUME_RATIO} * recent THEN 'rise'
        ELSE 'normal'
    END"""
    windowed_df = gap_filled_df.withColumn(
        "recent",
        F.when(F.row_number().over(source_window) > RECENT_PERIODS, trailing_sum),
    )
    return windowed_df.select(
        *gap_filled_df.columns,
        *alias_columns(recent_mean=f"recent / {RECENT_PERIODS}", status=status_expr),
    )


def event_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids in bronze, distinguishing identical payloads from conflicting ones."""
    return build_duplicate_report(open_inputs(spark, data_dir)[EVENTS])


def event_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order events per producer and day, to help choose a watermark delay.

    Lateness is relative to the high-water mark: the latest event time in the producer's earlier loads.
    """
    return build_out_of_order_report(open_inputs(spark, data_dir)[EVENTS])


def producer_delay_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each producer's exact weekly delay percentiles, and whether 95% of events arrived within 15 minutes.

    Events are deduplicated, keeping the first delivery.
    """
    return compute_weekly_delays(open_inputs(spark, data_dir)[EVENTS])


def daily_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days, including zero-event days, when a producer's volume deviates over 30% from its trailing 7-day mean."""
    return compute_daily_volumes(open_inputs(spark, data_dir)[EVENTS])


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Report the latest ingestion time per source and state, and flag stale feeds.

    Events are stale after a day, assessments after 90 days. Unknown states are grouped together.
    """
    inputs = open_inputs(spark, data_dir)
    ingested_df = inputs.labelled(ASSESSMENTS, EVENTS).where(
        F.col("_ingestion_timestamp") <= as_of
    )
    feed_keys = alias_columns(
        source=f"if(table_name = '{ASSESSMENTS}', '{BATCH_SOURCE}', source)",
        sigla_uf=F.when(F.col("known_state"), normalise_state_code()),
    )
    aggregations = alias_columns(
        last_ingested_at="max(_ingestion_timestamp)",
        max_event_time="max(event_time) FILTER (WHERE event_time <= _ingestion_timestamp)",
        age_seconds=seconds_between(F.max("_ingestion_timestamp"), F.lit(as_of)),
    )
    threshold_cases = " ".join(
        f"WHEN '{table}' THEN {seconds}"
        for table, seconds in STALE_AFTER_SECONDS.items()
    )
    grouped_feeds = with_membership_flag(
        ingested_df,
        "known_state",
        normalise_state_code(),
        inputs["uf"].select("sigla_uf"),
    ).groupBy("table_name", *feed_keys)
    return grouped_feeds.agg(*aggregations).withColumn(
        "stale", F.expr(f"age_seconds > CASE table_name {threshold_cases} END")
    )
