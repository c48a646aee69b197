"""Test the side outputs and state retention of the streaming jobs."""

import math
from collections import defaultdict

from cartilha import jobs
from tests.rows import STATES, event, event_id, make_message, payload
from tests.support import at, next_run, read_rows, rows_of, stored, values


def test_each_message_is_routed_to_exactly_one_table(spark, given, lake, outages):
    # The truncated payload is synthetic test data.
    payloads = [payload(1), payload(2, sigla_uf="XX"), '{"event_id": "cut']
    data_dir = given(
        streaming_landing=[make_message(i, text) for i, text in enumerate(payloads)],
        uf=STATES,
    )
    outages.survive(lake, lambda: jobs.stream_contract_split(spark, data_dir, lake))

    bronze_df = stored(lake, "bronze.eventos_streaming")
    assert values(bronze_df, "event_id", "_pipeline_run_id") == [
        (event_id(1), lake.run_id)
    ]
    quarantine_df = stored(lake, "observability.quarantine_records")
    assert values(quarantine_df, *quarantine_df.columns) == [
        (lake.run_id, "bronze_streaming", "malformed", payloads[2], at(7, 1)),
        (lake.run_id, "bronze_streaming", "sigla_uf", payloads[1], at(7, 1)),
    ]


def test_duplicates_are_dropped_and_counted_regardless_of_lateness(spark, given, lake):
    first_batch = [
        make_message(1, payload(1)),
        make_message(2, payload(2)),
        make_message(3, payload(2, taxa_alfabetizacao=0.9)),
    ]
    data_dir = given(
        eventos_streaming=[event(1, taxa_alfabetizacao=0.1)],
        streaming_landing=first_batch,
        uf=STATES,
    )
    jobs.stream_dedup_events(spark, data_dir, lake)
    given(
        streaming_landing=[
            make_message(4 + i, payload(2 + i), arrived_at=at(12, 31)) for i in (0, 1)
        ]
    )
    jobs.stream_dedup_events(spark, data_dir, next_run(lake))

    bronze_rows = values(
        stored(lake, "bronze.eventos_streaming"), "event_id", "taxa_alfabetizacao"
    )
    assert bronze_rows == [(event_id(1), 0.1), (event_id(2), 0.5), (event_id(3), 0.5)]
    assert values(
        stored(lake, "observability.run_metrics"), "rows_read", "rows_rejected"
    ) == [(2, 1), (3, 2)]


def test_dedup_state_evicts_ids_older_than_watermark(spark, given, lake):
    def make_event(number, hours, delay=0):
        return event(
            number,
            event_time=at(5, 1, hours=hours),
            _ingestion_timestamp=at(5, 1, hours=hours + delay),
        )

    state_snapshots = []
    for batch in (
        [make_event(1, 0), make_event(2, 24)],
        [make_event(1, 0, delay=24), make_event(3, 25)],
        [make_event(1, 0, delay=25)],
    ):
        outcomes_df = jobs.stream_dedup_bounded_state(
            spark, given(eventos_streaming=batch), lake
        )
        state_snapshots.append(
            values(stored(lake, "observability.remembered_events"), "event_id")
        )
    assert state_snapshots == [
        [event_id(1), event_id(2)],
        [event_id(2), event_id(3)],
        [event_id(2), event_id(3)],
    ]
    assert values(outcomes_df, "outcome") == ["kept", "kept", "kept", "late"]


def test_running_percentiles_overestimate_by_at_most_one_percent(
    spark, awkward, sample, given, lake
):
    delays = defaultdict(list)
    for data_dir in (awkward, sample):
        events = read_rows(data_dir, "eventos_streaming")
        result_df = jobs.approx_delay_percentiles(
            spark, given(eventos_streaming=events), lake
        )
        for row in events:
            if row["event_time"]:
                delays[row["source"]].append(
                    max(
                        (
                            row["_ingestion_timestamp"] - row["event_time"]
                        ).total_seconds(),
                        0,
                    )
                )

    actual = {row["source"]: row for row in rows_of(result_df)}
    assert actual.keys() == delays.keys()
    for source, seconds in delays.items():
        assert (actual[source]["events"], actual[source]["max_seconds"]) == (
            len(seconds),
            max(seconds),
        )
        for percentile in (50, 95, 99):
            exact = sorted(seconds)[math.ceil(len(seconds) * percentile / 100) - 1]
            assert exact <= actual[source][f"p{percentile}_seconds"] <= exact * 1.01


def test_percentile_state_size_is_bounded(spark, given, lake):
    events = [event(i, event_time=at(5, 1, seconds=-100 - i / 50)) for i in range(5000)]
    jobs.approx_delay_percentiles(spark, given(eventos_streaming=events), lake)
    assert (
        stored(lake, "observability.delay_histogram").count() <= math.log(2, 1.01) + 2
    )


def test_json_numeric_literals_are_preserved_verbatim(spark, given):
    valid_literals = [
        "1.0",
        "1.00",
        "1e0",
        "10e-1",
        "35503080.0",
        "1e999",
        "-0",
        '{"a":[1.10,"2.50"]}',
    ]
    payloads = [
        payload(1).replace('"1.0"', literal)
        for literal in [*valid_literals, "01", "1.", "{1:2}"]
    ]
    data_dir = given(
        streaming_landing=[make_message(i, text) for i, text in enumerate(payloads)],
        uf=STATES,
    )
    events = jobs.bronze_stream_events(spark, data_dir).orderBy("message_id").collect()
    assert [row.schema_version for row in events] == [*valid_literals, None, None, None]
    assert values(
        jobs.stream_contract_split(spark, data_dir).where("destination = 'bronze'"),
        "message_id",
    ) == [0]
