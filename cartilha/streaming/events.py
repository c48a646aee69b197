"""Parse landing messages into events and validate them against the event contract."""

from pyspark.sql import DataFrame

from cartilha.domain import CLOCK_SKEW_SECONDS, SCHEMA_VERSION
from cartilha.functions import json_text, rules
from cartilha.functions.keys import normalise_state_code
from cartilha.operators.columns import with_columns_evaluated_once
from cartilha.operators.joins import with_membership_flag
from cartilha.schemas import EVENT_SCHEMA
from cartilha.sources.inputs import Inputs

WITHIN_CLOCK_SKEW = f"unix_micros(event_time) - unix_micros(_ingestion_timestamp) <= {CLOCK_SKEW_SECONDS * 10**6}"

EVENT_RULES = {
    "malformed": "well_formed",
    "event_id": rules.matches(
        "event_id", "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    ),
    "event_time": WITHIN_CLOCK_SKEW,
    "schema_version": f"schema_version = '{SCHEMA_VERSION}'",
    "ano": rules.VALID_YEAR,
    "sigla_uf": "known_state",
    "id_municipio": rules.MUNICIPALITY_FORMAT,
    "rede": rules.KNOWN_NETWORK,
    "taxa_alfabetizacao": rules.VALID_RATE,
    "source": "trim(source) != ''",
}


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse payloads into the nine event fields, keeping source metadata and adding a `well_formed` flag.

    A field that cannot be parsed is null and does not affect the others.
    """
    renamed_df = messages.withColumnsRenamed(
        {"file_name": "_source_file", "arrived_at": "_ingestion_timestamp"}
    )
    parsed_df = with_columns_evaluated_once(
        renamed_df,
        members=json_text.extract_named_members("payload", EVENT_SCHEMA.names),
    )
    field_exprs = {
        field.name: json_text.typed_value(
            f"members.{field.name}", field.dataType.simpleString()
        )
        for field in EVENT_SCHEMA
    }
    return with_columns_evaluated_once(parsed_df, **field_exprs).selectExpr(
        *renamed_df.columns, *field_exprs, "members IS NOT NULL AS well_formed"
    )


def validate_events(messages: DataFrame, states: DataFrame) -> DataFrame:
    """Parse and validate events, setting `rejection_reason` to the first failed rule, or null if valid."""
    events = with_membership_flag(
        parse_events(messages),
        "known_state",
        normalise_state_code(),
        states.select("sigla_uf"),
    )
    return events.withColumn(
        "rejection_reason", rules.first_failed_rule(EVENT_RULES)
    ).drop("known_state", "well_formed")


def read_validated_stream(inputs: Inputs) -> DataFrame:
    """Read the landing messages as a stream of validated events, including rejected ones."""
    return validate_events(inputs.stream("streaming_landing"), inputs["uf"])


def filter_valid_events(validated_df: DataFrame) -> DataFrame:
    """Return the events that passed all validation rules."""
    return validated_df.where("rejection_reason IS NULL").drop("rejection_reason")
