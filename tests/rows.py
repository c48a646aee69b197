"""Factories for valid input rows, so tests override only the fields they need. All values are synthetic."""

import json
import uuid

from cartilha.schemas import ASSESSMENT_SCHEMA, EVENT_SCHEMA
from tests.support import at

STATES = [
    {"sigla_uf": "SP", "nome": "São Paulo", "regiao": "Sudeste"},
    {"sigla_uf": "BA", "nome": "Bahia", "regiao": "Nordeste"},
]
ASSESSMENT_HEADER = ",".join(ASSESSMENT_SCHEMA.names)

_DEFAULT_MEASUREMENT = {
    "ano": 2025,
    "sigla_uf": "SP",
    "id_municipio": "3500001",
    "rede": 0,
    "taxa_alfabetizacao": 0.5,
}


def event_id(number: int) -> str:
    return str(uuid.UUID(int=number))


def municipality(code: str = "3500001", **changes) -> dict:
    return {
        "id_municipio": code,
        "sigla_uf": "SP",
        "nome": f"Vila {code}",
        "populacao": 1000,
        **changes,
    }


def assessment(**changes) -> dict:
    ingestion_metadata = {"_source_file": "a.csv", "_ingestion_timestamp": at(5, 1)}
    return {
        **_DEFAULT_MEASUREMENT,
        "media_portugues": 750.0,
        **ingestion_metadata,
        **changes,
    }


def event(number: int, **changes) -> dict:
    event_metadata = {
        "event_id": event_id(number),
        "event_time": at(5, 1),
        "schema_version": "1.0",
        "source": "app",
    }
    return {
        **_DEFAULT_MEASUREMENT,
        **event_metadata,
        "_source_file": "e.json",
        "_ingestion_timestamp": at(5, 1),
        **changes,
    }


def payload(number: int, **changes) -> str:
    fields = event(number, **changes)
    return json.dumps(
        {name: fields[name] for name in EVENT_SCHEMA.names},
        default=lambda timestamp: timestamp.isoformat(),
    )


def make_message(number: int, text: str, **changes) -> dict:
    return {
        "message_id": number,
        "file_name": "m.json",
        "arrived_at": at(7, 1),
        "payload": text,
        **changes,
    }


def make_delivery(
    number: int, *lines: str, header: str = ASSESSMENT_HEADER, **changes
) -> dict:
    return {
        "file_id": number,
        "file_name": f"file{number}.csv",
        "dataset": "avaliacao_alfabetizacao",
        "delivered_at": at(7, 1, hours=number),
        "rate_unit": "fraction",
        "content": "\n".join([header, *lines]),
        **changes,
    }
