"""Generate small input tables with frequent ties, boundary values and invalid records of every kind.

All data, including the malformed JSON and CSV text, is synthetic.
"""

import json
import random
import uuid
from datetime import timedelta, timezone

from cartilha.schemas import CSV_DATASET_SCHEMAS
from tests.support import at

NAN, INFINITY = float("nan"), float("inf")
STATES = {"SP": "Sudeste", "RJ": "Sudeste", "BA": "Nordeste"}
MUNICIPALITY_CODES = [
    "0000042",
    "0350308",
    *(str(3550300 + 3 * index) for index in range(14)),
]
TASKS = [
    "setup",
    "bronze_batch",
    "bronze_streaming",
    "silver",
    "quality",
    "gold",
    "serving",
    "ml",
    "monitoring",
]

MALFORMED_JSON = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"event_id": "a"}]',
    "{}",
    '{"event_id": "a"',
    '{"event_id": "a"} trailing',
    '{"event_id": "a"}{"event_id": "b"}',
    '{"event_id": "a"},{"event_id": "b"}',
    "{'event_id': 'a'}",
    '{"event_id": "a",}',
    '{"event_id": "a", "ano": NaN}',
    '{"event_id": "a", "ano": 02025}',
    '{"event_id": "a\\q"}',
    '{"event_id": "first", "event_id": "last", "ano": 2025, "ano": "2025", "ANO": 1}',
    '{"event_id": "~marked \\"~quote\\" \\\\", "source": {"~a":["~b",1,null]}, "sigla_uf": true, "": 1}',
    '{"event\\u005fid": "escaped name", "ano": 2147483648, "rede": -3, "taxa_alfabetizacao": 1e-1}',
]
EDGE_CASE_NUMBERS = [" 3", "+3", "3.", ".5", "1e0", "NaN", '"0,5"']
EDGE_CASE_CSV_FIELDS = [
    "",
    '""',
    *EDGE_CASE_NUMBERS,
    '"a""b"',
    '"open',
    'x"y',
    '"a"b',
    "٣",
    "9" * 12,
]
EDGE_CASE_DELAYS = [86400, 86400.000001, -86400, -86400.000001, 3e6, -5]
EDGE_CASE_JSON_FIELDS = [
    {"ano": "2025"},
    {"rede": 2.5},
    {"id_municipio": 3550300},
    {"note": {"rede": []}},
]


class RowGenerator:
    """Generates reproducible random rows from a fixed seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = [
            str(uuid.UUID(int=self.random.getrandbits(128))) for _ in range(900)
        ]

    def pick(self, typical: list, edge_cases: list = (), edge_case_rate: float = 0.08):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else typical
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def keys(self) -> dict:
        code = self.pick(
            [
                *MUNICIPALITY_CODES,
                MUNICIPALITY_CODES[2],
                MUNICIPALITY_CODES[2],
                MUNICIPALITY_CODES[2],
            ]
        )
        state = list(STATES)[int(code) % 3]
        return {
            "ano": self.pick(
                [2019, 2021, 2022, 2023, 2024, 2025, 2026],
                [None, 1999, 2000, 2100, 2101, -5],
            ),
            "sigla_uf": self.pick(
                [state],
                [None, "", "  ", " sp ", "SP\n", "\tSP", "XX", "çe", "RJ", "a/b=c"],
            ),
            "id_municipio": self.pick(
                [code],
                [None, None, "", "42", "350308", "35503001", "3550300\n", "３５"],
            ),
            "rede": self.pick([0, 0, 3, 3, 2, 5], [None, 1, -1]),
        }

    def rate(self) -> float | None:
        typical = [round(self.random.gauss(0.6, 0.02), 2)]
        return self.pick(
            typical,
            [
                None,
                NAN,
                INFINITY,
                -0.0,
                0.0,
                1.0,
                1.0001,
                -0.01,
                81.25,
                0.1,
                0.55,
                0.65,
            ],
            0.2,
        )

    def assessment(self) -> dict:
        load_ts = self.pick(
            [at(3, 1), at(6, 1, microseconds=-1), at(6, 1), at(6, 20)],
            [at(7, 1), at(7, 2), at(4, 2)],
        )
        return {
            **self.keys(),
            "media_portugues": self.pick(
                [700.5, 742.9, 743.0, 760.0], [None, NAN, -INFINITY], 0.2
            ),
            "taxa_alfabetizacao": self.rate(),
            "_source_file": self.pick(["a.csv", "b.csv", "shared"]),
            "_ingestion_timestamp": load_ts,
        }

    def event(self, arrived_at) -> dict:
        delay = self.pick([0, 1.5, 60, 900, 900.000001, 3600], EDGE_CASE_DELAYS, 0.3)
        return {
            "event_id": self.pick(
                self.ids, [None, "", self.ids[0].upper(), self.ids[1] + "\n"]
            ),
            "event_time": self.pick(
                [arrived_at - timedelta(seconds=delay)], [None], 0.03
            ),
            "schema_version": self.pick(["1.0"], [None, "1", "2.0"], 0.04),
            **self.keys(),
            "taxa_alfabetizacao": self.rate(),
            "source": self.pick(
                ["app", "app", "portal"], [None, "", "  ", "APP", "batch_inep"]
            ),
        }

    def events(self) -> list[dict]:
        rows = []
        for _ in range(700):
            hours = self.random.randrange(0, 24 * 45, 3)
            load_ts = at(5, 20, hours=hours, microseconds=self.pick([0], [1, -1]))
            rows.append(
                {
                    **self.event(load_ts),
                    "_source_file": f"e{hours % 40}",
                    "_ingestion_timestamp": load_ts,
                }
            )
        for row in self.random.choices(rows, k=200):
            redelivered_at = row["_ingestion_timestamp"] + timedelta(
                hours=self.pick([0, 0, 3, 24, 500])
            )
            overrides = self.pick(
                [{}],
                [{"taxa_alfabetizacao": self.rate()}, {"_source_file": "shared"}],
                0.5,
            )
            rows.append({**row, "_ingestion_timestamp": redelivered_at, **overrides})
        return self.repeated(
            [*rows, {"_source_file": "empty", "_ingestion_timestamp": at(5, 1)}]
        )

    def payload(self, arrived_at, **overrides) -> str:
        event = {**self.event(arrived_at), **overrides}
        if event["event_time"]:
            local_time = event["event_time"].astimezone(
                timezone(timedelta(hours=self.pick([0, -3, 5.5])))
            )
            iso_ts = [
                local_time.isoformat(),
                local_time.isoformat().replace("+00:00", "Z"),
            ]
            event["event_time"] = self.pick(
                iso_ts,
                ["2026-07-01T10:00:00", "2026-02-30T10:00:00Z", "2026-07-01", 17],
            )
        event |= self.pick([{}], EDGE_CASE_JSON_FIELDS, 0.15)
        event.pop(self.pick([None], list(event), 0.05), None)
        return self.pick(
            [json.dumps(event, indent=self.pick([None], [2]))], MALFORMED_JSON
        )

    def messages(self) -> list[dict]:
        arrival_times = sorted(
            at(7, 1, minutes=self.random.randrange(0, 600, 20)) for _ in range(500)
        )
        payloads = [self.payload(arrived_at) for arrived_at in arrival_times]
        payloads[100 : 100 + len(MALFORMED_JSON)] = MALFORMED_JSON
        payloads[-60:] = self.random.choices(payloads[:-60], k=60)
        return [
            {
                "message_id": 1000 - index,
                "file_name": f"f{index // 3}",
                "arrived_at": arrived_at,
                "payload": payload,
            }
            for index, (arrived_at, payload) in enumerate(zip(arrival_times, payloads))
        ]

    def csv_line(self, columns: list[str], unit: str | None) -> str:
        rate = self.pick(
            [0, 0.5, 1, 50, 100, 100.01]
            if unit == "percent"
            else [0, 0.25, 0.5, 1, 1.01]
        )
        values = {
            **self.keys(),
            "media_portugues": -743.5,
            "taxa_alfabetizacao": rate,
            "nome": '"A, ""B"""',
        }
        fields = [
            str(values.get(name, 1)).replace("None", "").replace("\n", "")
            for name in columns
        ]
        fields = [
            self.pick([field, f'"{field}"'], EDGE_CASE_CSV_FIELDS, 0.05)
            for field in fields
        ]
        return ",".join(self.pick([fields], [fields[:-1], [*fields, ""], [], [" "]]))

    def deliveries(self) -> list[dict]:
        rows = []
        for index in range(90):
            dataset = self.pick(
                ["avaliacao_alfabetizacao"],
                ["uf", "municipio", "meta_municipio", "other"],
                0.35,
            )
            columns = CSV_DATASET_SCHEMAS.get(dataset, CSV_DATASET_SCHEMAS["uf"]).names
            unit = self.pick(["fraction", "percent"], [None, "Percent"], 0.15)
            bad_headers = [
                [],
                [";".join(columns)],
                columns[::-1],
                columns[1:],
                [*columns, "", "x", "x", columns[0]],
            ]
            header = self.pick(["", "\ufeff"]) + ",".join(
                self.pick([columns], bad_headers, 0.25)
            )
            lines = [
                self.csv_line(columns, unit) for _ in range(self.pick([0, 1, 8, 20]))
            ]
            content = self.pick(["\n", "\r\n"]).join([header, *lines]) + self.pick(
                ["", "\n", "\r\n"], ["\r"]
            )
            rows.append(
                {
                    "file_id": index * 37 % 101,
                    "file_name": self.pick([f"file{index}"], ["again", "often"], 0.3),
                    "dataset": dataset,
                    "delivered_at": at(7, 1, hours=self.random.randrange(0, 100, 11)),
                    "rate_unit": unit,
                    "declared_rows": self.pick([len(lines)], [None, 3], 0.3),
                    "content": self.pick(
                        [content], [row["content"] for row in rows[:3]], 0.25
                    ),
                }
            )
        return rows

    def quarantine(self) -> list[dict]:
        ids = self.ids
        edges = list(zip(ids[1:41], ids[:40]))
        edges += [
            (ids[50], ids[51]),
            (ids[51], ids[50]),
            (ids[52], ids[50]),
            (ids[53], ids[53]),
        ]
        edges += [
            (ids[54], "unknown"),
            (ids[55], ""),
            (ids[56], 5),
            (ids[57], "b"),
            (ids[57], "a"),
            (7, ids[0]),
        ]
        payloads = [
            json.dumps({"event_id": child, "original_event_id": parent})
            for child, parent in edges
        ]
        payloads += [*MALFORMED_JSON, *(self.payload(at(6, 30)) for _ in range(200))]
        fixes = [
            None,
            " { } ",
            "{",
            "[]",
            '{"rede": null}',
            '{"ano": 2025, "sigla_uf": "SP"}',
            self.payload(at(6, 30)),
        ]
        fixes += [
            json.dumps({"event_id": str(uuid.UUID(int=index))}) for index in range(4)
        ]
        rows = [
            {
                "run_id": self.pick(["r1", "r2"]),
                "task_name": self.pick(
                    ["bronze_streaming"], ["quality", "bronze_batch"], 0.2
                ),
                "rejection_reason": self.pick(["malformed", "ano", "rede"]),
                "payload": payload,
                "ingestion_timestamp": at(
                    6, self.pick([1, 15, 30]), hours=self.pick([0, 23, 48])
                ),
                "correction": self.pick(fixes),
            }
            for payload in payloads * 2
        ]
        return self.repeated(rows)

    def run_log(self) -> list[dict]:
        attempts = {}
        for run in range(60):
            for step, task in enumerate([*TASKS, "monitor:gold.resumo_uf", "Gold"]):
                for retry in range(self.pick([1], [0, 2, 3], 0.2)):
                    started_at = at(
                        5,
                        30,
                        hours=run // 2 * 3 - 1,
                        minutes=20 * (step + retry * self.pick([-1, 1, 4])),
                    )
                    finished_at = started_at + timedelta(
                        seconds=self.pick([0.5, 60, 1200], [0, -1, 1201], 0.2)
                    )
                    max_event_times = [
                        finished_at - timedelta(seconds=delay)
                        for delay in (900, 900.001)
                    ]
                    attempts[run, task, started_at] = {
                        "run_id": f"run{run * 7 % 60}",
                        "task_name": task,
                        "status": self.pick(
                            ["SUCCESS"], ["FAILED", "RUNNING", "success"]
                        ),
                        "started_at": started_at,
                        "finished_at": self.pick([finished_at], [None]),
                        "rows_read": self.pick([100], [None, 0, 40, 39], 0.2),
                        "rows_written": self.pick([95], [None, 0], 0.2),
                        "rows_rejected": self.pick([5], [None, 6], 0.2),
                        "max_event_time": self.pick([None, *max_event_times]),
                        "schema_version": "1.0",
                        "error_message": self.pick([None], ["line\n" + "𝔢" * 1200]),
                    }
        return self.repeated(list(attempts.values()))

    def line_corrections(self) -> tuple[list[dict], list[dict]]:
        """Generate quarantined CSV lines and silver records, along with their corrections."""
        fixes = [
            *[
                '{"rede": 3}',
                '{"rede": "2", "ano": 2031}',
                '{"sigla_uf": " ba", "rede": 5, "id_municipio": 42}',
                "{}",
            ],
            *[
                '{"rede": 1, "rede": 0, "id_municipio": null}',
                '{"REDE": 3}',
                '{"rede": 3.0}',
                '{"rede": [3]}',
            ],
            *[
                '{"rede": 3, "ano": 2032, "taxa_alfabetizacao": 0.00000010}',
                '{"rede": 3, "taxa_alfabetizacao": 1e-1}',
            ],
        ]
        records, corrections = [], []
        for index in range(200):
            row = {
                name: value
                for name, value in self.assessment().items()
                if not name.startswith("_")
            }
            line = ",".join(
                str(row[name] or "")
                for name in CSV_DATASET_SCHEMAS["avaliacao_alfabetizacao"].names
            )
            task, payload = self.pick(
                [("bronze_batch", line), ("quality", json.dumps(row))], [("ml", line)]
            )
            record = {
                "task_name": task,
                "payload": self.pick([payload], [payload[:-9], f"{payload},"]),
            }
            metadata = {
                "run_id": "r",
                "rejection_reason": "rede",
                "ingestion_timestamp": at(6, 1),
            }
            records += [record | metadata] * (index % 5)
            for _ in range(self.pick([1, 2])):
                unit = self.pick(["fraction", "percent"], [None])
                fix = {
                    "correction": self.pick(fixes, MALFORMED_JSON),
                    "rate_unit": unit,
                }
                corrections.append(
                    {
                        **record,
                        **fix,
                        "correction_id": len(corrections),
                        "submitted_at": at(7, 1),
                    }
                )
        return records, corrections

    def experiments(self) -> list[dict]:
        def generate_metric() -> dict:
            return {
                "name": self.pick(["rmse", "r2"], ["RMSE"]),
                "value": self.pick([0.0, 0.2, 0.3], [None, NAN, -0.0]),
            }

        return [
            {
                "experiment_run_id": run_id,
                "study_id": self.random.randrange(7),
                "model": self.pick(["linear", "mean"], [None]),
                "is_baseline": self.pick([False], [True, None], 0.2),
                "data_version": self.pick(["a", "B", "é"], [None]),
                "status": self.pick(["SUCCESS"], ["FAILED", "success"]),
                "started_at": at(6, self.pick([2, 3], [1])),
                "metrics": self.pick(
                    [[generate_metric() for _ in range(3)]], [None, []]
                ),
            }
            for run_id in range(300)
        ]

    def tables(self) -> dict[str, list[dict]]:
        def pick_target() -> float | None:
            return self.pick([0.5, 0.6, 0.7], [None, NAN, 80.0, 0.0, 1.0], 0.3)

        years = (2023, 2024, 2025, 2030, 2**40)
        municipalities = [
            {
                "id_municipio": code,
                "sigla_uf": self.pick([list(STATES)[int(code) % 3]], ["ZZ"], 0.15),
                "nome": self.pick(['Vila "Nova", d\'Oeste ', "São José"]),
                "populacao": self.pick(
                    [19_999, 20_000, 99_999, 100_000], [None, 0, -1], 0.3
                ),
                "renda_per_capita": self.pick(
                    [self.random.uniform(500, 3000)], [None, NAN], 0.2
                ),
                "pct_rural": self.pick([self.random.random()], [None, INFINITY], 0.2),
            }
            for code in [*MUNICIPALITY_CODES, "7777777"]
        ]
        schools = [
            {
                "id_escola": school_id,
                "ano": year,
                "id_municipio": self.pick(
                    MUNICIPALITY_CODES[1:], [None, "42", "9999999"]
                ),
                "rede": 3,
                "matriculas": self.pick([80, 200, 333], [None, 0, -4], 0.3),
                "docentes": self.pick([4, 9], [None, 0], 0.3),
                "tem_biblioteca": self.pick([True, False, None]),
                "tem_internet": self.pick([True, False, None]),
            }
            for school_id in range(30)
            for year in (2021, 2024, 2500)
        ]
        municipal_targets = [
            {"ano": year, "id_municipio": code, "meta": pick_target()}
            for year in years
            for code in MUNICIPALITY_CODES[1:]
        ]
        tables = {
            "avaliacao_alfabetizacao": self.repeated(
                [self.assessment() for _ in range(900)]
            ),
            "eventos_streaming": self.events(),
            "streaming_landing": self.messages(),
            "raw_files": self.deliveries(),
            "quarantine_records": self.quarantine(),
            "run_metrics": self.run_log(),
            "municipio": municipalities,
            "censo_escolar": self.repeated(schools),
            "meta_municipio": self.repeated(municipal_targets),
            "meta_uf": [
                {"ano": year, "sigla_uf": uf, "meta": pick_target()}
                for year in years
                for uf in ("SP", "BA")
            ],
            "meta_brasil": [{"ano": year, "meta": pick_target()} for year in years],
            "uf": [
                {"sigla_uf": uf, "nome": uf * 2, "regiao": region}
                for uf, region in STATES.items()
            ],
            "experiment_runs": self.experiments(),
            "experiment_studies": [
                {
                    "study_id": index,
                    "name": "rates",
                    "objective": ["rmse", "r2"][index % 2],
                    "maximize": index > 2,
                }
                for index in range(6)
            ],
        }
        rejected_records, tables["quarantine_corrections"] = self.line_corrections()
        tables["quarantine_records"] += rejected_records
        return tables
