"""Tests for column expressions: CSV and JSON parsing, keys, validation rules and fingerprints."""

import csv
import io
import json
import random

from pyspark.sql import functions as F

from cartilha.functions import csv_text, json_text, keys, rules
from cartilha.functions.fingerprint import fingerprint
from cartilha.functions.times import utc_date, utc_month, utc_week
from tests.awkward import MALFORMED_JSON
from tests.support import at, rows_of


def evaluate_expression(spark, expression, inputs, data_type="string") -> list:
    """Evaluate the expression with each input as column `x` and return the results in order."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row["y"] for row in rows_of(df.select(expression.alias("y")))]


def assert_maps(spark, expression, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, data_type)))
        == expected
    )


def test_fields_round_trip_through_csv_writer(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a," é\\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_expression(
            spark, csv_text.split_fields("x"), buffer.getvalue().splitlines()
        )
        == records
    )


def test_unclosed_quote_extends_to_end_of_long_line(spark):
    long_text = 'a,""' * 100_000
    assert evaluate_expression(
        spark, csv_text.split_fields("x"), [f'1,"{long_text}']
    ) == [["1", 'a,"' * 100_000]]


def test_only_plain_decimals_parse_as_numbers(spark):
    invalid_cases = dict.fromkeys(
        ["", " 1", "+1", "1.", ".5", "1e3", "NaN", "0,5", "٣", "1\n"]
    )
    assert_maps(
        spark,
        csv_text.typed_value("x", "double"),
        {"-0.25": -0.25, "007": 7.0, **invalid_cases},
    )
    assert_maps(
        spark,
        csv_text.typed_value("x", "int"),
        {"2147483647": 2**31 - 1, "2147483648": None, "1.0": None},
    )


def test_header_line_strips_bom_and_line_ending(spark):
    assert_maps(
        spark,
        csv_text.header_line("x"),
        {"\ufeffa,b\r\n1,2": "a,b", "a": "a", "": "", "\na": ""},
    )


def test_json_object_validation_matches_strict_parser(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    # Synthetic corrupted payloads: every truncation and single-character deletion of a valid object.
    valid_json = json.dumps(
        {"event_id": 'a"\\', "more": [1, {"x": None}, "}"], "ano": -1.5e3}
    )
    corrupted = [
        text
        for i in range(len(valid_json))
        for text in (valid_json[:i], valid_json[:i] + valid_json[i + 1 :])
    ]
    injection_payloads = [
        '{"event_id": "a"}],"body":[{"event_id": "b"}',
        '{"event_id": "a"},{"_seal":"intact"}]}',
    ]
    payloads = [
        valid_json,
        f"\n {valid_json}\r\n",
        *corrupted,
        *injection_payloads,
        *MALFORMED_JSON,
    ]
    is_well_formed = json_text.extract_named_members("x", ["event_id"]).isNotNull()
    assert_maps(
        spark, is_well_formed, {text: is_json_object(text) for text in payloads}
    )


def test_json_member_types_are_preserved(spark):
    def parse_members(data_type, *members):
        payloads_df = spark.createDataFrame(
            [(f'{{"v": {member}}}',) for member in members], "x string"
        )
        parsed_df = payloads_df.select(
            json_text.extract_named_members("x", ["v"]).alias("m")
        )
        return [
            row["v"]
            for row in rows_of(
                parsed_df.select(json_text.typed_value("m.v", data_type).alias("v"))
            )
        ]

    assert parse_members("int", "5", '"5"', "5.0", "true", "2147483648") == [
        5,
        None,
        None,
        None,
        None,
    ]
    assert parse_members("double", "5", "1e-1", '"0.5"', "null") == [
        5.0,
        0.1,
        None,
        None,
    ]
    assert parse_members("string", '"~a"', "7", "true", '{"k":["v"]}') == [
        "~a",
        "7",
        "true",
        '{"k":["v"]}',
    ]
    timestamps = parse_members(
        "timestamp",
        '"2026-07-01T03:00:00+03:00"',
        '"2026-07-01T00:00Z"',
        '"2026-07-01T00:00:00"',
        "17",
    )
    assert timestamps == [at(7, 1), at(7, 1), None, None]


def test_long_json_member_is_not_truncated(spark):
    text = 'é"\\' * 200_000
    parsed_df = spark.createDataFrame([(json.dumps({"v": text}),)], "x string").select(
        json_text.extract_named_members("x", ["v"]).alias("m")
    )
    assert parsed_df.select(json_text.string_value("m.v")).first()[0] == text


def test_municipality_codes_are_padded_without_truncation(spark):
    expected = {
        "350308": "0350308",
        "": "0000000",
        "3550308.0": "3550308.0",
        " 42": "0000 42",
        None: None,
    }
    assert_maps(spark, keys.normalise_municipality_code("x"), expected)


def test_state_code_normalisation_uppercases_and_trims_only_spaces(spark):
    assert_maps(
        spark,
        keys.normalise_state_code("x"),
        {" sp ": "SP", "\tsp": "\tSP", "çe": "ÇE", None: None},
    )


def test_network_codes_map_to_labels(spark):
    labels = {
        0: "total",
        2: "estadual",
        3: "municipal",
        5: "privada",
        1: None,
        None: None,
    }
    assert_maps(spark, keys.network_label("x"), labels, "int")


def test_null_fails_rule_unless_optional(spark):
    checks = {
        "format": rules.optional("x", rules.matches("x", "[A-Z]{2}")),
        "known": "x = 'SP'",
    }
    failures = {"SP": [], "XX": ["known"], "SP\n": ["format", "known"], None: ["known"]}
    assert_maps(spark, rules.all_failed_rules(checks), failures)
    assert_maps(
        spark,
        rules.first_failed_rule(checks),
        {text: next(iter(names), None) for text, names in failures.items()},
    )


def test_calendar_periods_are_in_utc(spark):
    periods = F.array(utc_date("x"), utc_week("x"), utc_month("x")).cast(
        "array<string>"
    )
    expected = {
        at(6, 1, microseconds=-1): ["2026-05-31", "2026-05-25", "2026-05-01"],
        at(6, 1): ["2026-06-01", "2026-06-01", "2026-06-01"],
    }
    assert_maps(spark, periods, expected, "timestamp")


def test_fingerprint_detects_changes_but_ignores_row_order_and_float_error(spark):
    def compute_fingerprint(*rows):
        df = spark.createDataFrame(list(rows), "a int, b int, rate double")
        return df.agg(fingerprint(df.schema)).first()[0]

    first, second = (1, None, 0.1 + 0.2), (2, 2, 0.5)
    assert compute_fingerprint(first, second) == compute_fingerprint(
        second, (1, None, 0.3)
    )
    variants = [
        (first,),
        (first, second, second),
        ((None, 1, 0.3), second),
        ((1, None, 0.3000001), second),
        (),
    ]
    assert len(
        {
            compute_fingerprint(first, second),
            *(compute_fingerprint(*rows) for rows in variants),
        }
    ) == 1 + len(variants)
