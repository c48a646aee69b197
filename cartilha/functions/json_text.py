"""Strict JSON object parsing that preserves each member's JSON type.

`from_json` alone is too permissive for validation: it ignores text after the object, and it reads both
`5` and `"5"` as the same string and `1.10` as `1.1`. Three preprocessing steps fix this with a single parse:

* every JSON string is prefixed with a marker, so a member's first character identifies its type;
* every number is converted to a string with a different marker, preserving its original text;
* the payload is wrapped in an array and followed by a sentinel, which is the second element only if the
  payload is exactly one value. The sentinel's field name has no marker, so a payload cannot spoof it.

In this module, a *member* is the marked text of a top-level value, or null if the value is missing or null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.functions.rules import matches

_STRING_MARKER = "~"
_NUMBER_MARKER = "#"
_SENTINEL_FIELD = "_seal"
_STRING_AFTER_QUOTE = r'(?:[^"\\]++|\\.)*+"?'
_UP_TO_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_AFTER_QUOTE})*+)'
# Skip numbers followed by a colon, since quoting them would turn them into valid object keys.
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'error')"
)
_ISO_MINUTE = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"
_LOSSLESS_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _parse_json_object(payload: str, object_type: str) -> str:
    marked = f"""regexp_replace({payload}, r'(?s)"({_STRING_AFTER_QUOTE})', '"{_STRING_MARKER}$1')"""
    marked = f"""regexp_replace({marked}, r'(?s){_UP_TO_NUMBER}{_NUMBER}', '$1"{_NUMBER_MARKER}$2"')"""
    envelope = (
        f"""concat('{{"body":[', {marked}, ',{{"{_SENTINEL_FIELD}":"intact"}}]}}')"""
    )
    schema = f"body array<{object_type}>, error string"
    is_valid = f"it.error IS NULL AND get(it.body, 1)['{_SENTINEL_FIELD}'] IS NOT NULL"
    return f"""transform(
        array(from_json({envelope}, '{schema}', {_STRICT_OPTIONS})), it -> if({is_valid}, it.body[0], NULL))[0]"""


def _is_string(member: str) -> str:
    return f"startswith({member}, '{_STRING_MARKER}')"


def extract_named_members(payload: str, names: Sequence[str]) -> Column:
    """Return the named members as a struct, or null if the payload is not a single well-formed JSON object.

    Names are case-sensitive. For duplicate keys, the last value is used.
    """
    marked_fields = ", ".join(f"`{_STRING_MARKER}{name}`: string" for name in names)
    output_fields = ", ".join(f"{name}: string" for name in names)
    members = _parse_json_object(
        payload, f"struct<{marked_fields}, {_SENTINEL_FIELD}: string>"
    )
    return F.expr(
        f"cast({members} AS struct<{output_fields}, {_SENTINEL_FIELD}: string>)"
    )


def extract_all_members(payload: str) -> Column:
    """Return a map of all members by name, or null if the payload is not a single well-formed JSON object."""
    return F.expr(f"""transform(
        array(reverse(map_entries({_parse_json_object(payload, "map<string, string>")}))),
        last_first -> map_from_entries(transform(
            array_distinct(last_first.key),
            name -> (substr(name, 2), last_first[int(array_position(last_first.key, name)) - 1].value))))[0]
    """)


def json_type(member: str) -> Column:
    """Return the member's JSON type: string, number, boolean, object, array or null."""
    return F.expr(f"""
        CASE substr({member}, 1, 1)
            WHEN '{_STRING_MARKER}' THEN 'string'
            WHEN '{{' THEN 'object'
            WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean'
            WHEN 'f' THEN 'boolean'
            ELSE if({member} IS NULL, 'null', 'number')
        END""")


def string_value(member: str) -> Column:
    """Return the member's value if it is a JSON string, otherwise null."""
    return F.expr(f"if({_is_string(member)}, substr({member}, 2), NULL)")


def typed_value(member: str, data_type: str) -> Column:
    """Cast the member to `data_type`, returning null if it is invalid for that type.

    The string type accepts any value, returning non-strings as JSON text. Numbers must be unquoted, and
    integers must be whole and in range. Timestamps must be ISO-8601 date-times with `Z` or an offset.
    """
    is_number = f"startswith({member}, '{_NUMBER_MARKER}')"
    if data_type == "string":
        marker_pattern = (
            f'(?s)("){_STRING_MARKER}({_STRING_AFTER_QUOTE})|"{_NUMBER_MARKER}([^"]*+)"'
        )
        unmarked = f"regexp_replace({member}, r'{marker_pattern}', '$1$2$3')"
        return F.expr(
            f"if({_is_string(member)} OR {is_number}, substr({member}, 2), {unmarked})"
        )
    if data_type == "timestamp":
        with_seconds = matches(
            member, rf"{_STRING_MARKER}{_ISO_MINUTE}:\d\d([.,]\d+)?{_ISO_ZONE}"
        )
        without_seconds = matches(member, f"{_STRING_MARKER}{_ISO_MINUTE}{_ISO_ZONE}")
        return F.expr(f"""try_cast(
            CASE
                WHEN {with_seconds} THEN replace(substr({member}, 2), ',', '.')
                WHEN {without_seconds} THEN regexp_replace({member}, r'{_STRING_MARKER}({_ISO_MINUTE})', '$1:00')
            END AS timestamp)""")
    return F.expr(
        f"try_cast(if({is_number}, substr({member}, 2), NULL) AS {data_type})"
    )


def merge_json_objects(base: Column, patch: Column) -> Column:
    """Merge two JSON objects. Members of `patch` come last, so they take precedence over `base` when parsed.

    Each input must be a well-formed JSON object or null, which is treated as an empty object.
    """
    bodies = [
        F.regexp_extract(text, r"(?s)^\s*\{\s*(.*)\}\s*\z", 1) for text in (base, patch)
    ]
    members = F.concat_ws(",", *[F.nullif(body, F.lit("")) for body in bodies])
    return F.concat(F.lit("{"), members, F.lit("}"))


def to_lossless_json(*columns: Column | str) -> Column:
    """Convert columns to a JSON object that round-trips through `from_json`, including nulls and microseconds."""
    return F.to_json(F.struct(*columns), _LOSSLESS_OPTIONS)
