"""Line-by-line CSV parsing that preserves each record's line number and raw text.

Spark's CSV reader does not report a line's field count, and accepts `1e3`, `+5` and `NaN` as numbers.
Validation requires exact field counts and strict numeric parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.functions.rules import matches

LINE_END = r"\r?\n"

_FORMATS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": "(?i)true|false",
}
_QUOTED_TEXT = '"((?:[^"]++|"")*+)"?'


def header_line(content: str) -> Column:
    """Return the first line of a file, stripping any byte-order mark."""
    return F.regexp_replace(F.get(F.split(content, LINE_END, 2), 0), "^\ufeff", "")


def data_line_count(content: str) -> Column:
    """Count the non-empty lines after the header."""
    return F.expr(
        f"bigint(size(filter(split({content}, r'{LINE_END}'), (line, i) -> i > 0 AND line != '')))"
    )


def split_fields(line: str) -> Column:
    """Split a CSV line into unquoted fields. An unclosed quote extends to the end of the line."""
    return F.expr(f"""
        if(contains({line}, '"'),
           transform(
               regexp_extract_all(concat(',', {line}), ',((?:{_QUOTED_TEXT})?[^,]*)', 1),
               field -> concat(
                   replace(regexp_extract(field, '^{_QUOTED_TEXT}', 1), '""', '"'),
                   regexp_replace(field, '^{_QUOTED_TEXT}', ''))),
           split({line}, ','))
    """)


def typed_value(text: str, data_type: str) -> Column:
    """Cast a field to `data_type`, returning null if it is empty, malformed or out of range.

    Numbers must use plain decimal notation, and booleans must be `true` or `false` (case-insensitive).
    """
    if data_type == "string":
        return F.expr(f"if({text} = '', NULL, {text})")
    return F.expr(
        f"if({matches(text, _FORMATS[data_type])}, try_cast({text} AS {data_type}), NULL)"
    )


def parse_fields(fields: str, schema: StructType) -> dict[str, Column]:
    """Parse an array of fields into the schema's columns. Missing fields are null; extra fields are ignored."""
    return {
        column.name: typed_value(
            f"get({fields}, {position})", column.dataType.simpleString()
        )
        for position, column in enumerate(schema)
    }
