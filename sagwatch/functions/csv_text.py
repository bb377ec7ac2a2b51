"""Expressions for parsing CSV text stored in a column, one whole file per row.

``from_csv`` parses a single record against a fixed schema, so it can neither split a file into
records nor use the file's own header. These expressions do both inside the JVM.

A field that starts with a double quote may contain commas, line breaks and doubled quotes up to the
closing quote; anywhere else a quote is literal. Lines end with LF or CRLF. All regex quantifiers are
possessive, so matching takes linear time and constant stack space for input of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED_TEXT}'
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED_TEXT}'
_BOM_AND_EMPTY_LINES = r"(?:\A\x{FEFF})?+(?:\r?\n)*+"

_NEXT_RECORD = rf"\G{_BOM_AND_EMPTY_LINES}(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_FIRST_LINE = rf"\A{_BOM_AND_EMPTY_LINES}([^\r\n]*+(?:\r(?!\n)[^\r\n]*+)*+)"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*)'


def first_line(text: Column) -> Column:
    """Return the first non-empty line after any byte order mark, or null if there is none."""
    return F.nullif(F.regexp_extract(text, _FIRST_LINE, 1), F.lit(""))


def split_records(text: Column) -> Column:
    """Split file contents into raw records, skipping the byte order mark and empty lines."""
    return F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1)


def has_unclosed_quote(record: Column) -> Column:
    """Check for an unclosed quote. Such a record extends to the end of the file, so it is always the last."""
    return ~record.rlike(_CLOSED_RECORD)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them, without trimming whitespace."""
    return F.when(
        record.contains('"'), F.transform(_split_raw_fields(record), _unquote)
    ).otherwise(F.split(record, ","))


def field_count(record: Column) -> Column:
    return F.size(_split_raw_fields(record))


def get_field_by_name(fields: Column | str, header: Column | str, name: str) -> Column:
    """Return the field for the first column called ``name``, or null if the header or record lacks it."""
    return F.get(fields, (F.array_position(header, name) - 1).cast("int"))


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
