"""Parsers for manually entered text cells. Unparseable values become null and never fail a job.

Column names must match the CSV header exactly. The regex patterns below define the accepted formats.
As a fast path, the regex is skipped when a few byte comparisons show that it would not change the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by spreadsheets and data tools. They are matched before trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?:19|20)[0-9]{2}(?:-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}"
_TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_NAME_CELL_PATTERN = rf"(?s)\A{_WHITESPACE_PATTERN}(.*\P{{IsWhite_Space}})"
_NUMBER_CELL_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}({_DECIMAL_PATTERN}){_WHITESPACE_PATTERN}\z"
)
_DATE_CELL_PATTERN = rf"\A{_WHITESPACE_PATTERN}({_DATE_PATTERN})(?:{_TIME_PATTERN})?{_WHITESPACE_PATTERN}\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling names that contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_missing(name: str) -> Column:
    return F.isnull(read_text(name))


def read_text(name: str) -> Column:
    """Return the raw cell text, or null if it is missing."""
    return F.expr(_null_if_missing(name, _cast_to_string(name)))


def read_name(name: str) -> Column:
    """Trim Unicode whitespace, returning null for blank or missing cells. Preserves leading zeros and case."""
    text_sql = _cast_to_string(name)
    is_trimmed = (
        f"{text_sql} BETWEEN '!' AND '~' AND right({text_sql}, 1) BETWEEN '!' AND '~'"
    )
    return F.expr(
        _null_if_missing(
            name, _extract_first_group(text_sql, _NAME_CELL_PATTERN, unless=is_trimmed)
        )
    )


def read_number(name: str) -> Column:
    """Parse a finite decimal in ASCII digits. A plain cast would also accept ``1d``, ``0x1p3`` and ``inf``."""
    text_sql = _cast_to_string(name)
    has_hex_marker = f"contains({text_sql}, 'x') OR contains({text_sql}, 'X')"
    can_skip_regex = f"{text_sql} BETWEEN '+' AND ':' AND {_ends_in_digit(text_sql)} AND NOT ({has_hex_marker})"
    number_sql = f"try_cast({_extract_first_group(text_sql, _NUMBER_CELL_PATTERN, unless=can_skip_regex)} AS double)"
    # Values such as 1e999 overflow to infinity. Multiplying by zero gives NaN, which nanvl maps to null.
    return F.expr(f"nanvl({number_sql} + 0 * {number_sql}, NULL)")


def read_date(name: str) -> Column:
    """Parse a valid ``yyyy-M-d`` or ``yyyy/M/d`` date from 1900 to 2099, discarding any valid time suffix."""
    text_sql = _cast_to_string(name)
    has_iso_hyphens = (
        f"substr({text_sql}, 5, 1) = '-' AND substr({text_sql}, 8, 1) = '-'"
    )
    can_skip_regex = f"octet_length({text_sql}) = 10 AND startswith({text_sql}, '20') AND {has_iso_hyphens} AND {_ends_in_digit(text_sql)}"
    return F.expr(
        f"try_cast(replace({_extract_first_group(text_sql, _DATE_CELL_PATTERN, unless=can_skip_regex)}, '/', '-') AS date)"
    )


def round_to_int(number: Column) -> Column:
    """Round half to even, returning null on 32-bit integer overflow."""
    return F.rint(number).try_cast("int")


def _cast_to_string(name: str) -> str:
    return f"string({quoted(name)})"


def _ends_in_digit(text_sql: str) -> str:
    return f"right({text_sql}, 1) BETWEEN '0' AND '9'"


def _null_if_missing(name: str, value_sql: str) -> str:
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"CASE WHEN {_cast_to_string(name)} NOT IN ({markers}) THEN {value_sql} END"


def _extract_first_group(text_sql: str, pattern: str, unless: str) -> str:
    """Build SQL for the first capture group (null if no match), or the unchanged text where ``unless`` is true."""
    return f"if({unless}, {text_sql}, get(regexp_extract_all({text_sql}, r'{pattern}', 1), 0))"
