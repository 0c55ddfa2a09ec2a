"""Parse raw strings into typed values. Blank or malformed input becomes null instead of raising.

Spark's built-in casts are too permissive (they accept ``2024`` as a date and ``y`` as a boolean), so
input is validated against the accepted format before casting.
"""

from collections.abc import Iterable

from loanloom.functions.sql import in_clause
from loanloom.schema.fields import Field

# Decimals are validated at this precision before being rounded to their storage scale.
EXACT_DECIMAL = "decimal(38,18)"

# Accepted boolean strings (case-insensitive).
TRUE_VALUES = ("1", "true", "t", "yes")
FALSE_VALUES = ("0", "false", "f", "no")

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"


def _matches_pattern(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'^[ \t\r\n]*+(?:{pattern})[ \t\r\n]*+\z'"


def is_blank(column: str) -> str:
    """Check whether a value is null, empty or only spaces."""
    return f"({column} IS NULL OR trim({column}) = '')"


def clean_text(column: str, case: str | None = None) -> str:
    """Trim spaces, replace empty strings with null, and optionally convert to upper or lower case."""
    trimmed = f"trim({column})"
    return f"IF({trimmed} = '', NULL, {f'{case}({trimmed})' if case else trimmed})"


def are_plain_numbers(columns: Iterable[str]) -> str:
    """Check that the columns contain only digits, decimal points, signs and spaces, which Spark casts strictly.

    This fast path runs once per row and lets nearly all rows skip regex validation of each numeric field.
    """
    return rf"concat_ws('', {', '.join(columns)}) RLIKE r'^[\d.+ -]*+\z'"


def parse_int(column: str, is_plain: str = "false") -> str:
    """Parse digits with an optional sign as a 32-bit integer."""
    is_valid_format = _matches_pattern(column, r"[+-]?\d++")
    return f"try_cast(IF({is_plain} OR {is_valid_format}, {column}, NULL) AS int)"


def parse_decimal(column: str, is_plain: str = "false") -> str:
    """Parse decimal or scientific notation to 18 decimal places, for magnitudes below 1e20.

    Exponents of six or more digits bypass the cast, which would try to compute that power of ten.
    Such values overflow to null or underflow to 0. Zero parses as 0 with any exponent.
    """
    is_zero = _matches_pattern(
        column,
        r"[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++|" + _MANTISSA + r"[eE]-0*+\d{6,}",
    )
    is_castable = _matches_pattern(column, _MANTISSA + r"(?:[eE][+-]?0*\d{1,5})?")
    sanitized = f"CASE WHEN {is_plain} THEN {column} WHEN {is_zero} THEN '0' WHEN {is_castable} THEN {column} END"
    return f"try_cast({sanitized} AS {EXACT_DECIMAL})"


def parse_date(column: str) -> str:
    """Parse a valid YYYY-MM-DD date in the year 0001 or later."""
    is_valid_format = _matches_pattern(column, r"(?!0000)\d{4}-\d{2}-\d{2}")
    return f"IF({is_valid_format}, try_cast({column} AS date), NULL)"


def parse_boolean(column: str) -> str:
    """Parse a string in ``TRUE_VALUES`` or ``FALSE_VALUES`` as a boolean."""
    value = f"lower(trim({column}))"
    return f"CASE WHEN {value} {in_clause(TRUE_VALUES)} THEN true WHEN {value} {in_clause(FALSE_VALUES)} THEN false END"


def parse_field(field: Field, is_plain: str = "false") -> str:
    """Parse the field's string column to its declared type. See ``are_plain_numbers`` for ``is_plain``."""
    match field.kind:
        case "int":
            return parse_int(field.name, is_plain)
        case "decimal":
            return parse_decimal(field.name, is_plain)
        case "date":
            return parse_date(field.name)
        case "boolean":
            return parse_boolean(field.name)
        case _:
            return clean_text(field.name, field.case)
