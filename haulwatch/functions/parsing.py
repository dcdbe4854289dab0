"""Strict string parsers. Spark's casts are too permissive to validate input."""

from haulwatch.functions.columns import Sql, finite_or_null

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_DATETIME_PATTERN = _DATE_PATTERN + r"[ T]\d{2}:\d{2}:\d{2}"
_DECIMAL_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_time(text: Sql) -> Sql:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp with a space or T separator; null if invalid."""
    return rf"if({text} RLIKE r'\A{_DATETIME_PATTERN}\z', try_cast({text} AS timestamp_ntz), NULL)"


def parse_wall_clock(text: Sql) -> Sql:
    """Parse a year-first timestamp with dashes or slashes, ignoring any ``Z`` or UTC offset."""
    # The cast alone would also accept just a year or a year and month.
    return f"if(length({text}) >= 10, try_cast(replace({text}, '/', '-') AS timestamp_ntz), NULL)"


def parse_day(text: Sql) -> Sql:
    """Parse a ``yyyy-MM-dd`` day key, ignoring anything after a space or T; null if invalid."""
    return rf"try_cast(regexp_extract({text}, r'\A *({_DATE_PATTERN})(?:[ T]|\z)') AS date)"


def parse_number(text: Sql) -> Sql:
    """Parse a finite decimal number with optional sign and exponent; null if invalid."""
    return rf"if({text} RLIKE r'\A{_DECIMAL_PATTERN}\z', {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def parse_json_object(text: Sql, fields: str) -> Sql:
    """Parse exactly one JSON object into a struct of ``fields`` (DDL); null if invalid.

    ``from_json`` tolerates both trailing characters and truncated input. To reject these, the text
    is parsed as the first element of an array whose second is a checksum, which must parse intact.
    """
    checksum = f"xxhash64({text})"
    wrapped_json = f"""concat('[', {text}, ',{{"_seal":', {checksum}, '}}]')"""
    items = f"from_json({wrapped_json}, 'array<struct<{fields}, _seal bigint>>', {_STRICT_JSON_OPTIONS})"
    is_valid = f"size(items) = 2 AND get(items, 1)._seal = {checksum}"
    return f"transform(array({items}), items -> if({is_valid}, get(items, 0), NULL))[0]"


def json_string(variant: Sql) -> Sql:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS string), NULL)"


def json_number(variant: Sql) -> Sql:
    """Return a variant's value if it is a JSON number, otherwise null."""
    is_number = f"schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"if({is_number}, try_cast({variant} AS double), NULL)"


def json_present(variant: Sql) -> Sql:
    """Check that a variant is neither SQL null nor JSON null."""
    return f"({variant} IS NOT NULL AND NOT is_variant_null({variant}))"
