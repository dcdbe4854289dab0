"""Parse and validate CSV lines and JSON messages. Bad records get a status instead of raising."""

from pyspark.sql import DataFrame

from haulwatch.functions.columns import Sql, aliased_columns
from haulwatch.functions.parsing import (
    json_number,
    json_present,
    json_string,
    parse_json_object,
    parse_number,
    parse_time,
)
from haulwatch.sources.schemas import FIX_COLUMNS

# The fields of a ping record, in their CSV order.
FIELDS = ("truck_id", "timestamp", "latitude", "longitude", "speed_kmh")
MEASURES = FIELDS[2:]

# Possessive quantifiers keep matching linear, even on kilobytes of malformed input.
_CSV_FIELD = r' *+("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+) *+'
_CSV_RECORD = r"\A" + ",".join([_CSV_FIELD] * len(FIELDS)) + r"\z"


def parse_ping_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into a ``status`` and typed ping columns, null unless accepted.

    The status is the first that applies of ``blank``, ``header``, ``bad_shape``, ``bad_key``,
    ``bad_number`` and ``bad_position``, or ``accepted`` if none does.
    """
    record = r"regexp_replace(raw_line, r'\A\x{FEFF}|\r\z', '')"
    unquoted = """if(startswith(field, '"'),
        replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    split_fields = f"""if(record RLIKE r'{_CSV_RECORD}',
        transform(regexp_extract_all(record || ',', r'{_CSV_FIELD},'),
                  field -> nullif(trim({unquoted}), '')),
        NULL)"""
    raw_fields = {name: f"fields[{position}]" for position, name in enumerate(FIELDS)}
    parsed = (
        lines.select("*", *aliased_columns(record=record))
        .select("*", *aliased_columns(fields=split_fields))
        .select(
            "*",
            *aliased_columns(
                truck_id=raw_fields["truck_id"],
                ts=parse_time(raw_fields["timestamp"]),
                **{name: parse_number(raw_fields[name]) for name in MEASURES},
            ),
        )
    )
    format_errors = {
        "blank": "trim(record) = ''",
        "header": f"fields = array({', '.join(map(repr, FIELDS))})",
        "bad_shape": "fields IS NULL",
    }
    is_present = {name: f"{raw_fields[name]} IS NOT NULL" for name in MEASURES}
    return _with_status(parsed, lines.columns, format_errors, is_present)


def parse_ping_messages(messages: DataFrame) -> DataFrame:
    """Parse each JSON ``payload`` into a ``status`` and typed ping columns, null unless accepted.

    The status is the first that applies of ``bad_json``, ``bad_key``, ``bad_number`` and
    ``bad_position``, or ``accepted`` if none does.
    """
    body = parse_json_object("payload", ", ".join(f"{name} variant" for name in FIELDS))
    parsed = messages.select("*", *aliased_columns(body=body)).select(
        "*",
        *aliased_columns(
            truck_id=f"nullif({json_string('body.truck_id')}, '')",
            ts=parse_time(json_string("body.timestamp")),
            **{name: json_number(f"body.{name}") for name in MEASURES},
        ),
    )
    is_present = {name: json_present(f"body.{name}") for name in MEASURES}
    return _with_status(
        parsed, messages.columns, {"bad_json": "body IS NULL"}, is_present
    )


def _with_status(
    parsed: DataFrame,
    passthrough_columns: list[str],
    format_errors: dict[str, Sql],
    is_present: dict[str, Sql],
) -> DataFrame:
    error_conditions = {
        **format_errors,
        "bad_key": "truck_id IS NULL OR ts IS NULL",
        "bad_number": " OR ".join(
            f"({is_present[name]} AND {name} IS NULL)" for name in MEASURES
        ),
        "bad_position": "abs(latitude) > 90 OR abs(longitude) > 180",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition in error_conditions.items()
    )
    return parsed.select(
        "*", *aliased_columns(status=f"CASE {when_clauses} ELSE 'accepted' END")
    ).select(
        *passthrough_columns,
        "status",
        *aliased_columns(
            **{name: f"if(status = 'accepted', {name}, NULL)" for name in FIX_COLUMNS}
        ),
    )
