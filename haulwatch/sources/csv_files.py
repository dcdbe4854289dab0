"""Read and write pings, labels and decisions as CSV with headers, with lossless round trips.

Booleans are serialized as ``True`` and ``False``, structs as JSON, null as an empty field and the
empty string as ``""``. Columns are matched by name, in any order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from haulwatch.functions.columns import Sql
from haulwatch.functions.parsing import parse_day, parse_wall_clock
from haulwatch.sources.folders import join_path, glob_paths, write_marker
from haulwatch.sources.tables import replacing_writer

# CSV files with line breaks in their values are not splittable. The writer flags them with this
# marker file so that Spark can still read all other files in parallel.
MULTILINE_MARKER_FILE = "_MULTILINE"
ROWS_PER_FILE = 5_000_000
CORRUPT_RECORD_COLUMN = "_unreadable"

# Types that are read as strings and parsed in this module.
_DECODED_TYPES = (StructType, DateType, TimestampNTZType, DoubleType)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default nullValue, Spark also reads "" as null. This sentinel never occurs in the data.
_UNUSED_NULL_TOKEN = "\0null\0"


def write_csv(
    df: DataFrame,
    folder: str,
    name: str,
    column_mapping: Mapping[str, str] | None = None,
) -> None:
    """Write ``folder/NAME.csv`` in overwrite mode. ``column_mapping`` renames columns."""
    path = join_path(folder, f"{name}.csv")
    fields = df.schema.fields
    string_columns = [
        _quote_identifier(f.name) for f in fields if isinstance(f.dataType, StringType)
    ]
    has_line_break = " OR ".join(
        rf"contains({c}, '\n') OR contains({c}, '\r')" for c in string_columns
    )
    observation = Observation()
    encoded_df = (
        df.observe(
            observation, expr(f"count_if({has_line_break or 'false'}) AS line_breaks")
        )
        .selectExpr(*(f"{_encode(f)} AS {_quote_identifier(f.name)}" for f in fields))
        .withColumnsRenamed(dict(column_mapping or {}))
    )
    replacing_writer(encoded_df).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)
    if observation.get["line_breaks"]:
        write_marker(df.sparkSession, path, MULTILINE_MARKER_FILE)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    column_mapping: Mapping[str, str] | None = None,
    multiline: bool = False,
    mark_unreadable: bool = False,
) -> DataFrame:
    """Read a CSV file or folder, which must contain every column in ``schema``.

    Extra columns are appended as strings, and values that fail to parse become null.
    ``mark_unreadable`` adds a struct flagging parse failures in date/time, double and struct columns.
    ``column_mapping`` maps column names to CSV headers where they differ. ``multiline`` allows line
    breaks in quoted values of externally produced files; each file is then read by a single task.
    """
    path, column_mapping = str(path), column_mapping or {}
    options = {
        **_CSV_OPTIONS,
        "multiLine": multiline or bool(glob_paths(spark, path, MULTILINE_MARKER_FILE)),
    }
    expected_fields = {
        column_mapping.get(f.name, f.name): f for f in StructType.fromDDL(schema)
    }
    headers = spark.read.options(**options).csv(path).columns
    missing_columns = [header for header in expected_fields if header not in headers]
    if missing_columns:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing_columns)}")

    file_schema = StructType(
        [StructField(h, _get_storage_type(expected_fields.get(h))) for h in headers]
    )
    reader = spark.read.options(
        **options, enforceSchema=False, nullValue=_UNUSED_NULL_TOKEN
    )
    return reader.csv(path, schema=file_schema).selectExpr(
        *(
            f"{_decode_column(header, f)} AS {_quote_identifier(f.name)}"
            for header, f in expected_fields.items()
        ),
        *(
            _quote_identifier(header)
            for header in headers
            if header not in expected_fields
        ),
        *(
            [f"{_unreadable(expected_fields)} AS {CORRUPT_RECORD_COLUMN}"]
            if mark_unreadable
            else []
        ),
    )


def _unreadable(expected_fields: Mapping[str, StructField]) -> Sql:
    flags = (
        f"'{field.name}', trim({_quote_identifier(header)}) != '' AND {_decode_column(header, field)} IS NULL"
        for header, field in expected_fields.items()
        if isinstance(field.dataType, _DECODED_TYPES)
    )
    return f"named_struct({', '.join(flags)})"


def _encode(field: StructField) -> Sql:
    value = _quote_identifier(field.name)
    match field.dataType:
        case BooleanType():
            return f"initcap(string({value}))"
        case StructType():
            return f"to_json({value})"
        case TimestampNTZType():
            return f"string({value})"
    return value


def _get_storage_type(field: StructField | None):
    if field is None or isinstance(field.dataType, _DECODED_TYPES):
        return StringType()
    return field.dataType


def _decode_column(header: str, field: StructField) -> Sql:
    value = _quote_identifier(header)
    match field.dataType:
        case StructType():
            return f"from_json({value}, '{field.dataType.simpleString()}')"
        case DateType():
            return parse_day(value)
        case TimestampNTZType():
            return parse_wall_clock(value)
        case DoubleType():
            return f"try_cast({value} AS double)"
    return value


def _quote_identifier(name: str) -> Sql:
    return "`" + name.replace("`", "``") + "`"
