"""Helpers for sampling and adding columns to DataFrames with arbitrary column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from haulwatch.functions.columns import unique_column_name
from haulwatch.operators.joins import lookup_join


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unique_column_name("record", df)
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup`` on ``key`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching lookup row as a struct, or null if there is no match.
    The lookup is broadcast only if its measured size is small. Otherwise hot keys are salted.
    """
    key_col = unique_column_name("key", df)
    match_col = unique_column_name("found", df)
    values = struct(*lookup.drop("key").columns)
    packed = lookup.select(col("key").alias(key_col), values.alias(match_col))
    joined = lookup_join(df.withColumn(key_col, key), packed, [key_col], "left")
    return joined.withColumns(build_columns(col(match_col))).drop(key_col, match_col)


def bounded_sample(df: DataFrame, limit: int, share: Column | None = None) -> DataFrame:
    """Sample at most ``limit`` rows for model fitting, selected by content hash.

    Rows are prefiltered with probability ``share``, by default just high enough to fill the sample.
    """
    sample_key = pmod(xxhash64(*df.columns), lit(2**52)) / 2**52
    share = lit(1.1 * limit / max(df.count(), 1)) if share is None else share
    return df.filter(sample_key < share).orderBy(sample_key).limit(limit)
