"""Column aliasing, and numeric helpers that avoid subtle pitfalls in Spark's defaults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Sql = str


def aliased_columns(**expressions: Sql | Column) -> list[Column]:
    """Alias each expression to its keyword, for use in ``select``, ``groupBy`` or ``agg``."""
    return [
        expr(f"({value}) AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def double(value: float) -> Sql:
    """Return a double literal. Spark SQL would parse a bare ``0.7`` as a decimal."""
    return f"{float(value)!r}D"


def finite_or_null(number: Sql) -> Sql:
    """Replace NaN and infinite values with null."""
    return f"if(abs({number}) < double('Infinity'), {number}, NULL)"


def round_score(score: Sql) -> Sql:
    """Round a score between 0 and 1 to three decimals, based on its exact binary value.

    ``round`` and ``bround`` use the shortest decimal representation, which can introduce
    false ties.
    """
    return f"double(format_number({score}, 3))"


def round_mean(mean: Sql) -> Sql:
    """Round a mean to one decimal, with ties rounded away from zero.

    The epsilon keeps the rounding of exact ties independent of the summation order.
    """
    return f"round({mean} + signum({mean}) * 1e-9D, 1)"


def percent(part: Sql, total: Sql) -> Sql:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return f"try_divide(100D * {part}, {total})"
