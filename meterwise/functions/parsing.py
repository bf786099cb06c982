"""Strict parsing of string cells. Invalid values become null instead of raising an error.

Cells are passed as SQL expressions, usually just a column name. Every job applies these rules to
every measure, and Spark builds one SQL string much faster than the equivalent Column expression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.clock import DAY, HOUR, MINUTE

# Validate numbers with a regex, because a plain cast also accepts '1d', '0x1p3' and 'NaN'.
_NUMBER = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
# Fast path: nearly every cell is a plain decimal, cheaper to match and too short to overflow.
_PLAIN_DECIMAL = r"^\d+\.\d*\z"
_PLAIN_LENGTH = 300

# Day/month/year and hour:minute:second, with optional zero padding. Year 0 is invalid.
_DATE = r"^\d\d?/\d\d?/(?!0000)\d{4}\z"
_TIME = r"^(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"

# Sentinel that a meter sends for a missing measurement.
MISSING_MARKER = "?"


def is_number(cell: str) -> Column:
    """Check whether a cell contains a finite decimal number. Never returns null."""
    return F.expr(f"({_is_number_sql(cell)}) IS TRUE")


def count_numbers(cells: str) -> Column:
    """Count the valid numbers in an array of cells."""
    return F.expr(f"array_size(filter({cells}, cell -> {_is_number_sql('cell')}))")


def to_number(cell: str) -> Column:
    """Parse a cell as a double, returning null if it is invalid."""
    return F.expr(
        f"CASE WHEN {_is_number_sql(cell)} THEN try_cast({cell} AS double) END"
    )


def is_blank(cell: str) -> Column:
    """Check whether a cell is null or an empty string."""
    return F.expr(f"{cell} IS NULL OR {cell} = ''")


def to_timestamp(date: str, time: str) -> Column:
    """Parse date and time cells into a UTC timestamp, returning null if either is invalid."""
    day, month, year = _split_three_parts_sql(date, "/")
    hour, minute, second = (
        f"int({part})" for part in _split_three_parts_sql(time, ":")
    )
    days = (
        f"bigint(unix_date(try_cast(concat_ws('-', {year}, {month}, {day}) AS date)))"
    )
    return F.expr(
        f"CASE WHEN {date} RLIKE r'{_DATE}' AND {time} RLIKE r'{_TIME}' THEN "
        f"timestamp_seconds({days} * {DAY} + {hour} * {HOUR} + {minute} * {MINUTE} + {second}) END"
    )


def to_iso_date(cell: Column) -> Column:
    """Parse a column of strict ``yyyy-MM-dd`` dates, returning null for invalid values."""
    return F.when(cell.rlike(_ISO_DATE), cell.try_cast("date"))


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating them once per row regardless of downstream filters.

    Predicate pushdown inlines a projected expression into each filter, so a cell would be parsed
    once for the filter and again for the projection. Generator output is not inlined.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *other_cols, F.inline(F.array(F.struct(*columns)))
    )


def _is_number_sql(cell: str) -> str:
    return (
        f"octet_length({cell}) <= {_PLAIN_LENGTH} AND {cell} RLIKE r'{_PLAIN_DECIMAL}' OR "
        f"{cell} RLIKE r'{_NUMBER}' AND abs(try_cast({cell} AS double)) < double('inf')"
    )


def _split_three_parts_sql(cell: str, separator: str) -> tuple[str, str, str]:
    return (
        f"substring_index({cell}, '{separator}', 1)",
        f"substring_index(substring_index({cell}, '{separator}', 2), '{separator}', -1)",
        f"substring_index({cell}, '{separator}', -1)",
    )
