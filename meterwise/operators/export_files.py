"""Validate and load export files from the lines read by :mod:`meterwise.sources.exports`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.columns import MEASURES
from meterwise.functions.parsing import (
    count_numbers,
    to_number,
    to_timestamp,
    with_pushdown_barrier,
)
from meterwise.operators.ordering import with_row_number
from meterwise.sources.storage import checkpoint

_LINE_COLUMNS = ("file_id", "line_no", "meter_id")
# Maps each raw readings column to its header name in an export file.
_HEADER_NAMES = {"date_text": "date", "time_text": "time"} | {
    name: name for name in MEASURES
}


def validation_report(lines: DataFrame) -> DataFrame:
    """Report each file's status, delimiter, and counts of columns, data lines and ragged lines."""
    n_columns = F.coalesce(F.array_size("names"), F.lit(0)).alias("n_columns")
    return lines.groupBy("file_id", "meter_id", "status", "delimiter", n_columns).agg(
        F.count("fields").cast("int").alias("n_data_lines"),
        F.count_if(F.array_size("fields") != F.array_size("names"))
        .cast("int")
        .alias("n_ragged"),
    )


def get_rejected_files(lines: DataFrame) -> DataFrame:
    """Return the :func:`validation_report` for files that cannot be loaded."""
    return validation_report(lines.filter(F.col("status") != "ok"))


def find_files_missing_measures(
    lines: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Find loadable files that lack any of ``measures``, listing the missing ones in ``absent``."""
    missing = F.array_except(F.lit(list(measures)), "names").alias("absent")
    headers = lines.filter(F.col("fields").isNull() & (F.col("status") == "ok"))
    return headers.select("file_id", "meter_id", missing).filter(F.size("absent") > 0)


def extract_raw_fields(
    lines: DataFrame, keep_columns: Sequence[str] = _LINE_COLUMNS
) -> DataFrame:
    """Select ``keep_columns`` and each data line's text fields under their canonical names.

    Lines with more fields than their header are dropped. Empty and missing fields become null.
    """
    has_usable_status = F.col("status").isin("ok", "duplicate_columns")
    usable_lines = lines.filter(
        has_usable_status & (F.array_size("fields") <= F.array_size("names"))
    )
    field_exprs = (f"nullif({name}, '') AS {name}" for name in _HEADER_NAMES)
    return _with_raw_columns(usable_lines).selectExpr(*keep_columns, *field_exprs)


def as_raw_readings(lines: DataFrame) -> DataFrame:
    """Convert lines of loadable files to the ``meter_readings`` schema, numbered by arrival."""
    loadable = lines.filter(F.col("status") == "ok")
    raw = checkpoint(extract_raw_fields(loadable, [*_LINE_COLUMNS, "landed_at"]))
    numbered = with_row_number(
        raw, [], ["landed_at", "file_id", "line_no"], "reading_id"
    )
    received_at = F.col("landed_at").alias("received_at")
    return numbered.select("reading_id", "meter_id", received_at, *_HEADER_NAMES)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Return typed readings from the valid lines of files with status ``ok``.

    A valid line has as many fields as its header, a valid timestamp and a number in every other
    field, including columns that are not selected. Measures missing from the file are null.
    """
    return extract_readings(parse_lines(lines))


def unpivot_measures(
    lines: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot the lines that :func:`clean_lines` accepts into ``measure`` and ``value`` rows.

    Every column except date and time is treated as a measure, unless ``measures`` selects a subset.
    """
    named_fields = F.arrays_zip(
        F.col("names").alias("measure"), F.col("fields").alias("cell")
    )
    unpivoted = (
        _parse_lines(lines)
        .dropna(subset="ts")
        .select("meter_id", "ts", F.inline(named_fields))
    )
    is_selected = ~F.col("measure").isin("date", "time")
    if measures is not None:
        is_selected &= F.col("measure").isin([name.lower() for name in measures])
    return (
        unpivoted.filter(is_selected)
        .withColumn("value", F.col("cell").try_cast("double"))
        .drop("cell")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's measures and drop the raw text. ``ts`` is null for unloadable lines."""
    is_data = F.col("fields").isNotNull().alias("is_data")
    return _parse_lines(lines).select(
        *_LINE_COLUMNS, "status", is_data, "ts", *MEASURES
    )


def extract_readings(parsed: DataFrame) -> DataFrame:
    """Select the valid readings from the output of :func:`parse_lines`."""
    return parsed.dropna(subset="ts").select(*_LINE_COLUMNS, "ts", *MEASURES)


def build_file_ledger(parsed: DataFrame) -> DataFrame:
    """Summarize :func:`parse_lines` output per file: loaded and dropped counts and time range."""
    return parsed.groupBy("file_id", "meter_id", "status").agg(
        F.count("ts").alias("n_loaded"),
        (F.count_if("is_data") - F.count("ts")).alias("n_dropped"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _with_raw_columns(lines: DataFrame) -> DataFrame:
    field_exprs = (
        f"get(fields, int(array_position(names, '{header}')) - 1) AS {name}"
        for name, header in _HEADER_NAMES.items()
    )
    return lines.selectExpr("*", *field_exprs)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Add numeric measure columns and ``ts``, which is set only for loadable lines."""
    parsed = with_pushdown_barrier(
        _with_raw_columns(lines),
        ts=to_timestamp("date_text", "time_text"),
        **{name: to_number(name) for name in MEASURES},
    )
    # A valid date or time is never numeric, so reaching this count means all other fields are.
    # The parsed measures usually reach it, which short-circuits the check of every field.
    n_expected = F.array_size("names") - 2
    n_parsed = sum(F.col(name).isNotNull().cast("int") for name in MEASURES)
    is_loadable = (
        (F.col("status") == "ok")
        & (F.array_size("fields") == F.array_size("names"))
        & ((n_parsed == n_expected) | (count_numbers("fields") == n_expected))
    )
    return parsed.withColumn("ts", F.when(is_loadable, F.col("ts")))
