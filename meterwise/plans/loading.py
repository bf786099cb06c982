"""Jobs that load, validate and clean readings.

For jobs that read export files, ``data_dir`` may also be a directory of raw exports. In that case,
the meter ID is extracted from each file name using the first capture group of ``meter_pattern``.
"""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.columns import METER_KEY, TIME_ORDER
from meterwise.functions.clock import date_of
from meterwise.operators import cleaning, export_files, series, splits
from meterwise.plans import inputs
from meterwise.session import SEED
from meterwise.sources.exports import METER_ID_PATTERN
from meterwise.sources.outputs import publish
from meterwise.sources.storage import checkpoint, checkpoint_to_parquet

_LINE_KEY = ("file_id", "line_no")


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    delimiter: str = ";",
    meter_pattern: str = METER_ID_PATTERN,
) -> DataFrame:
    """Read the raw string fields of all export files that use the given delimiter."""
    return export_files.extract_raw_fields(
        inputs.read_export_lines(spark, data_dir, delimiter, meter_pattern)
    )


def csv_scan_auto(
    spark: SparkSession, data_dir: str, meter_pattern: str = METER_ID_PATTERN
) -> DataFrame:
    """Read the raw string fields of each export file, detecting the delimiter from its header."""
    return export_files.extract_raw_fields(
        inputs.read_export_lines(spark, data_dir, None, meter_pattern)
    )


def file_validation(
    spark: SparkSession, data_dir: str, meter_pattern: str = METER_ID_PATTERN
) -> DataFrame:
    """Report each export file's delimiter and header validation status."""
    return export_files.validation_report(
        inputs.read_export_lines(spark, data_dir, None, meter_pattern)
    )


def load_clean_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rows: int | None = None,
    at_random: bool = False,
    meter_pattern: str = METER_ID_PATTERN,
) -> DataFrame:
    """Load export files into typed readings, detecting each file's delimiter.

    Writes ``clean_readings`` in time order, and ``refused_files`` for files that fail validation.
    ``max_rows`` limits the output to the earliest readings, or to a random sample if ``at_random``
    is set.
    """
    lines = inputs.read_export_lines(spark, data_dir, None, meter_pattern)
    rejected_files = export_files.get_rejected_files(lines)
    readings = checkpoint(export_files.clean_lines(lines))
    if max_rows is not None:
        limit_rows = splits.cap_random if at_random else splits.cap_earliest
        readings = limit_rows(readings, max_rows, ids=_LINE_KEY).drop("seq")
    with publish(spark, output_dir) as run:
        tables = run.write_all(
            clean_readings=readings.orderBy("ts", *_LINE_KEY),
            refused_files=rejected_files,
        )
    return tables["clean_readings"]


def import_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    meter_pattern: str = METER_ID_PATTERN,
) -> DataFrame:
    """Ingest export files into a ``meter_readings`` table of raw strings, detecting delimiters.

    The run directory can then be used as ``data_dir`` for any job that consumes readings. Also
    writes ``refused_files``, and ``incomplete_files`` for files missing a measure. Warns about
    incomplete files because cleaning drops their rows unless a job is given fewer ``measures``.
    """
    lines = inputs.read_export_lines(spark, data_dir, None, meter_pattern)
    with publish(spark, output_dir) as run:
        reports = run.write_all(
            refused_files=export_files.get_rejected_files(lines),
            incomplete_files=export_files.find_files_missing_measures(lines),
        )
        if n_files := reports["incomplete_files"].count():
            warnings.warn(
                f"{n_files} file(s) lack a measure; see the table incomplete_files"
            )
        return run.write("meter_readings.parquet", export_files.as_raw_readings(lines))


def export_measure_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measures: Sequence[str] | None = None,
    freq: str = "D",
    meter_pattern: str = METER_ID_PATTERN,
) -> DataFrame:
    """Resample every measure in the export files per meter, including non-standard measures.

    Pass ``measures`` to select a subset. The time column is ``day`` for whole-day frequencies and
    ``bucket`` otherwise. Writes ``measure_series``, and ``refused_files`` for files that fail
    validation.
    """
    lines = inputs.read_export_lines(spark, data_dir, None, meter_pattern)
    values = export_files.unpivot_measures(lines, measures)
    means = series.resample(values, [freq], [*METER_KEY, "measure"], "value").drop(
        "freq"
    )
    if series.is_day_aligned(freq):
        means = means.withColumn("bucket", date_of("bucket")).withColumnRenamed(
            "bucket", "day"
        )
    with publish(spark, output_dir) as run:
        tables = run.write_all(
            measure_series=means, refused_files=export_files.get_rejected_files(lines)
        )
    return tables["measure_series"]


def clean_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the typed, non-null readings used as input to models and forecasts.

    Writes ``clean_readings`` in time order.
    """
    # Checkpoint before sorting so the sort's sampling pass does not parse every field a second time.
    readings = checkpoint_to_parquet(inputs.clean(spark, data_dir)).orderBy(*TIME_ORDER)
    with publish(spark, output_dir) as run:
        return run.write("clean_readings", readings)


def dated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a valid timestamp, adding calendar columns and keeping null measures."""
    return inputs.dated_with_calendar(spark, data_dir)


def rejected_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the readings rejected by cleaning, with reasons. Writes full rows to ``quarantine``."""
    with publish(spark, output_dir) as run:
        quarantine = run.write(
            "quarantine",
            cleaning.get_rejected_rows(inputs.read_raw_readings(spark, data_dir)),
        )
    return quarantine.select(
        "reading_id", "meter_id", "date_text", "time_text", "reason", "bad_measures"
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty values, missing-value markers and unparseable values per meter and measure."""
    return cleaning.profile_raw_values(
        inputs.read_readings_for_parsing(spark, data_dir)
    )


def cap_earliest(
    spark: SparkSession, data_dir: str, n_rows: int = splits.DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the earliest ``n_rows`` clean readings, preserving their temporal structure."""
    capped = splits.cap_earliest(inputs.clean(spark, data_dir), n_rows)
    return capped.withColumn("seq", F.col("seq").cast("int"))


def cap_random(
    spark: SparkSession,
    data_dir: str,
    n_rows: int = splits.DEFAULT_ROW_LIMIT,
    seed: int = SEED,
) -> DataFrame:
    """Randomly sample up to ``n_rows`` from all clean readings and number them in time order."""
    capped = splits.cap_random(inputs.clean(spark, data_dir), n_rows, seed)
    return capped.withColumn("seq", F.col("seq").cast("int"))
