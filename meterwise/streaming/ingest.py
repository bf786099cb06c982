"""Streaming jobs that load and clean readings as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.columns import MEASURES
from meterwise.operators import cleaning, export_files
from meterwise.sources.exports import extract_upload_lines
from meterwise.sources.storage import cached
from meterwise.streaming.runner import N_BATCHES, StreamingJob


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Ingest export files as they arrive and return the ledger of per-file load results.

    Maintains the ``clean_readings`` and ``ledger`` tables. Rejected files only get a ledger row.
    """
    job = StreamingJob(spark, data_dir, output_dir, n_batches)
    uploads_df = job.source("reading_files")
    lines_df = export_files.parse_lines(extract_upload_lines(uploads_df))
    readings_table = job.table(
        "clean_readings", export_files.extract_readings(lines_df), "ts"
    )
    ledger_table = job.table("ledger", export_files.build_file_ledger(lines_df), None)

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        # Write the ledger last so it never references uncommitted readings.
        with cached(
            export_files.parse_lines(extract_upload_lines(batch_df))
        ) as parsed_df:
            readings_table.append(batch_id, export_files.extract_readings(parsed_df))
            ledger_table.append(batch_id, export_files.build_file_ledger(parsed_df))

    job.on_batch("ledger", uploads_df, process_batch)
    job.run()
    return ledger_table.read()


def stream_clean_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Write deduplicated readings to ``clean_readings`` and invalid rows to ``quarantine``.

    Duplicates can arrive arbitrarily late. Each reading is checked against the stored partition
    for its timestamp, which avoids unbounded streaming state.
    """
    job = StreamingJob(spark, data_dir, output_dir, n_batches)
    raw_df = job.source("meter_readings")
    columns = ["meter_id", "ts", *MEASURES]
    parsed_df = cleaning.parse_with_rejects(raw_df).select(*columns, "spoiled")
    readings_table = job.table("clean_readings", parsed_df.select(columns), "ts")
    quarantine_table = job.table(
        "quarantine", cleaning.get_rejected_rows(raw_df), "received_at"
    )
    is_valid = F.col("spoiled").isNull()

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            quarantine_table.append(
                batch_id,
                cleaning.get_rejected_rows(
                    batch_df.filter(~is_valid).select("spoiled.*")
                ),
            )
            readings_table.append_new(
                batch_id, batch_df.filter(is_valid).select(columns)
            )

    job.on_batch("clean_readings", parsed_df, process_batch)
    job.run()
    return readings_table.read()
