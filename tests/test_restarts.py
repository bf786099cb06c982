"""Incremental and streaming jobs end with the same tables however they are cut or interrupted."""

import itertools
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterwise.operators import revisions
from meterwise.plans import incremental, incremental_sql, loading_sql
from meterwise.plans.inputs_sql import CLEAN_WITH_RECEIVED_AT
from meterwise.sources.storage import Location
from meterwise.sources.stored_table import StoredTable
from meterwise.sources.tables import table_path
from meterwise.streaming import ingest, results_sql, rollups, scoring
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    day,
    spark_to_pandas,
    make_raw_reading,
    run_sql,
)

JOBS = {
    incremental.readings_upsert: incremental_sql.READINGS_UPSERT,
    incremental.demand_feed_upsert: incremental_sql.DEMAND_FEED_UPSERT,
    incremental.daily_means_refresh: incremental_sql.DAILY_MEANS_REFRESH,
    ingest.stream_file_ingest: results_sql.FILE_LEDGER,
    ingest.stream_clean_readings: results_sql.DISTINCT_READINGS,
    rollups.stream_hourly_means: results_sql.HOURLY_MEANS,
    rollups.stream_demand_join: results_sql.REGION_DAYS,
    rollups.stream_accuracy_monitor: results_sql.DAILY_ACCURACY,
}
STREAMING_TABLES = (
    "meter_readings",
    "reading_files",
    "demand_responses",
    "classifier_scores",
)


@pytest.fixture
def deliver(awkward_dir, tmp_path):
    """Lands one random half of every table as a file, and returns the folder they land in."""
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(table_path(awkward_dir, "meters"), landing)

    def land(half: int) -> str:
        for table in STREAMING_TABLES:
            rows = pq.read_table(table_path(awkward_dir, table))
            drawn = np.random.default_rng(13).permutation(rows.num_rows)[half::2]
            (landing / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                rows.take(drawn), landing / f"{table}.parquet" / f"{half}.parquet"
            )
        return str(landing)

    return land


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_stop_before_the_last_commit_loses_and_doubles_nothing(
    spark, awkward_dir, deliver, tmp_path, monkeypatch, job
):
    output_dir = str(tmp_path / "out")
    commit = StoredTable._commit
    commits = itertools.count(1)
    fatal = None

    def unreliable_commit(*args):
        if next(commits) == fatal:
            raise InterruptedError
        commit(*args)

    monkeypatch.setattr(StoredTable, "_commit", unreliable_commit)
    job(spark, deliver(0), output_dir, n_batches=1)
    fatal = 2 * next(commits) - 1
    data_dir = deliver(1)
    with pytest.raises((InterruptedError, StreamingQueryException)):
        job(spark, data_dir, output_dir, n_batches=1)
    for _ in range(2):
        assert_matches_sql(
            job(spark, data_dir, output_dir, n_batches=1), JOBS[job], awkward_dir
        )
    assert next(commits) == fatal + 2


@pytest.mark.parametrize(
    "job",
    [*JOBS, scoring.stream_scoring, scoring.stream_high_consumption],
    ids=lambda job: job.__name__,
)
def test_a_single_file_that_grows_between_starts_gives_its_new_rows(
    spark, awkward_dir, tmp_path, job
):
    shutil.copy(table_path(awkward_dir, "meters"), tmp_path)
    for step in (2, 1):
        for table in STREAMING_TABLES:
            rows = pq.read_table(table_path(awkward_dir, table))
            pq.write_table(rows[::step], table_path(tmp_path, table))
        result = job(spark, str(tmp_path), str(tmp_path / "out"), n_batches=1)
    if job in JOBS:
        assert_matches_sql(result, JOBS[job], awkward_dir)
    else:
        least = result.first().asDict().get("threshold", "-inf")
        expected = f"SELECT reading_id FROM ({CLEAN_WITH_RECEIVED_AT}) WHERE global_active_power > '{least}'"
        assert_matches_sql(result.select("reading_id"), expected, awkward_dir)


def test_only_a_new_file_is_read_also_if_it_is_backdated_and_an_old_one_expires(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "meter_readings.parquet"
    upsert = revisions.upsert_readings
    offered = []
    source.mkdir()

    def land(number: int, days: int) -> None:
        rows = to_arrow_table(
            "meter_readings", [make_raw_reading(number, 1, day(days))]
        )
        pq.write_table(rows, source / f"{number}.parquet")

    def recording_upsert(table, batch, readings):
        offered.extend(row.reading_id for row in readings.collect())
        upsert(table, batch, readings)

    land(1, 5)
    land(2, 9)
    incremental.readings_upsert(spark, str(tmp_path), str(tmp_path / "out"))
    (source / "1.parquet").unlink()
    land(3, 0)
    monkeypatch.setattr(revisions, "upsert_readings", recording_upsert)
    current = incremental.readings_upsert(spark, str(tmp_path), str(tmp_path / "out"))
    assert offered == [3] and list(spark_to_pandas(current, "ts").reading_id) == [
        3,
        1,
        2,
    ]


def test_the_threshold_outlives_a_restart(spark, awkward_dir, deliver, tmp_path):
    output_dir = str(tmp_path / "out")
    threshold = (
        scoring.stream_high_consumption(spark, deliver(0), output_dir).first().threshold
    )
    alerts = scoring.stream_high_consumption(spark, deliver(1), output_dir)
    expected = f"SELECT reading_id FROM ({CLEAN_WITH_RECEIVED_AT}) WHERE global_active_power > {threshold}"
    assert_matches_sql(alerts.select("reading_id"), expected, awkward_dir)
    assert set(spark_to_pandas(alerts).threshold) == {threshold}


def test_the_classifier_outlives_a_restart(spark, awkward_dir, deliver, tmp_path):
    output_dir = tmp_path / "out"
    scoring.stream_scoring(spark, deliver(0), str(output_dir))
    scores = scoring.stream_scoring(spark, deliver(1), str(output_dir))
    expected = f"SELECT reading_id FROM ({CLEAN_WITH_RECEIVED_AT})"
    assert_matches_sql(scores.select("reading_id"), expected, awkward_dir)
    assert len(list(output_dir.glob("classifier/run-*"))) == 1


def test_one_stream_runs_in_several_batches_and_fills_the_side_tables(
    spark, awkward_dir, tmp_path
):
    def stored(job: str, table: str):
        return StoredTable.open(Location(spark, str(tmp_path / job / table))).read()

    ingest.stream_clean_readings(
        spark, awkward_dir, str(tmp_path / "clean"), n_batches=4
    )
    assert len(list(tmp_path.glob("clean/clean_readings/commits/*.json"))) == 4
    quarantine = stored("clean", "quarantine")
    rejected = f"SELECT reading_id, reason FROM ({loading_sql.REJECTED_READINGS})"
    assert_matches_sql(quarantine.select("reading_id", "reason"), rejected, awkward_dir)

    hours = spark_to_pandas(
        rollups.stream_hourly_means(spark, awkward_dir, str(tmp_path / "hours"))
    )
    n_late = stored("hours", "late_readings").count()
    assert (
        0
        < n_late
        == run_sql(CLEAN_WITH_RECEIVED_AT, awkward_dir).num_rows
        - hours.n_readings.sum()
    )

    ingest.stream_file_ingest(spark, awkward_dir, str(tmp_path / "files"))
    assert_matches_sql(
        stored("files", "clean_readings"), loading_sql.LOAD_CLEAN_FILES, awkward_dir
    )
    streams = sorted(path.parts[-3] for path in tmp_path.glob("*/checkpoints/*"))
    assert streams == ["clean", "files", "hours"]
