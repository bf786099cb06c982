from datetime import date

import pytest

from meterwise.operators.enrichment import FeedRequest
from meterwise.plans import demand, loading, time_series
from meterwise.plans.loading_sql import LOAD_CLEAN_FILES
from meterwise.sources.outputs import get_latest_run
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    spark_to_pandas,
    make_raw_reading,
    setting,
    sql_to_pandas,
    write_tables,
)


@pytest.fixture(scope="module")
def export_folder(tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("exports")
    for i, text in enumerate(awkward.make_file_texts()):
        (export_dir / f"medición {100 + i} (2023-01-31).csv").write_bytes(
            (text or "").encode()
        )
    return str(export_dir)


@pytest.mark.parametrize(
    "job", [loading.csv_scan, loading.file_validation, loading.load_clean_files]
)
def test_csv_directory_read_in_splits_matches_table_source(
    spark, awkward_dir, export_folder, job
):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "50000"):
        csv_df = job(spark, export_folder)
        assert_same_rows(
            csv_df.drop("file_id"), job(spark, awkward_dir).drop("file_id")
        )


def test_max_rows_selects_earliest_readings_or_random_sample(spark, awkward_dir):
    earliest_sql = (
        f"SELECT * FROM ({LOAD_CLEAN_FILES}) ORDER BY ts, file_id, line_no LIMIT 9"
    )
    assert_matches_sql(
        loading.load_clean_files(spark, awkward_dir, max_rows=9),
        earliest_sql,
        awkward_dir,
    )
    sample = spark_to_pandas(
        loading.load_clean_files(spark, awkward_dir, max_rows=9, at_random=True)
    )
    all_readings = sql_to_pandas(
        LOAD_CLEAN_FILES, awkward_dir, "ts", "file_id", "line_no"
    )
    assert len(sample) == len(sample.drop_duplicates().merge(all_readings)) == 9
    assert len(sample.merge(all_readings[:9])) < 9


def test_rejected_files_are_reported(spark, awkward_dir, tmp_path):
    loading.load_clean_files(spark, awkward_dir, str(tmp_path))
    rejected_df = get_latest_run(spark, str(tmp_path)).read("refused_files")
    counts = dict(rejected_df.groupBy("status").count().collect())
    assert counts == {"empty": 4, "no_date_time": 3, "duplicate_columns": 1}


def test_invalid_responses_and_periods_are_reported(spark, awkward_dir, tmp_path):
    demand.demand_feed(spark, awkward_dir, str(tmp_path))
    problems = (
        get_latest_run(spark, str(tmp_path))
        .read("feed_problems")
        .orderBy("response_id")
    )
    assert problems.select("problem", "n_invalid_periods").collect() == [
        ("invalid_periods", 4),
        ("invalid_periods", 1),
        *[("failed_request", 0)] * 2,
        *[("malformed_payload", 0)] * 9,
    ]


def test_feed_filters_by_requested_region_and_date_range(spark, awkward_dir):
    request = FeedRequest("QARN", date(2023, 1, 9), date(2023, 1, 13))
    assert demand.demand_feed_filter(spark, awkward_dir, request).count() == 3


def test_enrichment_raises_without_successful_feed_response(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        meter_readings=[make_raw_reading(1, 1, day(0))],
        demand_responses=[(1, day(0), 503, awkward.payload()), (2, day(0), None, None)],
    )
    with pytest.raises(ValueError, match="no response has status 200"):
        demand.demand_enrich(spark, data_dir)


def test_json_payload_with_trailing_text_is_malformed(spark, tmp_path):
    valid_payload = awkward.payload(awkward.item("2023-01-01", 1))
    suffixes = [
        " \n",
        ',"x":1',
        ',"x":null',
        ',"complete":true} junk',
        f',"payload":{valid_payload}',
        "}}",
    ]
    responses = [
        (i, day(0), 200, valid_payload + suffix) for i, suffix in enumerate(suffixes)
    ]
    data_dir = write_tables(tmp_path, demand_responses=responses)
    assert [
        row.response_id for row in demand.demand_feed(spark, data_dir).collect()
    ] == [0]
    problems = spark_to_pandas(demand.demand_feed_problems(spark, data_dir))
    assert list(problems.problem) == ["malformed_payload"] * 5


def write_exports(export_dir, contents_by_name: dict[str, str]) -> str:
    export_dir.mkdir()
    for name, text in contents_by_name.items():
        (export_dir / name).write_text(text)
    return str(export_dir)


VOLTAGE_ONLY_CSV = (
    "Date;Time;Voltage;Extra\n1/1/2023;0:0:0;230;1\n1/1/2023;1:0:0;240;2\n"
)


def test_exports_with_missing_measures_are_reported_and_can_be_analysed(
    spark, tmp_path
):
    duplicate_column_csv = VOLTAGE_ONLY_CSV.replace("Extra", "voltage")
    export_dir = write_exports(
        tmp_path / "in", {"7.csv": VOLTAGE_ONLY_CSV, "8.csv": duplicate_column_csv}
    )
    with pytest.warns(UserWarning, match="1 file.* lack a measure"):
        loading.import_exports(spark, export_dir, str(tmp_path / "out"))
    run = get_latest_run(spark, str(tmp_path / "out"))
    assert run.read("refused_files").select("meter_id").collect() == [(8,)]
    assert len(run.read("incomplete_files").first().absent) == 6
    (daily,) = time_series.resample_daily(
        spark, run.folder.path, "voltage", ["voltage"]
    ).collect()
    assert (daily.meter_id, daily.n_readings, daily.mean_voltage) == (7, 2, 235)
    hourly = spark_to_pandas(
        loading.export_measure_series(spark, export_dir, None, ["Extra"], "h"), "bucket"
    )
    assert list(zip(hourly.measure, hourly.mean_value)) == [("extra", 1), ("extra", 2)]


def test_parses_meter_ids_from_file_names_and_warns_on_nonstandard_names(
    spark, tmp_path
):
    file_names = [
        "export_2023-01-31_4100.csv",
        "export_4200_2023-01-31.csv",
        "home.csv",
        "_7.csv",
    ]
    export_dir = write_exports(
        tmp_path / "in", dict.fromkeys(file_names, VOLTAGE_ONLY_CSV)
    )
    with pytest.warns(UserWarning) as caught_warnings:
        default_result = spark_to_pandas(
            loading.file_validation(spark, export_dir), "meter_id"
        )
        custom_result = spark_to_pandas(
            loading.file_validation(spark, export_dir, r"_(\d\d)00"), "meter_id"
        )
    assert list(default_result.meter_id) == [0, 4100, 4200] and list(
        custom_result.meter_id
    ) == [0, 41, 42]
    assert all(
        any(name in str(w.message) for w in caught_warnings)
        for name in ("home.csv", "_7.csv")
    )
