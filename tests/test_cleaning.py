import pyarrow.parquet as pq
import pytest

from meterwise.columns import lowercase_columns, numeric_columns
from meterwise.functions.parsing import to_number, to_timestamp
from meterwise.operators import cleaning
from meterwise.operators.features import with_high_consumption
from meterwise.plans import inputs, loading
from meterwise.sources.outputs import get_latest_run
from tests.awkward import INVALID_DATES, INVALID_TIMES, INVALID_NUMBERS, VALID_NUMBERS
from tests.support import (
    to_arrow_table,
    day,
    spark_to_pandas,
    make_raw_reading,
    setting,
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_parses_only_finite_decimals(spark, ansi):
    df = spark.createDataFrame(
        [(text,) for text in (*VALID_NUMBERS, *INVALID_NUMBERS)], "text string"
    )
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        parsed = dict(df.select("text", to_number("text")).collect())
    assert parsed == VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS)


def test_to_timestamp_parses_only_valid_dates_and_times(spark):
    valid = [("29/2/2024", "23:59:59"), ("1/1/0001", "0:0:0"), ("10/10/1582", "7:5:0")]
    invalid = [(date, "10:00:00") for date in INVALID_DATES] + [
        ("1/1/2023", time) for time in INVALID_TIMES
    ]
    df = spark.createDataFrame(valid + invalid, "date string, time string")
    results = df.select(to_timestamp("date", "time").isNotNull()).collect()
    assert [is_parsed for (is_parsed,) in results] == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_cleaning_matches_custom_measures_case_insensitively_and_keeps_other_columns(
    spark,
):
    raw_df = spark.createDataFrame(
        [("a", "2/1/2023", "7:5:0", "1.5"), ("b", "2/1/2023", "7:5:0", "?")],
        ["Site", "DATE_TEXT", "Time_Text", "Flow"],
    )
    assert spark_to_pandas(cleaning.clean(raw_df, ["flow"])).values.tolist() == [
        ["a", day(1 + 425 / 1440), 1.5]
    ]
    assert [
        row.flow
        for row in cleaning.parse_timestamped_readings(raw_df, ["flow"]).collect()
    ] == [1.5, None]


def test_missing_time_column_fails_before_writing_output(spark, tmp_path):
    table = to_arrow_table(
        "meter_readings", [make_raw_reading(1, 1, day(0))]
    ).drop_columns("time_text")
    pq.write_table(table, tmp_path / "meter_readings.parquet")
    with pytest.raises(ValueError, match="time_text"):
        loading.clean_readings(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_lowercase_columns_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="collide"):
        lowercase_columns(spark.createDataFrame([(1, 2)], ["Voltage", "voltage"]))


def test_numeric_columns_excludes_identifiers(spark, small_dir):
    columns = numeric_columns(inputs.dated_with_calendar(spark, small_dir))
    assert len(columns) == 11 and not {"reading_id", "meter_id", "ts"} & set(columns)


def test_clean_readings_are_written_in_timestamp_order(spark, small_dir, tmp_path):
    loading.clean_readings(spark, small_dir, str(tmp_path))
    stored = pq.read_table(sorted(tmp_path.glob("run-*/clean_readings/*.parquet")))
    assert stored.num_rows and stored["ts"].to_pandas().is_monotonic_increasing


def test_quarantine_preserves_raw_values_of_rejected_rows(spark, awkward_dir, tmp_path):
    loading.rejected_readings(spark, awkward_dir, str(tmp_path))
    raw_df = inputs.read_raw_readings(spark, awkward_dir)
    quarantine_df = get_latest_run(spark, str(tmp_path)).read("quarantine")
    rejected_df = raw_df.join(
        inputs.clean(spark, awkward_dir), "reading_id", "left_anti"
    )
    assert sorted(quarantine_df.select(raw_df.columns).collect()) == sorted(
        rejected_df.collect()
    )


@pytest.mark.parametrize(
    ("powers", "threshold", "labels"),
    [
        ([1, 2, 3, 6], None, [0, 0, 0, 1]),
        ([0.7] * 3, None, [0] * 3),
        ([1, 2, 3], 1, [0, 1, 1]),
    ],
)
def test_high_consumption_is_strictly_above_threshold(spark, powers, threshold, labels):
    rows = [(day(n), float(power)) for n, power in enumerate(powers)]
    readings_df = spark.createDataFrame(rows, ["ts", "global_active_power"])
    assert (
        list(
            spark_to_pandas(
                with_high_consumption(readings_df, threshold), "ts"
            ).high_consumption
        )
        == labels
    )
