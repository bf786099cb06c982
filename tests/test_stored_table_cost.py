import pytest
from pyspark.sql import functions as F

from meterwise.operators.revisions import latest_readings, upsert_readings
from meterwise.sources import stored_table
from meterwise.sources.storage import Location
from meterwise.sources.stored_table import StoredTable
from tests.support import assert_same_rows, day, executed_plans
from tests.task_figures import stages_run


@pytest.fixture
def readings(spark):
    """Return readings where most (meter_id, ts) keys occur twice and one has a third of the rows."""
    return spark.range(900).selectExpr(
        "IF(id % 3 = 0, 0, id % 2) AS meter_id",
        "timestamp_seconds(IF(id % 3 = 0, 0, id % 450) * 1000) AS ts",
        "timestamp_seconds(id % 7) AS received_at",
        "id AS reading_id",
    )


def count_shuffles_before_write(plans: list[list[str]]) -> int:
    (write_plan,) = (plan for plan in plans if "WriteFiles" in " ".join(plan))
    return sum(op.startswith("Exchange") for op in write_plan)


def test_upsert_shuffles_once(spark, tmp_path, readings, monkeypatch):
    table = StoredTable(Location(spark, str(tmp_path)), readings.schema, "ts")
    upsert_readings(table, "a", readings.filter("reading_id < 200"))
    with executed_plans(spark) as plans:
        upsert_readings(table, "b", readings.filter("reading_id BETWEEN 100 AND 300"))
    assert count_shuffles_before_write(plans) == 1
    monkeypatch.setattr(stored_table, "RANGE_ROWS", 100)
    upsert_readings(table, "c", readings.filter("reading_id > 300"))
    assert_same_rows(table.read(), latest_readings(readings))


def test_append_new_deduplicates_in_one_shuffle(spark, tmp_path, readings, monkeypatch):
    df = readings.selectExpr("meter_id", "ts", "IF(reading_id < 450, 0D, -0D) AS power")
    table = StoredTable(Location(spark, str(tmp_path)), df.schema, "ts")
    table.append_new("a", df.filter("reading_id < 200"))
    with executed_plans(spark) as plans:
        table.append_new("b", df.filter("reading_id BETWEEN 100 AND 300"))
    assert count_shuffles_before_write(plans) == 1
    monkeypatch.setattr(stored_table, "RANGE_ROWS", 100)
    table.append_new("c", df.filter("reading_id > 300"))
    assert_same_rows(table.read(), df.distinct())


def test_upsert_computes_range_partitions_in_one_pass(
    spark, tmp_path, readings, monkeypatch
):
    monkeypatch.setattr(stored_table, "RANGE_ROWS", 100)
    table = StoredTable(Location(spark, str(tmp_path)), readings.schema, "ts")
    same_ts_df = readings.withColumns(
        {"meter_id": F.col("reading_id"), "ts": F.lit(day(0))}
    )
    upsert_readings(table, "a", same_ts_df)
    duplicate_df = spark.createDataFrame(same_ts_df.take(1), readings.schema)
    with stages_run(spark) as stages:
        upsert_readings(table, "b", duplicate_df)
    assert sum(stage.inputRecords() for stage in stages) < 2.1 * 900
    rows_per_file = [
        n for _, n in table.read().groupBy("_metadata.file_path").count().collect()
    ]
    assert (
        sum(rows_per_file) == 900
        and len(rows_per_file) == 10
        and max(rows_per_file) < 130
    )


def test_upsert_handles_null_keys_duplicates_and_empty_batches(
    spark, tmp_path, readings, monkeypatch
):
    monkeypatch.setattr(stored_table, "RANGE_ROWS", 100)
    df = readings.withColumn("meter_id", F.nullif("meter_id", F.lit(1)))
    null_ts_df = df.withColumn("ts", F.lit(None).cast("timestamp"))
    table = StoredTable(Location(spark, str(tmp_path)), null_ts_df.schema, "ts")
    for batch_id, batch_df in enumerate(
        [df.limit(0), df.union(null_ts_df), df.union(df)]
    ):
        upsert_readings(table, str(batch_id), batch_df)
    assert_same_rows(table.read(), latest_readings(df.union(null_ts_df)))
