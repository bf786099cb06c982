import pytest

from meterwise.operators import distributions, ordering
from meterwise.operators.ordering import (
    SPLIT_GROUP_ROWS_KEY,
    repartition_and_isolate_skew,
)
from meterwise.plans import exploration, exploration_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_raw_reading,
    setting,
    write_tables,
)
from tests.task_figures import make_synthetic_rows, stages_run


def test_meter_describe_shuffles_rows_not_unpivoted_values(spark, tmp_path):
    readings = [
        make_raw_reading(n, n % 100, day(n), n, voltage=str(n)) for n in range(2_000)
    ]
    data_dir = write_tables(tmp_path, meter_readings=readings)
    with stages_run(spark) as stages:
        summary_df = exploration.meter_describe(spark, data_dir)
        assert_matches_sql(summary_df, exploration_sql.METER_DESCRIBE, data_dir)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.2 * 2_000
    assert sum(stage.inputRecords() for stage in stages) == 2_000


@pytest.mark.parametrize("n_rows", [10_000, 40_000])
def test_partition_size_stays_bounded_as_input_grows(spark, n_rows):
    regular_df, skewed_df = repartition_and_isolate_skew(
        make_synthetic_rows(spark, n_rows), ["id"], 3, 3_000
    )
    partition_sizes = (
        regular_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert skewed_df is None and max(n for _, n in partition_sizes) < 1_200


def test_shuffle_partitions_exceed_bypass_threshold_only_for_large_inputs(spark):
    partition_counts = [
        ordering._choose_shuffle_partitions(spark, requested)
        for requested in (0, 50, 300, 10_000)
    ]
    assert partition_counts == [8, 50, 200, 2_000]


def test_skewed_group_spans_multiple_partitions(spark):
    df = make_synthetic_rows(spark, 1_000).selectExpr("IF(id % 5 = 0, -1, id) AS key")
    with setting(spark, SPLIT_GROUP_ROWS_KEY, "500"):
        regular_df, skewed_df = repartition_and_isolate_skew(df, ["key"], 3, 3_000)
    assert (regular_df.count(), skewed_df.filter("key = -1").count()) == (800, 200)
    assert skewed_df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize("busiest", ["id % 40", "0", "NULL"])
def test_summarize_groups_handles_null_keys_duplicates_and_special_floats(
    spark, split_groups, busiest
):
    df = make_synthetic_rows(spark, 400).selectExpr(
        f"IF(id % 3 = 0, {busiest}, nullif(id % 40, 1)) AS key",
        "array(NULL, double('nan'), double('-inf'), -0D, 0D, b, id / 7)[a] AS x",
        "double(NULL) AS y",
    )
    counts_df = distributions.value_counts(df, ["x", "y"], ["key"])
    expected_df = distributions.summarize(counts_df, ["key"])
    assert_same_rows(
        distributions.summarize_groups(df, ["x", "y"], ["key"]), expected_df
    )


def test_summarize_groups_returns_no_rows_for_empty_input(spark):
    empty_df = make_synthetic_rows(spark, 10).limit(0)
    assert distributions.summarize_groups(empty_df, ["a"], ["id"]).collect() == []
