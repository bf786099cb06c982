import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterwise.operators.ordering import (
    forward_fill,
    with_row_number,
    with_running_aggregates,
)
from tests.support import spark_to_pandas, setting


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return rows skewed toward group 0 and the null group.

    About half the rows share one timestamp, and the values contain long runs of nulls.
    """
    rng = np.random.default_rng(8)
    groups = pd.array(
        rng.choice([0, 0, 0, None, None, *range(1, 5)], 900), dtype="Int64"
    )
    values = pd.array(rng.integers(1, 9, 900), dtype="Int64")
    values[rng.random(900) < 0.97] = None
    times = np.where(rng.random(900) < 0.5, 50, rng.integers(0, 100, 900))
    pdf = pd.DataFrame(
        {"group": groups, "time": times, "id": range(900), "value": values}
    )
    return pdf.sort_values(["time", "id"], ignore_index=True)


def to_dataframe(spark, pdf: pd.DataFrame):
    records = pdf.astype(object).where(pdf.notna(), None).sample(frac=1, random_state=1)
    return spark.createDataFrame(
        records.values.tolist(), "group int, time int, id int, value int"
    )


@pytest.mark.parametrize("split", [False, True])
@pytest.mark.parametrize("keys", [["group"], []])
def test_running_aggregates_match_pandas(spark, request, skewed, keys, split):
    if split:
        request.getfixturevalue("split_groups")
    value = F.col("value")
    running_df = with_running_aggregates(
        to_dataframe(spark, skewed),
        keys,
        ["time", "id"],
        sum_before={"before": value},
        last_before={"previous": value},
        total={"total": F.col("id")},
    )
    result = spark_to_pandas(running_df, "time", "id")
    groups = skewed.groupby(skewed.group.fillna(-1) if keys else np.zeros(len(skewed)))
    expected_sums = groups.value.transform(
        lambda values: values.fillna(0).cumsum().shift(fill_value=0)
    )
    expected_previous = groups.value.transform(lambda values: values.ffill().shift())
    assert list(result.before) == list(expected_sums)
    assert list(result.previous.fillna(-1)) == list(expected_previous.fillna(-1))
    assert list(result.total) == list(groups.id.transform("sum"))


def test_skewed_group_with_single_timestamp_is_split_across_tasks(spark, split_groups):
    df = spark.range(6000).select(F.lit(1).alias("meter"), F.lit(0).alias("time"), "id")
    numbered_df = with_row_number(df, ["meter"], ["time", "id"])
    assert numbered_df.where(F.col("seq") != F.col("id") + 1).isEmpty()
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_sizes = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("seq") > 0)
        )
        assert max(count for _, count in partition_sizes.collect()) < 1200


def test_forward_fill_is_idempotent(spark, skewed, split_groups):
    filled = forward_fill(
        to_dataframe(spark, skewed), ["value"], ["group"], ["time", "id"]
    )
    refilled = spark_to_pandas(
        forward_fill(filled, ["value"], ["group"], ["time", "id"]), "time", "id"
    )
    expected = skewed.groupby(skewed.group.fillna(-1)).value.ffill()
    assert list(refilled.value.fillna(-1)) == list(expected.fillna(-1))
    assert not refilled.n_filled.any()
