"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from meterwise.models.meter_logistic import fit_meter_models
from meterwise.operators.ordering import SPLIT_GROUP_ROWS_KEY
from meterwise.plans import demand, evaluation, inputs, labelling, loading, time_series
from tests.support import day, executed_plans, make_raw_reading, setting, write_tables


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job) -> str:
        job(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (loading.dated_readings, 0),
        (demand.demand_left_join, 0),
        (demand.regional_demand_asof, 0),
        (labelling.stratified_split, 0),
        (labelling.contiguous_folds, 0),
        (time_series.resample_daily, 1),
        (time_series.forward_fill, 1),
        (time_series.resample_fixed_width, 2),
        (evaluation.classification_report, 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan_of, job, n_shuffles
):
    operators = extract_operators(plan_of(job))
    assert operators.count("Exchange") == n_shuffles
    assert not [
        op for op in operators if re.search("Python|Pandas|Cartesian|NestedLoop", op)
    ]


def test_unused_measure_columns_are_pruned(plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of(time_series.consumption_trace)
    )
    assert "global_active_power" in read_schema and "voltage" not in read_schema


def test_parse_expression_appears_once_in_plan(plan_of):
    assert plan_of(time_series.resample_daily).count("RLIKE(time_text") == 1


@pytest.mark.parametrize("job", [labelling.high_consumption, labelling.energy_features])
def test_threshold_and_labels_share_one_scan_of_raw_readings(spark, small_dir, job):
    with executed_plans(spark) as plans:
        job(spark, small_dir).collect()
    assert (
        sum(bool(re.match("FileScan.*date_text", op)) for plan in plans for op in plan)
        == 1
    )


def test_filters_are_pushed_down(plan_of):
    plan = plan_of(evaluation.confusion_matrix)
    assert "PushedFilters: [IsNotNull(score), In(actual, [0,1])]" in plan


@pytest.mark.parametrize(
    "job",
    [time_series.forward_fill, time_series.consumption_trace, demand.demand_enrich],
)
def test_readings_are_parsed_once_with_skewed_meter(spark, small_dir, job):
    with (
        setting(spark, SPLIT_GROUP_ROWS_KEY, "400"),
        setting(spark, "spark.sql.shuffle.partitions", "16"),
        setting(spark, "spark.sql.maxMetadataStringLength", "2000"),
        executed_plans(spark) as plans,
    ):
        job(spark, small_dir).collect()
    scans = [op for plan in plans for op in plan if re.match("FileScan.*date_text", op)]
    pushed_filters = [
        re.search(r"PushedFilters: \[(.*?)\], R", scan)[1] for scan in scans
    ]
    skewed_filter, unskewed_filter = sorted(pushed_filters, key=len)
    assert (
        "meter_id," in skewed_filter
        and "Not(" not in skewed_filter
        and "Not(" in unskewed_filter
    )


def test_skewed_meter_is_not_shuffled_by_meter_id(spark, tmp_path):
    readings = [
        make_raw_reading(n, n % 40 if n % 3 else 99, day(n / 24), n % 7)
        for n in range(900)
    ]
    clean_df = inputs.clean(spark, write_tables(tmp_path, meter_readings=readings))
    with (
        setting(spark, SPLIT_GROUP_ROWS_KEY, "200"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        executed_plans(spark) as plans,
    ):
        models = fit_meter_models(clean_df, max_lookup_rows=0)
    training_plans = [
        " ".join(plan) for plan in plans if any("softplus" in op for op in plan)
    ]
    assert training_plans and not any(
        "SortMergeJoin" in plan for plan in training_plans
    )
    assert models.where("meter_id = 99").first()[1:3] == ("ok", 300)
