"""Test jobs on small datasets against hand-calculated expected results."""

from math import exp, pi, sqrt

import pytest

from meterwise.plans import demand, evaluation, exploration, labelling
from tests.awkward import item, payload
from tests.support import day, spark_to_pandas, make_raw_reading, write_tables

# (meter ID, days since Sunday 00:00, power in kW). The mean power is 3.
READINGS = [
    (1, 0, 5),
    (1, 0.5, 4),
    (1, 1.5, 3),
    (1, 2, 7),
    (2, 0, 1),
    (2, 2.5, 1),
    (3, 0.5, 0),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    demand_payload = payload(
        item("2023-01-01", 10), item("2023-01-02", 20), item("2023-01-03", None)
    )
    scores = [(1, 0.9), (1, 0.29), (0, 0.3), (0, 0.1)]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        meter_readings=[
            make_raw_reading(i, m, day(d), kw) for i, (m, d, kw) in enumerate(READINGS)
        ],
        meters=[(1, "NYIS", None), (2, "NYIS", None)],
        demand_responses=[(1, day(9), 200, demand_payload)],
        classifier_scores=[
            (i, "model", 0, day(0), *pair) for i, pair in enumerate(scores)
        ],
    )


def test_demand_is_joined_only_at_midnight_and_forward_filled(spark, folder):
    enriched = spark_to_pandas(demand.demand_enrich(spark, folder), "reading_id")
    assert list(enriched.demand.fillna(-1)) == [10, 10, 10, 10, 10, 10, -1]


def test_asof_join_matches_latest_day_with_non_null_demand(spark, folder):
    matched = spark_to_pandas(demand.regional_demand_asof(spark, folder), "reading_id")
    assert list(matched.demand.fillna(-1)) == [10, 10, 20, 20, 10, 20, -1]


def test_reading_equal_to_mean_ends_episode(spark, folder):
    episodes = spark_to_pandas(
        labelling.high_consumption_episodes(spark, folder), "episode"
    )
    assert episodes.to_numpy().tolist() == [
        [1, 1, day(0), day(0.5), 2, 4.5, 5],
        [1, 2, day(2), day(2), 1, 7, 7],
    ]


def test_weekly_profile_aggregates_meters_by_region(spark, folder):
    sunday_df = labelling.weekly_load_profile(spark, folder).where("day_of_week = 6")
    assert sorted(sunday_df.collect()) == [
        ("NYIS", 6, 0, 2, 2, 3, 0.5),
        ("NYIS", 6, 12, 1, 1, 4, 1),
        ("unknown", 6, 12, 1, 1, 0, 0),
    ]


def test_score_equal_to_threshold_predicts_negative_class(spark, folder):
    sweep_df = evaluation.threshold_sweep(spark, folder).where(
        "threshold_pct IN (28, 29, 30, 90)"
    )
    assert sorted(row[1:] for row in sweep_df.collect()) == [
        (28, 2, 1, 0, 1, 2 / 3, 1, 0.8),
        (29, 1, 1, 1, 1, 0.5, 0.5, 0.5),
        (30, 1, 0, 1, 2, 1, 0.5, 2 / 3),
        (90, 0, 0, 2, 2, 0, 0, 0),
    ]


def test_kde_equals_mean_of_gaussian_kernels(spark, folder):
    first_point_df = exploration.kde(spark, folder).where(
        "variable = 'global_active_power' AND point = 0"
    )
    bandwidth = sqrt(38 / 6) * 7**-0.2
    kernel_values = [
        exp(-((power / bandwidth) ** 2) / 2) / (bandwidth * sqrt(2 * pi))
        for *_, power in READINGS
    ]
    assert first_point_df.select("x", "density").first() == (
        0,
        pytest.approx(sum(kernel_values) / 7),
    )
