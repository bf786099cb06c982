"""Test that jobs return empty results instead of failing when every reading is invalid."""

import pytest

from meterwise.plans import (
    exploration,
    forecasts,
)
from tests.support import day, make_raw_reading, write_tables


@pytest.fixture(scope="module")
def unusable_dir(tmp_path_factory) -> str:
    readings = [
        make_raw_reading(1, 1, day(0), date_text="?"),
        make_raw_reading(2, 1, day(0), time_text=None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("unusable"), meter_readings=readings, meters=[]
    )


@pytest.mark.parametrize(
    ("job", "n_entries"),
    [
        (exploration.dataset_overview, 12),
        (exploration.box_stats, 11),
        (exploration.correlation_matrix, 121),
    ],
)
def test_profiles_list_every_variable_with_zero_count(
    spark, unusable_dir, job, n_entries
):
    assert [row.n for row in job(spark, unusable_dir).collect()] == [0] * n_entries
