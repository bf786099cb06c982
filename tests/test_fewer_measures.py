"""Model tests for meters that record only power and current."""

import numpy as np
import pytest

from meterwise.columns import MEASURES, POWER
from meterwise.operators.features import ENERGY_PROFILE, TIME_FEATURES
from meterwise.plans import classification
from tests.support import day, spark_to_pandas, make_raw_reading, write_tables

RECORDED_MEASURES = [POWER, "global_intensity"]
N_READINGS = 120
UPLOAD_CSV = "Date;Time;Global_active_power;Global_intensity\n1/6/2023;0:0:0;1;4\n1/6/2023;1:0:0;5;20\n"


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory) -> str:
    """Write readings and one upload with only power and current, where current is 4 * power."""
    missing_measures = {
        name: None for name in MEASURES if name not in RECORDED_MEASURES
    }
    powers = np.random.default_rng(5).uniform(0, 6, N_READINGS).round(2)
    readings = [
        make_raw_reading(
            n, 1, day(n / 2), power, global_intensity=str(4 * power), **missing_measures
        )
        for n, power in enumerate(powers)
    ]
    uploads = [(1, 1, day(200), "1.csv", UPLOAD_CSV)]
    data_dir = tmp_path_factory.mktemp("sparse")
    return write_tables(data_dir, meter_readings=readings, reading_files=uploads)


def test_limited_profile_keeps_recorded_features_and_requires_target():
    assert ENERGY_PROFILE.limited_to(MEASURES) == ENERGY_PROFILE
    assert ENERGY_PROFILE.limited_to(RECORDED_MEASURES).features == [
        "global_intensity",
        *TIME_FEATURES,
    ]
    with pytest.raises(ValueError, match=POWER):
        ENERGY_PROFILE.limited_to(["voltage"])


def test_saved_classifiers_score_uploads_with_the_same_measures(spark, sparse_dir):
    scores = classification.saved_classifier_scoring(
        spark, sparse_dir, measures=RECORDED_MEASURES
    )
    scores = spark_to_pandas(scores, "line_no")
    assert list(scores.label) == [0, 1]
    assert list(scores.logistic.round()) == list(scores.random_forest.round()) == [0, 1]
