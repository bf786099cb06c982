import pytest

from meterwise.__main__ import find_jobs, main
from meterwise.sources.outputs import get_latest_run
from tests.awkward import HEADER, VALID_LINE


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())
    assert "training_rows" not in help_text


def test_household_export_can_be_imported_and_resampled(spark, tmp_path):
    (tmp_path / "energy.csv").write_text(
        f"{HEADER}\n{VALID_LINE}\n{VALID_LINE.replace('3.0', '5.0')}\n"
    )
    tables_dir = str(tmp_path / "tables")
    means_dir = str(tmp_path / "means")
    main(["import_exports", str(tmp_path / "energy.csv"), "--output", tables_dir])
    data_dir = get_latest_run(spark, tables_dir).folder.path
    main(
        [
            "resample_fixed_width",
            data_dir,
            "--output",
            means_dir,
            "--option",
            "freqs=['h']",
        ]
    )
    resampled_df = get_latest_run(spark, means_dir).read("resample_fixed_width")
    assert resampled_df.drop("bucket").collect() == [(0, "h", 2, 4.0)]
