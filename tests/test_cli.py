"""Tests for the command-line interface."""

from datetime import date

from tierhouse.cli import build_parser, main


def test_options_match_job_signature():
    argv = (
        "incremental_append_by_id --data-dir in --cutoffs 2024-01-31 2024-02-29".split()
    )
    options = build_parser().parse_args(argv)
    assert options.cutoffs == [date(2024, 1, 31), date(2024, 2, 29)]
    assert "output_dir" not in options


def test_runs_job_and_saves_result(spark, small_dir, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "--save",
                output_path,
                "language_filter",
                "--data-dir",
                small_dir,
                "--language",
                "4",
            ]
        )
        == 0
    )
    assert "translated_text" in capsys.readouterr().out
    assert spark.read.parquet(output_path).select(
        "language_id"
    ).distinct().collect() == [(4,)]


def test_missing_source_returns_nonzero_exit_code(spark, small_dir):
    assert (
        main(
            ["warehouse_run_skip_missing", "--data-dir", small_dir, "--no-skip-missing"]
        )
        == 1
    )


def test_fail_if_condition_sets_exit_code(spark, small_dir):
    job_args = ["high_water_marks", "--data-dir", small_dir]
    assert main(["--fail-if", "max_id > 0", *job_args]) == 1
    assert main(["--fail-if", "max_id < 0", *job_args]) == 0
