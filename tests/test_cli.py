from datetime import date

import pytest

from tallyloom import catalog, cli


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in catalog.jobs())


def test_options_are_parsed_using_job_parameter_types():
    command = "app_audience_mart --data-dir raw --days 2024-01-01 2024-01-03"
    options = cli.build_parser().parse_args(command.split())
    assert options.days == [date(2024, 1, 1), date(2024, 1, 3)]
    assert "out_dir" not in options


def test_job_runs_with_options_and_saves_result(spark, awkward_data, tmp_path):
    out_dir = f"{tmp_path}/top"
    cli.main(
        [
            "top_posts",
            "--data-dir",
            awkward_data,
            "--k",
            "2",
            "--save",
            out_dir,
            "--format",
            "json",
        ]
    )
    assert spark.read.json(out_dir).count() == 2


def test_existing_output_exits_with_clear_error_message(spark, awkward_data, tmp_path):
    (tmp_path / "report").mkdir()
    with pytest.raises(SystemExit, match="^app_daily_report: will not overwrite"):
        cli.main(
            ["app_daily_report", "--data-dir", awkward_data, "--out-dir", str(tmp_path)]
        )
