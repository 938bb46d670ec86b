"""Tests for CLI argument parsing and job dispatch."""

import pytest

from thinfile import cli


def test_options_are_derived_from_job_signature():
    argv = [
        "cohort_income_transactions",
        "tables",
        "--above",
        "2.5",
        "--no-exclude-leave",
    ]
    parsed = cli.build_parser().parse_args(argv)
    assert (parsed.source, parsed.above, parsed.exclude_leave, parsed.category) == (
        "tables",
        2.5,
        False,
        "income",
    )


def test_callable_options_are_resolved_from_import_path():
    argv = [
        "read_statement_files",
        "in",
        "--output",
        "out",
        "--extractor",
        "builtins:list",
    ]
    parsed = cli.build_parser().parse_args(argv)
    assert parsed.extractor is list


def test_json_option_overrides_model_config_fields():
    argv = [
        "train_behavior_models",
        "in",
        "--output",
        "out",
        "--boosting",
        '{"leaf_rows": 5}',
    ]
    boosting = cli.build_parser().parse_args(argv).boosting
    assert (boosting.trees, boosting.depth, boosting.leaf_rows) == (100, 6, 5)


@pytest.mark.parametrize("job", cli.discover_jobs())
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert job in capsys.readouterr().out


def test_save_to_writes_result_as_parquet(spark, small, tmp_path):
    assert (
        cli.main(
            [
                "score_borrowers",
                small,
                "--threshold",
                "0",
                "--save-to",
                str(tmp_path / "scores"),
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "scores"))
        .where("prediction = 'High Risk'")
        .count()
        == 100
    )


@pytest.mark.usefixtures("spark")
def test_missing_input_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert cli.main(["risk_bands", str(tmp_path)]) == 2
    assert "There is no table survey_profiles" in capsys.readouterr().err
