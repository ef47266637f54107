"""Tests for the command-line interface."""

import pytest

from tipoff import cli
from tipoff.queries import all_queries


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_query_prints_and_saves_result(spark, one_league, tmp_path, capsys):
    output_path = str(tmp_path / "answer")
    cli.main(
        ["query", "baseline_confusion", "--source", one_league, "--save", output_path]
    )
    assert "actual" in capsys.readouterr().out
    assert spark.read.parquet(output_path).count() == 4


def test_job_accepts_source_and_output_options(spark, one_league, tmp_path):
    cli.main(["prepare", "--source", one_league, "--output", str(tmp_path)])
    assert (tmp_path / "training_matrix" / "_SUCCESS").exists()


def test_season_job_requires_cutoff_and_season_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["season", "--source", "a", "--output", "b"])
    assert "--cutoff, --season" in capsys.readouterr().err
