"""Tests for the end-to-end workflow and the CLI."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import analysis, utc, values
from ticketloom.analytics.recurrence import prioritize_issues
from ticketloom.cli import find_queries, main
from ticketloom.plans.end_to_end import STAGES, Workflow, all_stages_end_to_end


def link_tables(source_dir: str, folder: Path, but: tuple[str, ...]) -> Path:
    folder.mkdir()
    for path in Path(source_dir).glob("*.parquet"):
        if path.stem not in but:
            (folder / path.name).symlink_to(path)
    return folder


@pytest.fixture
def command(spark, capsys):
    def run(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_missing_input_fails_before_writing_output(spark, awkward_dir, tmp_path):
    tables_dir = link_tables(awkward_dir, tmp_path / "tables", but=("issue_taxonomy",))
    with pytest.raises(AnalysisException, match="issue_taxonomy"):
        all_stages_end_to_end(
            spark, str(tables_dir), output_dir=str(tmp_path / "output")
        )
    assert not (tmp_path / "output").exists()


def test_missing_model_config_fails_instead_of_falling_back_to_replay(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(ValueError, match="needs a url"):
        Workflow(spark, awkward_dir, str(tmp_path / "output")).run_all()
    assert not (tmp_path / "output").exists()


def test_queries_are_listed_and_run_with_options(spark, command, awkward_dir, tmp_path):
    assert [line.split()[0] for line in command("queries").splitlines()] == list(
        find_queries()
    )
    options = ("--data", awkward_dir, "--as-of", "2025-07-01", "--vip-count", 2)
    command("query", "vip_ranking", *options, "--save", tmp_path / "vips")
    assert values(spark.read.parquet(str(tmp_path / "vips")), "vip_rank") == [1, 2]
    with pytest.raises(SystemExit, match="no query"):
        command("query", "nothing")
