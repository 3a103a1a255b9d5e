"""Tests for the CLI and the job registry."""

import re
from pathlib import Path

import pytest

from tabloom.cli import main
from tabloom.jobs import get_job_registry


def test_list_command_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        get_job_registry()
    )


def test_documented_jobs_match_registry():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^### (\w+)$", text, re.MULTILINE)) == set(
        get_job_registry()
    )


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "x"], ["sms_tfidf", "x", "--set", "k=1"]]
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments])
