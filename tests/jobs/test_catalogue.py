"""Tests for the job catalog, its documentation and the CLI."""

import re
from pathlib import Path

import pytest

from erario.cli import main
from erario.jobs import JOBS, accepts_option
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import write_input

JOBS_DOC_PATH = Path(__file__).parents[2] / "docs" / "jobs.md"


def test_docs_list_every_job_and_mark_those_that_write_output():
    first_cells = re.findall(
        r"^\| (`.*?) \|", JOBS_DOC_PATH.read_text("utf-8"), re.MULTILINE
    )
    documented_jobs = re.findall(r"`(\w+)`(\\\*)?", " ".join(first_cells))
    writes_output = {name: accepts_option(job, "root") for name, job in JOBS.items()}
    assert {name: bool(marker) for name, marker in documented_jobs} == writes_output


def test_cli_lists_every_job(capsys):
    main(["list"])
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert job_names == list(JOBS)


def test_cli_sets_streaming_batch_size(spark, tmp_path, folder):
    for part in (0, 1):
        write_input(
            tmp_path,
            "survey_answers",
            EDGE_CASE_TABLES["survey_answers"][part::2],
            f"p{part}",
        )
    path_args = ["--input", str(tmp_path), "--root", folder.path]
    main(["run", "stream_survey_daily_quality", *path_args, "--files-per-batch", "1"])
    assert (folder / "streams/daily_quality/checkpoint/commits").children() == [
        "0",
        "1",
    ]


def test_cli_rejects_root_for_read_only_job(odd_input, tmp_path):
    with pytest.raises(SystemExit, match="takes no --root"):
        main(
            [
                "run",
                "revenue_overview",
                "--input",
                str(odd_input),
                "--root",
                str(tmp_path),
            ]
        )
