"""Command-line parsing and the checks it makes before starting anything."""

import pytest

from quotestream.__main__ import main, parser


def test_ingest_refuses_to_start_without_settings():
    with pytest.raises(SystemExit):
        parser().parse_args(["ingest", "/bronze", "/ckpt", "--servers", "b:9092"])  # no group
    with pytest.raises(ValueError):
        main(["ingest", "/bronze", "/ckpt", "--servers", " ", "--group", "g"])


def test_list_names_every_job(capsys):
    from quotestream.catalog import JOBS
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(JOBS) and all(": " in line and line.split(": ", 1)[1] for line in lines)
