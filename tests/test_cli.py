"""The command-line runner lists and runs jobs."""

from __future__ import annotations

from tessera.__main__ import main


def test_runs_a_job(spark, sf_small, capsys):
    assert main(["vocabulary_size", sf_small, "--show", "0"]) == 0
    assert capsys.readouterr().out.strip().endswith("1 rows")
