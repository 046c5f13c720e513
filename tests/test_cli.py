"""The command line: a known analysis runs over a root, an unknown name fails."""

from __future__ import annotations

import os

import pytest

from tracewright.cli import main


def test_unknown_name_fails(capsys):
    assert main(["no_such_analysis", "/nowhere"]) == 2
    assert "unknown analysis" in capsys.readouterr().err


def test_known_name_runs(spark, data_dir, capsys):
    assert main(["capacity_lost", os.path.join(data_dir, "sf0.001")]) == 0
    assert "lost_pct" in capsys.readouterr().out


def test_missing_argument_exits():
    with pytest.raises(SystemExit):
        main(["capacity_lost"])


def test_result_committed_as_table_version(spark, data_dir, capsys):
    import tempfile

    from tracewright.sources.versioned import read_latest

    table = os.path.join(tempfile.mkdtemp(prefix="cli-"), "quarantine")
    assert main(["quarantine_trace_lines", os.path.join(data_dir, "sf0.001"), "--table", table]) == 0
    assert "version=" in capsys.readouterr().out
    assert read_latest(spark, table).count() >= 0
