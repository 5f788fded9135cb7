"""The command line checks its launch before any Spark session starts."""

from __future__ import annotations

import pytest

from clickreports.__main__ import main


@pytest.mark.parametrize(
    ("argv", "data_dir"),
    [(["typed"], "/data"), (["typed", "a.csv", "b.csv"], "/data"), (["sql", ""], "/data"), (["typed", "a.csv"], "")],
)
def test_bad_launches_exit_before_reading(monkeypatch, capsys, argv, data_dir):
    monkeypatch.setenv("DATA_DIR", data_dir)
    assert main(argv) == 2
    assert "clickreports:" in capsys.readouterr().err


def test_missing_data_dir(monkeypatch, capsys):
    monkeypatch.delenv("DATA_DIR", raising=False)
    assert main(["typed", "a.csv"]) == 2
