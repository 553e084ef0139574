"""Command-line parameter parsing."""

from __future__ import annotations

import pytest

from docketflow.__main__ import parse_params


def test_parse_params():
    assert parse_params(["k=3", "max_drop=250.5", "at=2025-06-01 00:00:00", "grain=week"]) == {
        "k": 3, "max_drop": 250.5, "at": "2025-06-01 00:00:00", "grain": "week"}


def test_parse_params_rejects_missing_value():
    with pytest.raises(SystemExit):
        parse_params(["k"])
