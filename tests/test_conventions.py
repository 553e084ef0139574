"""Library-wide rules: no overwriting writes, no local checkpoints, no Python UDFs."""

from __future__ import annotations

import pathlib

import docketflow

SOURCES = sorted(pathlib.Path(docketflow.__file__).parent.rglob("*.py"))
FORBIDDEN = {
    'mode("overwrite")': "writes never replace existing data; they commit fresh folders",
    "localCheckpoint": "lineage is cut with reliable checkpoints in the shared checkpoint folder",
    "@udf": "queries stay in built-in expressions",
    "@pandas_udf": "queries stay in built-in expressions",
    "F.udf(": "queries stay in built-in expressions",
}


def test_library_follows_its_conventions():
    found = []
    for path in SOURCES:
        text = path.read_text(encoding="utf-8")
        for needle, why in FORBIDDEN.items():
            if needle in text:
                found.append(f"{path.name}: {needle} ({why})")
    assert not found, found


def test_sources_are_found():
    assert len(SOURCES) > 20
