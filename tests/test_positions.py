"""Corrections addressed by row position, against a brute-force reading of the file."""

import pyarrow.parquet as pq
import pytest

from gridform.plans import positions
from gridform.sources.extracts import read_extracts

from .conftest import data_dir


@pytest.mark.parametrize("position", [0, 7, 61, 10_000_000])
def test_patch_at_position(spark, monkeypatch, position):
    monkeypatch.setattr(positions, "BLOCK_ROWS", 16)
    src = data_dir("sf0.001")
    raw = read_extracts(spark, src, ["service_requests"], spread_small=False)["service_requests"]
    patched = positions.patch_at_position(raw, position, "COMPLETION_DATE", "2014-03-04")
    table = pq.read_table(f"{src}/service_requests.parquet").to_pylist()
    train_rows = [i for i, r in enumerate(table) if r["delivery"] == "TRAIN"]
    want = [dict(r) for r in table]
    if position < len(train_rows):
        want[train_rows[position]]["COMPLETION_DATE"] = "2014-03-04"
    got = sorted((tuple(r) for r in patched.collect()), key=str)
    assert got == sorted((tuple(r[c] for c in raw.columns) for r in want), key=str)
