"""Tests for the corpus query CLI."""

import runpy
import sys

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import edge_case_texts


def test_cli_runs_named_query_and_writes_output(
    spark, odd_corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        sys,
        "argv",
        ["llm", "exact_duplicates", odd_corpus, "--output", str(tmp_path / "groups")],
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("gistmill.llm", run_name="__main__")
    assert pq.read_table(tmp_path / "groups").num_rows == len(edge_case_texts())
