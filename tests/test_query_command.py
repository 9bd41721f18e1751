"""Tests for running built-in queries from the command line."""

import pytest

from gistmill.queries import cli, texts_sql
from tests.comparison import assert_matches_sql


def test_writes_result_and_refuses_to_overwrite(spark, odd_dir, tmp_path, capsys):
    args = ["article_lengths", odd_dir, "--output", str(tmp_path / "lengths")]
    assert cli.main(args) == 0
    assert_matches_sql(spark.read.parquet(args[-1]), texts_sql.ARTICLE_LENGTHS, odd_dir)
    assert cli.main(args) == 1
    assert "already exists" in capsys.readouterr().err


def test_prints_result_when_output_is_omitted(odd_dir, capsys):
    assert cli.main(["token_length_summary", odd_dir]) == 0
    assert "stddev" in capsys.readouterr().out


def test_help_lists_queries_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "link_pagerank: Each article's PageRank" in help_text
    assert "full_run_settings" not in help_text and "read_table" not in help_text
