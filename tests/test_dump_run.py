"""End-to-end tests of the dump pipeline on a synthetic dump: outputs, reporting, failures and resuming."""

import bz2
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gistmill import cli, schemas
from gistmill.plans.dump_run import measure_outputs, read_output, run_dump
from gistmill.plans.settings import LEMMATIZED, REGULAR, VOCABULARY, Settings
from gistmill.sources import outputs as output_files
from tests.samples import (
    to_arrow_table,
    make_article_xml,
    make_dump_xml,
    get_file_stats,
    make_page_xml,
    sorted_rows,
)

EXPECTED = {
    REGULAR: [
        (1, "Page 1", "Cats hunt. They purr.", "The cat ran 12 hunts.", ["cat"]),
        (2, "Page 2", "Mice", "", []),
    ],
    LEMMATIZED: [
        (1, "Page 1", "cat hunt purr", "cat run <NUMBER> hunt"),
        (2, "Page 2", "mouse", ""),
    ],
    VOCABULARY: [
        ("<NUMBER>", 1),
        ("cat", 2),
        ("hunt", 2),
        ("mouse", 1),
        ("purr", 1),
        ("run", 1),
    ],
}


@pytest.fixture
def settings(spark, tmp_path) -> Settings:
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    first_article = make_article_xml(
        1, "Cats hunt.\nThey purr.", "The [[cat]] ran 12 hunts."
    )
    (dump_dir / "a.xml").write_text(
        make_dump_xml([first_article, make_page_xml("no id")])
    )
    (dump_dir / "b.xml.bz2").write_bytes(
        bz2.compress(make_dump_xml([make_article_xml(2, "Mice", "")]).encode())
    )
    return Settings(
        str(dump_dir),
        str(tmp_path / "out"),
        spark.sparkContext.master,
        *EXPECTED,
        newline_replacement=" ",
    )


def with_only_outputs(settings: Settings, *outputs: str) -> Settings:
    return replace(
        settings,
        **{f"{output}_name": None for output in EXPECTED if output not in outputs},
    )


def assert_outputs_match_expected(spark, settings: Settings) -> None:
    for output in settings.output_paths:
        assert sorted_rows(read_output(spark, settings, output)) == EXPECTED[output]


def test_cli_writes_all_outputs_and_prints_report(spark, settings, tmp_path, capsys):
    (tmp_path / "run.properties").write_text(settings.to_properties())
    assert cli.main([str(tmp_path / "run.properties")]) == 0
    assert_outputs_match_expected(spark, settings)
    assert "cat\t2" in (tmp_path / "out" / VOCABULARY).read_text().splitlines()

    report = capsys.readouterr().out
    for fragment in (
        "input.dir=",
        "Articles: 2",
        "summary_sentences",
        "body_tokens",
        "cat hunt purr",
        "Elapsed seconds",
    ):
        assert fragment in report


def test_cli_fails_on_missing_or_invalid_settings(settings, tmp_path, capsys):
    (tmp_path / "partial.properties").write_text("input.dir=in")
    (tmp_path / "astray.properties").write_text(
        replace(settings, input_path=str(tmp_path / "none*")).to_properties()
    )
    assert cli.main([]) == 1
    for name, expected_error in (
        ("absent", "does not exist"),
        ("partial", "spark.master"),
        ("astray", "none*"),
    ):
        assert cli.main([str(tmp_path / f"{name}.properties")]) == 1
        assert expected_error in capsys.readouterr().err


@pytest.mark.parametrize(
    "outputs",
    [[REGULAR], [LEMMATIZED], [VOCABULARY], [REGULAR, VOCABULARY]],
    ids="+".join,
)
def test_writes_only_configured_outputs(spark, settings, outputs):
    run_dump(spark, with_only_outputs(settings, *outputs))
    assert (
        sorted(path.name for path in Path(settings.output_base).glob("[!.]*"))
        == outputs
    )
    assert_outputs_match_expected(spark, with_only_outputs(settings, *outputs))


def test_report_includes_length_statistics(spark, settings):
    outputs = run_dump(spark, with_only_outputs(settings, REGULAR, LEMMATIZED)).outputs
    expected = {"count": 2, "mean": 12.5, "stddev": 17 / 2**0.5, "min": 4, "max": 21}
    assert outputs[REGULAR].lengths["summary_length"] == pytest.approx(expected)
    expected = {"count": 2, "mean": 2, "stddev": 4 / 2**0.5, "min": 0, "max": 4}
    assert outputs[LEMMATIZED].lengths["body_tokens"] == pytest.approx(expected)


def test_reports_completed_outputs_when_last_write_fails(
    spark, settings, tmp_path, capsys, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("the disk is full")

    monkeypatch.setattr(output_files, "write_vocabulary", raise_disk_full)
    (tmp_path / "run.properties").write_text(settings.to_properties())
    with pytest.raises(OSError, match="disk is full"):
        cli.main([str(tmp_path / "run.properties")])
    assert_outputs_match_expected(
        spark, with_only_outputs(settings, REGULAR, LEMMATIZED)
    )

    stdout = capsys.readouterr().out
    fragments = [
        "input.dir=",
        "[regular]",
        "summary_sentences",
        "[lemmatized]",
        "body_tokens",
        "cat hunt",
        "[vocabulary]",
    ]
    assert sorted(fragments, key=stdout.index) == fragments


def test_resume_reports_statistics_for_reused_outputs(spark, settings):
    initial_reports, resumed_reports = (
        run_dump(spark, settings, resume=True).outputs for _ in range(2)
    )
    assert resumed_reports == {
        output: replace(report, reused=True)
        for output, report in initial_reports.items()
    }


@pytest.mark.parametrize("output", EXPECTED)
def test_fails_before_writing_if_output_exists(spark, settings, output):
    existing_path = Path(settings.output_paths[output])
    existing_path.mkdir(parents=True)
    with pytest.raises(FileExistsError, match=output):
        run_dump(spark, settings)
    assert list(existing_path.parent.rglob("*")) == [existing_path]


def test_resume_completes_outputs_without_source_dump(spark, settings):
    run_dump(spark, with_only_outputs(settings, REGULAR))
    regular_dir = Path(settings.output_paths[REGULAR])
    lemmatized_dir = Path(settings.output_paths[LEMMATIZED])
    lemmatized_dir.mkdir()
    pq.write_table(
        to_arrow_table(EXPECTED[LEMMATIZED][:1], schemas.LEMMATIZED_PAGES),
        lemmatized_dir / "part-0.parquet",
    )
    (lemmatized_dir / "part-1.parquet").write_bytes(b"PAR1")
    regular_file_stats = get_file_stats(regular_dir)

    settings_without_dump = replace(settings, input_path=f"{settings.input_path}-gone")
    report = run_dump(spark, settings_without_dump, resume=True)
    expected_sizes = [
        (LEMMATIZED, False, 2, 39),
        (REGULAR, True, 2, 46),
        (VOCABULARY, False, 6, 8),
    ]
    assert sorted_rows(measure_outputs(spark, report)) == expected_sizes
    assert_outputs_match_expected(spark, settings)
    assert get_file_stats(regular_dir) == regular_file_stats

    all_file_stats = get_file_stats(regular_dir.parent)
    assert all(
        output.reused
        for output in run_dump(
            spark, settings_without_dump, resume=True
        ).outputs.values()
    )
    assert get_file_stats(regular_dir.parent) == all_file_stats
