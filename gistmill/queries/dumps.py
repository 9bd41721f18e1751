"""Jobs that restore dump files from the ``dump_blocks`` table and process them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.plans.dump_run import read_output, run_dump
from gistmill.plans.settings import LEMMATIZED, REGULAR, VOCABULARY, Settings
from gistmill.queries.inputs import show_report
from gistmill.sources import filesystem
from gistmill.sources.dump_files import read_dump, restore_dump_files
from gistmill.sources.scratch import scratch_path
from gistmill.sources.tables import read_table, table_path


def dump_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one raw record per complete page from the plain and compressed dump files."""
    return read_dump(spark, _restore_dump(spark, data_dir))


def full_dump_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from a settings file, as the CLI does, and union its three outputs."""
    settings_file = filesystem.join(scratch_path(spark, "settings"), "run.properties")
    filesystem.write_text(
        spark, settings_file, full_run_settings(spark, data_dir).to_properties()
    )
    settings = Settings.load(settings_file)
    run_dump(spark, settings, listener=show_report)
    output_dfs = (
        read_output(spark, settings, output).select(
            F.lit(output).alias("output_name"), "*"
        )
        for output in settings.output_paths
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), output_dfs
    )


def regular_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dataset of cleaned summaries, bodies and links."""
    return _run_and_read_output(
        spark, _settings(spark, data_dir, regular_name="articles"), REGULAR
    )


def summaries_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a dataset of single-line summaries, with backslash-escaped newlines and no bodies."""
    settings = _settings(
        spark,
        data_dir,
        regular_name="summaries",
        keep_body=False,
        newline_replacement="\\n",
    )
    return _run_and_read_output(spark, settings, REGULAR)


def lemmatized_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dataset of lemmatized summaries and bodies."""
    return _run_and_read_output(
        spark, _settings(spark, data_dir, lemmatized_name="lemmatized"), LEMMATIZED
    )


def vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vocabulary file and return each lemma with its count."""
    return _run_and_read_output(
        spark, _settings(spark, data_dir, vocabulary_name="vocabulary.tsv"), VOCABULARY
    )


def full_run_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Restore the dump and return settings that enable all three outputs and replace newlines with spaces."""
    return _settings(
        spark,
        data_dir,
        regular_name="articles",
        lemmatized_name="lemmatized",
        vocabulary_name="vocabulary.tsv",
        newline_replacement=" ",
    )


def _restore_dump(spark: SparkSession, data_dir: str) -> str:
    dump_dir = scratch_path(spark, "dump")
    restore_dump_files(read_table(spark, data_dir, "dump_blocks"), dump_dir)
    return dump_dir


def _settings(spark: SparkSession, data_dir: str, **choices) -> Settings:
    return Settings(
        input_path=_restore_dump(spark, data_dir),
        output_base=scratch_path(spark, "outputs"),
        master=spark.sparkContext.master,
        dictionary_path=table_path(data_dir, "lemma_forms"),
        stop_words_path=table_path(data_dir, "stop_words"),
        **choices,
    )


def _run_and_read_output(
    spark: SparkSession, settings: Settings, output: str
) -> DataFrame:
    run_dump(spark, settings, listener=show_report)
    return read_output(spark, settings, output)
