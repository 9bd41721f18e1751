"""The main job: builds the article dataset, lemmatized dataset and vocabulary from dump files."""

import time
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill import schemas
from gistmill.learning.language_model import LanguageModel
from gistmill.operators.english import english_lexicon, english_stop_words
from gistmill.operators.extraction import extract_articles
from gistmill.operators.lexicon import Lexicon
from gistmill.operators.preprocessing import preprocess
from gistmill.operators.vocabulary import (
    article_word_counts,
    joined_word_counts,
    word_counts,
)
from gistmill.plans import publishing
from gistmill.plans.reports import (
    ProgressListener,
    OutputFinished,
    OutputReport,
    OutputStarted,
    RunReport,
    RunStarted,
)
from gistmill.plans.settings import LEMMATIZED, REGULAR, VOCABULARY, Settings
from gistmill.sources import outputs
from gistmill.sources.dump_files import read_dump
from gistmill.sources.scratch import store
from gistmill.sources.tables import read_validated_parquet

_OUTPUT_READERS = {
    REGULAR: publishing.read_articles,
    LEMMATIZED: publishing.read_lemmatized,
    VOCABULARY: outputs.read_vocabulary,
}


def run_dump(
    spark: SparkSession,
    settings: Settings,
    *,
    resume: bool = False,
    listener: ProgressListener = lambda event: None
) -> RunReport:
    """Write the outputs configured in ``settings``, failing before any write if one of them already exists.

    Each output is built from the previously written one where available, so the dump is read at most once,
    no caching is needed, and losing an executor reruns only its own tasks. With ``resume``, complete outputs
    are reused, and incomplete ones are moved aside and rebuilt.

    ``listener`` receives the settings and per-output events as they occur, so progress is reported even if the
    run fails later.
    """
    start_time = time.monotonic()
    listener(RunStarted(settings))
    paths = settings.output_paths
    if not resume:
        outputs.require_absent(spark, *paths.values())

    pipeline = _DumpPipeline(spark, settings)
    reports = {}
    for output, path in paths.items():
        listener(OutputStarted(output, path))
        if resume and outputs.is_complete(spark, path):
            reports[output] = pipeline.report_on(output)
        else:
            if resume:
                outputs.move_incomplete_output(spark, path)
            reports[output] = pipeline.write(output)
        listener(OutputFinished(output, reports[output]))
    report = RunReport(settings, reports, time.monotonic() - start_time)
    listener(report)
    return report


def read_output(spark: SparkSession, settings: Settings, output: str) -> DataFrame:
    """Read back the ``regular``, ``lemmatized`` or ``vocabulary`` output of a run."""
    return _OUTPUT_READERS[output](spark, settings.output_paths[output])


def measure_outputs(spark: SparkSession, report: RunReport) -> DataFrame:
    """Return each output's reuse flag, row count and total size (characters, or word occurrences for the vocabulary)."""

    def measure_output(output: str) -> DataFrame:
        size = (
            F.col("count")
            if output == VOCABULARY
            else F.length("summary") + F.length("body")
        )
        return read_output(spark, report.settings, output).agg(
            F.lit(output).alias("output_name"),
            F.lit(report.outputs[output].reused).alias("reused"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(size), F.lit(0)).alias("total_size"),
        )

    return reduce(DataFrame.unionByName, map(measure_output, report.outputs))


class _DumpPipeline:
    """The stages of one run, each initialized lazily when an output needs it."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark = spark
        self._settings = settings
        self._paths = settings.output_paths

    def write(self, output: str) -> OutputReport:
        path = self._paths[output]
        if output == REGULAR:
            return publishing.write_articles(self._extract(), path)
        if output == LEMMATIZED:
            return publishing.write_lemmatized(self._token_pages(), path)
        outputs.write_vocabulary(self._vocabulary(), path)
        return OutputReport(path)

    def report_on(self, output: str) -> OutputReport:
        path = self._paths[output]
        if output == REGULAR:
            return publishing.report_on_articles(self._spark, path)
        if output == LEMMATIZED:
            return publishing.report_on_lemmatized(self._spark, path)
        return OutputReport(path, reused=True)

    def _extract(self) -> DataFrame:
        return extract_articles(
            read_dump(self._spark, self._settings.input_path),
            keep_body=self._settings.keep_body,
            newline_replacement=self._settings.newline_replacement,
        )

    @cached_property
    def _articles(self) -> DataFrame:
        if REGULAR in self._paths:
            return read_output(self._spark, self._settings, REGULAR)
        if self._settings.dictionary_path or self._settings.model_path:
            return self._extract()
        # Materialize the articles: the built-in English lexicon needs an extra pass to check candidate lemmas.
        return store(self._extract().drop("internal_links"), "articles").frame

    def _token_pages(self) -> DataFrame:
        if self._settings.model_path:
            model = LanguageModel.load(self._spark, self._settings.model_path)
            return model.preprocess(self._articles, self._stop_words)
        return preprocess(self._articles, self._lexicon)

    def _vocabulary(self) -> DataFrame:
        if LEMMATIZED in self._paths:
            return joined_word_counts(
                read_output(self._spark, self._settings, LEMMATIZED)
            )
        if self._settings.model_path:
            return word_counts(self._token_pages())
        return article_word_counts(self._articles, self._lexicon)

    @cached_property
    def _stop_words(self) -> DataFrame:
        path = self._settings.stop_words_path
        return (
            read_validated_parquet(self._spark, path, schemas.STOP_WORDS)
            if path
            else english_stop_words(self._spark)
        )

    @cached_property
    def _lexicon(self) -> Lexicon:
        path = self._settings.dictionary_path
        if not path:
            return english_lexicon(self._articles, self._stop_words)
        return Lexicon(
            read_validated_parquet(self._spark, path, schemas.DICTIONARY),
            self._stop_words,
        )
