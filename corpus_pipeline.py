"""Pipeline from raw documents to packed training sequences: quality filtering, three deduplication stages, and packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the last return
rows of ``docs`` and preserve its columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.llm.exact_dedup import drop_exact_duplicates
from gistmill.llm.quality import drop_low_quality, train_quality_model
from gistmill.llm.queries import build_packing_manifest
from gistmill.llm.rows import unwrap_columns, wrap_columns
from gistmill.llm.simhash import drop_near_duplicates
from gistmill.llm.substring_dedup import remove_repeated_passages
from gistmill.llm.tables import read_corpus_table
from gistmill.sources.scratch import store_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier co-trained from the corpus labels. Drop texts that are null or have no words."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical up to whitespace, keeping the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each cluster of similar SimHash fingerprints, keeping the row with the smallest id (nulls last)."""
    return drop_near_duplicates(docs)


def remove_shared_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller id, and update ``n_chars``.

    Documents with all their words removed are dropped. Those with none removed are unchanged, even if text or id is null.
    """
    deduped = remove_repeated_passages(wrap_columns(docs, "doc_id", "text", "n_chars"))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return unwrap_columns(
        deduped.filter(
            is_unchanged | (F.col("n_removed") < F.col("n_words"))
        ).withColumn("n_chars", n_chars),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the 1,024-token sequences. A null text yields only its end marker."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_shared_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result in the shared directory.

    Once a stage's output is written, the previous output and the stage's intermediate tables are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    previous_output = None
    for name, stage in STAGES:
        output = store_result(partial(stage, spark, docs, sf_dir), name)
        if previous_output:
            previous_output.release()
        docs, previous_output = output.frame, output
    return docs
