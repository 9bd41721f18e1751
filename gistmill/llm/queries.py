"""Predefined queries that apply each operator to a full corpus table. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.strings import sha256_digest, null_to_empty
from gistmill.llm.exact_dedup import exact_duplicate_groups
from gistmill.llm.html_extraction import extract_main_text
from gistmill.llm.packing import pack_pieces
from gistmill.llm.quality import score_documents
from gistmill.llm.sentence_pieces import encode_documents
from gistmill.llm.sharding import assign_shards
from gistmill.llm.simhash import near_duplicate_groups
from gistmill.llm.substring_dedup import remove_repeated_passages
from gistmill.llm.tables import read_corpus_table
from gistmill.llm.token_pieces import tokenize_into_pieces
from gistmill.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls, derive_seed_hosts
from gistmill.llm.words import collapse_whitespace
from gistmill.sources import filesystem

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
SHARDS = 40

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# Hostname keywords that mark a host as a blocked seed: adult content, gambling, drug sales, advertising and abuse.
BLOCKED_HOST_WORDS = tuple(
    "adult porn xxx bets betting casino poker pills viagra ads adserver malware phishing spam warez".split()
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; return word counts and a hash of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(collapse_whitespace(F.col("text")))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed training sequences of 1,024 tokens."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents", spread=True), tokenizer_dir
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document among its near-duplicates."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents", spread=True)
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages", spread=True)
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalization."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good, using a classifier co-trained on the ``labels`` table."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    return score_documents(docs, read_corpus_table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal size, keeping identical texts in the same shard."""
    text = null_to_empty("text")
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        _estimate_row_bytes(text).alias("size"),
        F.crc32(text).alias("text_crc32"),
        sha256_digest(text).alias("digest"),
    )
    sharded = assign_shards(doc_stats, F.col("digest"), F.col("size"), shards=SHARDS)
    # Shards are balanced by bytes, so a row's assignment after adding a shard cannot be predicted.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )
    encoded = encode_documents(
        docs, _tokenizer_path(tokenizer_dir, SENTENCE_PIECE_FILE)
    )
    return encoded.select(
        "doc_id",
        "ids",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        "round_trip",
    )


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's inbound and outbound links."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return judge_urls(
        pages, URL_RULES, derive_seed_hosts(pages, URL_RULES, BLOCKED_HOST_WORDS)
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, split and pack ``docs``. Each piece's ids are replaced with a checksum to avoid shuffling them."""
    pieces = tokenize_into_pieces(
        docs,
        _tokenizer_path(tokenizer_dir, BYTE_BPE_FILE),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _estimate_row_bytes(text: Column) -> Column:
    """Estimate the row size as the text's byte length plus eight bytes each for an id and a length."""
    return F.octet_length(text).cast("bigint") + 16


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return filesystem.join(directory, name)
