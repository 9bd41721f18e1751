"""Explicit schemas for the tables that the jobs read and write. Schemas are never inferred from the data."""

DUMP_BLOCKS = "file_name STRING, block_no BIGINT, block_text STRING"
DUMP_PAGES = "record_id BIGINT, dump_file STRING, page_xml STRING"
PAGE_EDITS = "edit_id BIGINT, page_id BIGINT, edited_at TIMESTAMP, received_at TIMESTAMP, is_deleted BOOLEAN, page_xml STRING"

ARTICLES = (
    "id BIGINT, title STRING, summary STRING, body STRING, internal_links ARRAY<STRING>"
)
TOKEN_PAGES = "id BIGINT, title STRING, summary ARRAY<STRING>, body ARRAY<STRING>"
LEMMATIZED_PAGES = "id BIGINT, title STRING, summary STRING, body STRING"
VOCABULARY = "word STRING, count BIGINT"
PAGE_STATES = (
    "id BIGINT, edit_id BIGINT, edited_at TIMESTAMP, is_article BOOLEAN, "
    "title STRING, summary STRING, body STRING, internal_links ARRAY<STRING>"
)

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING"
DICTIONARY = "form STRING, lemma STRING"
LEMMA_FORMS = f"{DICTIONARY}, pos_tag STRING"
STOP_WORDS = "word STRING"
TAGGED_SENTENCES = "sentence_id BIGINT, split_name STRING, tokens ARRAY<STRUCT<form: STRING, lemma: STRING, pos_tag: STRING>>"

ARTICLE_COLUMNS = ("id", "title", "summary", "body", "internal_links")
TEXT_FIELDS = ("summary", "body")
