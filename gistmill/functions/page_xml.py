"""Extract fields from raw ``<page>`` records.

Extraction uses regexes instead of an XML parser, because dumps contain records that are not
well-formed XML. Each field comes from its first occurrence, and is null when missing or malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.strings import let, replace_literals

# The five predefined XML entities. The ampersand comes last to avoid double decoding.
XML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}

_INTEGER = r"\A[+-]?[0-9]+\z"
_UTC_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def decode_entities(text: Column) -> Column:
    """Decode one level of XML escaping."""
    return replace_literals(text, XML_ENTITIES)


def page_id(record: Column) -> Column:
    """Extract the page id, without falling back to the revision or contributor ids that follow it."""
    return _extract_typed_element(record, "id", _INTEGER, "bigint")


def extract_namespace_id(record: Column) -> Column:
    """Extract the page's namespace id."""
    return _extract_typed_element(record, "ns", _INTEGER, "bigint")


def extract_revision_timestamp(record: Column) -> Column:
    """Extract the revision timestamp, independent of the session time zone."""
    return _extract_typed_element(record, "timestamp", _UTC_TIME, "timestamp_ltz")


def extract_title(record: Column) -> Column:
    """Extract and decode the page title."""
    return decode_entities(
        _extract_after_delimiter(
            record, f"<title(>{_element_content_pattern('title')})</title>"
        )
    )


def extract_redirect_title(record: Column) -> Column:
    """Extract and decode the title of the redirect target."""
    return decode_entities(
        _extract_after_delimiter(record, r'<redirect title=("[^"]*)"')
    )


def extract_escaped_wikitext(record: Column) -> Column:
    """Extract the XML-escaped content of the text element. A self-closing element yields null."""
    return _extract_after_delimiter(
        record, rf"<text(?:\s[^>]*)?(?<!/)(>{_element_content_pattern('text')})</text>"
    )


def _element_content_pattern(tag: str) -> str:
    """Build a regex for content up to the closing tag. Unlike ``.*?``, it only checks for the tag at each ``<``."""
    return f"[^<]*(?:<(?!/{tag}>)[^<]*)*+"


def _extract_typed_element(
    record: Column, tag: str, value_pattern: str, data_type: str
) -> Column:
    content = F.regexp_extract(
        record, f"<{tag}>({_element_content_pattern(tag)})</{tag}>", 1
    )
    return F.regexp_extract(content, value_pattern, 0).try_cast(data_type)


def _extract_after_delimiter(record: Column, pattern: str) -> Column:
    """Return group 1 without its leading delimiter, which is captured only to distinguish empty from missing fields."""
    return let(
        F.regexp_extract(record, pattern, 1),
        lambda captured: F.when(captured != "", F.substr(captured, F.lit(2))),
    )
