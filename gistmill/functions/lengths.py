"""Length metrics used to compute dataset statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.strings import count_occurrences, let, null_to_empty
from gistmill.functions.token_lists import token_count
from gistmill.schemas import TEXT_FIELDS


def char_count(text: Column | str) -> Column:
    """Count code points, treating null as an empty string."""
    return F.length(null_to_empty(text))


def sentence_count(text: Column | str) -> Column:
    """Count period-delimited segments, ignoring trailing empty segments.

    An empty string counts as one segment, and a text containing only periods counts as zero.
    """
    text = null_to_empty(text)
    return let(
        F.rtrim(text, F.lit(".")),
        lambda trimmed: F.when((trimmed == "") & (text != ""), 0).otherwise(
            count_occurrences(trimmed, ".") + 1
        ),
    )


def text_length_metrics() -> dict[str, Column]:
    """Return character and sentence counts for an article's summary and body, keyed by metric name."""
    return {
        f"{field}_{suffix}": metric_fn(field)
        for field in TEXT_FIELDS
        for suffix, metric_fn in (("length", char_count), ("sentences", sentence_count))
    }


def token_count_metrics() -> dict[str, Column]:
    """Return token counts for a preprocessed page's summary and body, keyed by metric name."""
    return {f"{field}_tokens": token_count(field) for field in TEXT_FIELDS}
