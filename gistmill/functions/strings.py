"""Small string helpers shared by the other column functions."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE_AND_CONTROLS = "".join(chr(code) for code in range(0x21))

# Unicode's Final_Sigma condition: preceded by a cased letter and not followed by one, skipping case-ignorable
# characters (marks, format and modifier characters, and word-internal punctuation).
_CASE_IGNORABLE = (
    r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'.:"
    r"\u00B7\u0387\u055F\u05F4\u2018\u2019\u2024\u2027\uFE13\uFE52\uFE55\uFF07\uFF0E\uFF1A"
)
_CASED = rf"[\p{{IsLowercase}}\p{{IsUppercase}}\p{{Lt}}&&[^{_CASE_IGNORABLE}]]"
_FINAL_SIGMA = rf"({_CASED}[{_CASE_IGNORABLE}]*+)Σ(?![{_CASE_IGNORABLE}]*+{_CASED})"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return F.transform(F.array(value), func)[0]


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def nested_lit(value: Sequence, data_type: str) -> Column:
    """Create a nested literal from a single JSON string; ``lit`` would build it element by element."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_case(text: Column | str) -> Column:
    """Lowercase Unicode text regardless of executor locale. Null is treated as empty. Not for use in aggregates.

    Spark's built-in ``lower`` is locale-dependent. Its first call also blocks all tasks on an executor while a table
    of every code point is built, which takes seconds and sometimes many minutes. Java's lowercasing has its own
    rule for Σ and takes quadratic time on runs of Σ or İ, so both are replaced beforehand.
    """

    def lowercase_sigmas(value: Column) -> Column:
        replaced = F.replace(
            F.regexp_replace(value, _FINAL_SIGMA, "$1ς"), F.lit("Σ"), F.lit("σ")
        )
        return F.when(value.contains("Σ"), replaced).otherwise(value)

    prepared = replace_literals(
        let(null_to_empty(text), lowercase_sigmas), {"İ": "i\N{COMBINING DOT ABOVE}"}
    )
    return F.java_method(
        F.lit("org.apache.commons.lang3.StringUtils"),
        F.lit("toRootLowerCase"),
        prepared,
    )


def sha256_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest, used in place of the full text when only equality matters."""
    return F.unhex(F.sha2(text, 256))


def contains_any(text: Column, literals: Iterable[str]) -> Column:
    """Check whether the text contains any of the literals. Searches bytes, avoiding the decoding a regex requires."""
    return reduce(operator.or_, map(text.contains, literals))


def replace_literals(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply the replacements in order. Both keys and values are literal strings, not regexes.

    Each ``replace`` is guarded by ``contains``, which scans text about three times as fast.
    """

    def apply_replacement(acc: Column, pair: Column) -> Column:
        old, new = pair[0], pair[1]
        return F.when(acc.contains(old), F.replace(acc, old, new)).otherwise(acc)

    return F.aggregate(
        nested_lit(list(replacements.items()), "ARRAY<ARRAY<STRING>>"),
        text,
        apply_replacement,
    )


def trim_controls(text: Column) -> Column:
    """Trim characters up to U+0020 from both ends; Spark's built-in ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(_SPACE_AND_CONTROLS))


def count_occurrences(text: Column, literal: str) -> Column:
    """Count non-overlapping occurrences of ``literal``, scanning left to right."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(literal))
    )
    return (removed_bytes / len(literal.encode())).cast("int")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, the end anchor does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_lines(text: Column) -> Column:
    """Split text on LF, returning an empty array for an empty string. ``text`` is evaluated twice."""
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())
