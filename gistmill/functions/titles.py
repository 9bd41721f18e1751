"""Page title classification and normalization, and wiki link extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.strings import let, is_full_match

# A page is not an article if its lowercased title contains this word or starts with one of these prefixes.
DISAMBIGUATION = "disambiguation"
META_PREFIXES = ("wikipedia:", "template:", "file:", "draft:", "help:")

# Links with these prefixes embed media or assign a category instead of pointing to a page.
MEDIA_PREFIXES = ("File:", "Image:", "Category:")

# The text of a plain link: ASCII letters, digits, underscores and whitespace.
PLAIN_LINK_TEXT = r"[\w\s]+"

_ANY_LINK = r"\[\[([^\[\]]*)\]\]"


def is_disambiguation(title: Column) -> Column:
    """Check whether the title indicates a disambiguation page."""
    return _matches_ignore_case(title, DISAMBIGUATION)


def is_meta_title(title: Column) -> Column:
    """Check whether the title indicates a meta page about the wiki itself."""
    return _matches_ignore_case(title, _prefix_pattern(META_PREFIXES))


def title_form(name: Column) -> Column:
    """Normalize a name into the join key used to match links to titles. Return null for a blank name.

    Collapses runs of underscores and whitespace to one space, trims the result, and capitalizes a leading a-z.
    """

    def capitalize(trimmed: Column) -> Column:
        first_code = F.ascii(trimmed)
        capitalized = F.concat(
            F.char(first_code - (ord("a") - ord("A"))), F.substr(trimmed, F.lit(2))
        )
        return F.when(first_code.between(ord("a"), ord("z")), capitalized).when(
            trimmed != "", trimmed
        )

    return let(F.trim(F.regexp_replace(name, r"[_\s]+", " ")), capitalize)


def is_plain_link(link: Column) -> Column:
    """Check whether ``extract_plain_links`` could have produced this value."""
    return link.isNotNull() & is_full_match(link, PLAIN_LINK_TEXT)


def extract_plain_links(text: Column) -> Column:
    """Return the distinct, sorted texts of links without a label, punctuation or non-ASCII letters."""
    return F.sort_array(
        F.array_distinct(
            F.regexp_extract_all(text, F.lit(rf"\[\[({PLAIN_LINK_TEXT})\]\]"), 1)
        )
    )


def extract_link_texts(wikitext: Column) -> Column:
    """Return the text inside the brackets of every innermost link, in document order."""
    return F.regexp_extract_all(wikitext, F.lit(_ANY_LINK), 1)


def link_target(link_text: Column) -> Column:
    """Return the normalized title of the link's target page, or null if it does not point to a page."""
    name = F.substring_index(F.substring_index(link_text, "|", 1), "#", 1)
    return let(
        title_form(name),
        lambda target: F.when(~target.rlike(_prefix_pattern(MEDIA_PREFIXES)), target),
    )


def _matches_ignore_case(title: Column, ascii_pattern: str) -> Column:
    """Match case-insensitively. The Kelvin sign is the only non-ASCII character that lowercases to an ASCII letter."""
    return F.replace(title, F.lit("\N{KELVIN SIGN}"), F.lit("k")).rlike(
        f"(?i){ascii_pattern}"
    )


def _prefix_pattern(prefixes: tuple[str, ...]) -> str:
    return rf"\A(?:{'|'.join(prefixes)})"
