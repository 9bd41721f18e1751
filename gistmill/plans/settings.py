"""Dump run settings and their properties file format."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from gistmill.sources import filesystem

REGULAR = "regular"
LEMMATIZED = "lemmatized"
VOCABULARY = "vocabulary"

# Maps each setting to its key in the properties file.
PROPERTY_KEYS = {
    "input_path": "input.dir",
    "output_base": "output.base.path",
    "master": "spark.master",
    "regular_name": "output.regularFileName",
    "lemmatized_name": "output.lemmatizedFileName",
    "vocabulary_name": "output.vocabularyFileName",
    "newline_replacement": "output.newLineReplacement",
    "keep_body": "keepBody",
    "dictionary_path": "lemmas.dictionary",
    "model_path": "lemmas.model",
    "stop_words_path": "lemmas.stopWords",
}
_REQUIRED_FIELDS = ("input_path", "output_base", "master")
_BOOLEAN_VALUES = {
    "true": True,
    "yes": True,
    "on": True,
    "false": False,
    "no": False,
    "off": False,
}

_ENTRY = re.compile(
    r"""^[ \t\f]* (?![ \t\f\n#!])
        (?P<key> (?: \\\n[ \t\f]* | \\. | [^\\=: \t\f\n] )+ )
        [ \t\f]* [=:]? [ \t\f]*
        (?P<value> (?: \\. | [^\\\n] )* )""",
    re.MULTILINE | re.DOTALL | re.VERBOSE,
)
_ESCAPE = re.compile(r"\\(?:u(?P<code>[0-9a-fA-F]{4})|\n[ \t\f]*|(?P<char>.))")
_NAMED_ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "f": "\f"}


class SettingsError(ValueError):
    """Raised when settings are missing, invalid or conflicting."""


@dataclass(frozen=True)
class Settings:
    """Input and output settings for a dump run. An output without a name is neither computed nor written.

    Lemmas come from a Parquet ``(form, lemma)`` dictionary or a saved language model, falling back to the
    built-in English rules. Stop words come from a Parquet ``(word)`` table, defaulting to Spark's English list.
    """

    input_path: str
    output_base: str
    master: str
    regular_name: str | None = None
    lemmatized_name: str | None = None
    vocabulary_name: str | None = None
    newline_replacement: str | None = None
    keep_body: bool = True
    dictionary_path: str | None = None
    model_path: str | None = None
    stop_words_path: str | None = None
    spark_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        missing = [
            PROPERTY_KEYS[name] for name in _REQUIRED_FIELDS if not getattr(self, name)
        ]
        if missing:
            raise SettingsError(f"missing required settings: {', '.join(missing)}")
        if len(set(self.output_paths.values())) < len(self.output_paths):
            raise SettingsError("two outputs have the same name")
        if self.dictionary_path and self.model_path:
            raise SettingsError(
                "lemmas come from either a dictionary or a model, not both"
            )

    @property
    def output_paths(self) -> dict[str, str]:
        """The path of each configured output, in write order."""
        names = {
            REGULAR: self.regular_name,
            LEMMATIZED: self.lemmatized_name,
            VOCABULARY: self.vocabulary_name,
        }
        return {
            output: filesystem.join(self.output_base, name)
            for output, name in names.items()
            if name
        }

    @classmethod
    def load(cls, path: str) -> "Settings":
        """Read a properties file from the local disk or any Hadoop file system."""
        return cls.from_properties(filesystem.read_text(path))

    @classmethod
    def from_properties(cls, text: str) -> "Settings":
        """Parse text in Java properties format. Additional ``spark.*`` keys become session options."""
        normalized = re.sub(r"\r\n?", "\n", text.removeprefix("\N{BYTE ORDER MARK}"))
        entries = {
            _unescape(entry["key"]): _unescape(entry["value"])
            for entry in _ENTRY.finditer(normalized)
        }
        values = {name: entries.pop(key, None) for name, key in PROPERTY_KEYS.items()}
        keep_body_value = (values.pop("keep_body") or "true").strip().lower()
        if keep_body_value not in _BOOLEAN_VALUES:
            raise SettingsError(
                f"{PROPERTY_KEYS['keep_body']} must be true or false, not {keep_body_value!r}"
            )
        options = {
            key: value for key, value in entries.items() if key.startswith("spark.")
        }
        return cls(
            **values, keep_body=_BOOLEAN_VALUES[keep_body_value], spark_options=options
        )

    def to_properties(self) -> str:
        """Serialize to Java properties format. Session options are omitted because they may contain credentials."""
        values = {key: getattr(self, name) for name, key in PROPERTY_KEYS.items()}
        values[PROPERTY_KEYS["keep_body"]] = str(self.keep_body).lower()
        return "".join(
            f"{key}={_escape(value)}\n"
            for key, value in values.items()
            if value is not None
        )


def _escape(value: str) -> str:
    return re.sub(
        r"[\x00-\x20]",
        lambda match: rf"\u{ord(match[0]):04x}",
        value.replace("\\", "\\\\"),
    )


def _unescape(text: str) -> str:
    def decode_escape(match: re.Match) -> str:
        if match["code"]:
            return chr(int(match["code"], 16))
        return _NAMED_ESCAPES.get(match["char"], match["char"] or "")

    # Unicode escapes are UTF-16 code units, so round-trip through UTF-16 to combine surrogate pairs.
    return (
        _ESCAPE.sub(decode_escape, text)
        .encode("utf-16", "surrogatepass")
        .decode("utf-16", "replace")
    )
