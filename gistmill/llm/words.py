"""Word tokenization shared by the operators in this package. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_SPACE = ord(" ")
_WHITE_SPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space. Nulls become empty strings."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def collapse_whitespace_bytes(text: bytes) -> bytes:
    """Apply the same normalization as ``collapse_whitespace`` to UTF-8 bytes."""
    normalized = text.translate(_WHITE_SPACE_TO_SPACE)
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return an end-exclusive ``(start, end)`` row for each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def find_word_offsets(text: bytes) -> np.ndarray:
    """Return a ``(start, end)`` row of byte offsets for each word in the text."""
    return find_true_runs(
        np.frombuffer(text.translate(_WHITE_SPACE_TO_SPACE), np.uint8) != _SPACE
    )


class Words:
    """The words of a text, stored as one byte string plus offsets so that any phrase is a single slice."""

    def __init__(self, text: bytes) -> None:
        self._joined = collapse_whitespace_bytes(text).strip(b" ")
        padded = b" %b " % self._joined if self._joined else b" "
        self._offsets = np.flatnonzero(np.frombuffer(padded, np.uint8) == _SPACE)

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.diff(self._offsets) - 1

    def phrases(self, starts: np.ndarray, length: int) -> Iterator[bytes]:
        """Return the space-joined n-gram of ``length`` words at each word position in ``starts``."""
        start_offsets = self._offsets[starts]
        end_offsets = self._offsets[starts + length] - 1
        return map(
            self._joined.__getitem__, map(slice, start_offsets.data, end_offsets.data)
        )

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit hash of each n-gram from ``phrases``."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.phrases(starts, length)), np.uint64, len(starts)
        )
