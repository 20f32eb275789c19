"""Words, lines and hashes of raw text, shared by the corpus operators.

Two word rules are used. `spaced_words` splits at ASCII white space and keeps
punctuation; `plain_words` keeps runs of ASCII letters, digits and non-ASCII
characters. Both lower-case A-Z only, so accented capitals stay as they are.
They work on UTF-8 bytes, whose split, lower and translate run in C.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACE = " \t\n\v\f\r"

# Byte table of plain_words: word bytes map to themselves in lower case, all others to a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

PLAIN_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space; none for a null text."""
    return utf8(text).lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters; none for a null text."""
    return utf8(text).translate(_PLAIN).split()


class WordHashes(dict):
    """64-bit hash of each word; the first words met, which are mostly the common ones, are remembered.

    Every Python worker of an executor may hold a table, so it stays under about 7 MB.
    """

    LIMIT = 50_000

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.LIMIT:
            self[word] = value
        return value

    def of(self, words: Iterable[bytes], count: int) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, count)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` word hashes, in text order; empty for shorter texts."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out = mixed(out) + words[k:n + k]
    return mixed(out)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the faster built-in function."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))
