"""Column expressions over text that several operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    ``lower`` does the same for text without other letters, and is several
    times faster than a character map.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    An expression that stands inside a lambda is otherwise computed for every
    element the lambda sees.
    """
    return F.transform(F.array(value), lambda x: use(x))[0]


def positions(count: Column) -> Column:
    """The array 0..count-1; empty for a count below one."""
    return F.when(count >= 1, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def grams(words: Column, length: int) -> Column:
    """A 64-bit hash of every run of ``length`` consecutive words, in text order."""

    def hashed(words: Column) -> Column:
        starts = positions(F.size(words) - F.lit(length - 1))
        return F.transform(starts, lambda i: F.xxhash64(*[words[i + n] for n in range(length)]))

    return bind(words, hashed)
