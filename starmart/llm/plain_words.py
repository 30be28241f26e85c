"""Words of a text by Spark's own functions: letters, digits and non-ASCII characters, without case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What separates words: every ASCII character but letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column | str) -> Column:
    """The lower-case words of a text with one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), _BETWEEN, " "))
