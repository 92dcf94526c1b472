"""Helpers for matching and normalizing free text from the gateway and checkout."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Return whether ``text`` contains ``substring``, ignoring ASCII case only; false for null."""
    return coalesce(text.rlike("(?i)" + re.escape(substring)), lit(False))


def normalize_message(message: Column) -> Column:
    """Lowercase ASCII letters, mask digit sequences with ``#`` and collapse whitespace."""
    lowercased = translate(message, string.ascii_uppercase, string.ascii_lowercase)
    masked = regexp_replace(lowercased, "[0-9]+", "#")
    return trim(regexp_replace(masked, r"[ \t\r\n]+", " "))


def distinct_words(text: Column) -> Column:
    """Tokenize ``text`` into distinct words, defined as sequences of Unicode letters."""
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0))
