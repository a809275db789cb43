"""Text column functions: tokens, punctuation, substring counts."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters.
ASCII_PUNCTUATION = string.punctuation

# A token is a maximal run of Unicode letters and digits, or any other single
# character that is not white space.
TOKEN_PATTERN = r"(?U)[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Unicode lower-cased tokens of a text, in order (``don't`` gives don, ', t)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def strip_punctuation(text: str | Column) -> Column:
    """Delete the 32 ASCII punctuation characters without inserting a space."""
    return F.translate(_col(text), ASCII_PUNCTUATION, "")


def count_substring(text: str | Column, term: str) -> Column:
    """Non-overlapping occurrences of ``term``, inside longer words too."""
    return F.regexp_count(_col(text), F.lit(re.escape(term)))
