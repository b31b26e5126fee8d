"""Column expressions for text normalization and tokenization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches runs of non-alphanumeric ASCII characters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but equivalent only for ASCII input."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def extract_alphanumeric_words(text: Column) -> Column:
    """Extract runs of ASCII letters, digits and non-ASCII characters, preserving case. Null gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATOR_PATTERN), "")
