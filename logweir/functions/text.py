"""Word tokenization and text formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, btrim, coalesce, lit, lower, split

# Word delimiters: ASCII whitespace and sentence punctuation.
_DELIMITERS = r'\s.?!;:\-/,"'
# Non-whitespace control characters. These never form a token on their own.
_CONTROL_CHARS = r"\x00-\x08\x0e-\x1f"
_SEPARATOR_PATTERN = (
    f"[{_DELIMITERS}](?:[{_DELIMITERS}{_CONTROL_CHARS}]*[{_DELIMITERS}])?"
)
_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def words(text: Column) -> Column:
    """Split text into lowercase words, preserving order, apostrophes, brackets and digits."""
    return array_remove(
        split(lower(btrim(text, lit(_TRIM_CHARS))), _SEPARATOR_PATTERN), ""
    )


def format_nullable(text: Column) -> Column:
    """Replace a null key or value with the string ``null`` for display."""
    return coalesce(text, lit("null"))
