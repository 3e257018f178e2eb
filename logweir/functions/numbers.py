"""Strict numeric parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, when

_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN (which Spark sorts above infinity)."""
    return when(F.abs(number) < math.inf, number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number. Unlike a cast, returns null for ``NaN``, ``1f`` and hex."""
    number = when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
    # Unlike `finite_or_null`, this references the expression once, so the text is parsed once.
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))
