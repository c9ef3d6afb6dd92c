"""Tolerant typing of text fields as delivered by delimited files.

Raw logs keep every field as text; an empty field and the literal text ``null`` both mean "missing".
Numbers are accepted only when the whole field has the expected shape, so ``12.7k`` or ``20l5`` never
become numbers by accident, and values that overflow the target type count as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def missing_to_null(c: Column | str) -> Column:
    """Empty text and the text ``null`` become SQL null; anything else is kept unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when((c == "") | (c == "null"), F.lit(None).cast("string")).otherwise(c)


def int_text(c: Column) -> Column:
    """Whole-field base-10 integer that fits in 32 bits, else null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def long_text(c: Column) -> Column:
    """Whole-field base-10 integer that fits in 64 bits, else null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def decimal_text(c: Column) -> Column:
    """Whole-field decimal number (optional sign and fraction) as a double, else null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
