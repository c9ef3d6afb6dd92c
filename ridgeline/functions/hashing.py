"""Deterministic hashing: Java's String.hashCode for bucket placement and md5-based sampling.

Both are pure functions of the row's own values, so placement and samples do not depend on how the
data is partitioned, on row order, or on the executor that evaluates them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash(text: Column) -> Column:
    """Java ``String.hashCode`` of ``text`` (null hashed as the text ``null``) as a signed int.

    The fold ``h = h * 31 + c`` runs over the UTF-16 code units of the string modulo 2^32; the code
    units come from the UTF-16BE encoding, four hex digits each.
    """
    units = F.hex(F.encode(F.coalesce(text, F.lit("null")), "UTF-16BE"))
    starts = F.sequence(F.lit(1), F.length(units), F.lit(4))
    codes = F.transform(starts, lambda i: F.conv(F.substring(units, i, 4), 16, 10).cast("bigint"))
    folded = F.aggregate(codes, F.lit(0).cast("bigint"), lambda h, c: (h * 31 + c) % _TWO_32)
    folded = F.when(F.length(units) == 0, F.lit(0).cast("bigint")).otherwise(folded)
    return F.when(folded >= _TWO_31, folded - _TWO_32).otherwise(folded).cast("int")


def hash_bucket(text: Column, buckets: int = 6) -> Column:
    """``abs(hash) % buckets`` with the absolute value taken in 64 bits, so it is never negative."""
    return (F.abs(java_string_hash(text).cast("bigint")) % buckets).cast("int")


def sample_draw(seed: int, *parts: Column) -> Column:
    """Uniform draw in 0..99: first 8 hex digits of md5(``seed:part1:part2...``) modulo 100.

    Null parts are written as the text ``null``.
    """
    pieces = [F.lit(str(seed))] + [F.coalesce(p.cast("string"), F.lit("null")) for p in parts]
    digest = F.md5(F.concat_ws(":", *pieces))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def sampled(rate_percent: Column | int, seed: int, *parts: Column) -> Column:
    """True when the row's draw falls below ``rate_percent``."""
    rate = rate_percent if isinstance(rate_percent, Column) else F.lit(rate_percent)
    return sample_draw(seed, *parts) < rate
