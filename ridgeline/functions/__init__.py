"""Column-level building blocks shared by the operators."""

from ridgeline.functions.hashing import java_string_hash, hash_bucket, sample_draw, sampled
from ridgeline.functions.moments import moment_aggs, with_mean_variance
from ridgeline.functions.text import missing_to_null, int_text, decimal_text, long_text
from ridgeline.functions.tokens import tokens, PROFILES

__all__ = [
    "PROFILES",
    "decimal_text",
    "hash_bucket",
    "int_text",
    "java_string_hash",
    "long_text",
    "missing_to_null",
    "moment_aggs",
    "sample_draw",
    "sampled",
    "tokens",
    "with_mean_variance",
]
