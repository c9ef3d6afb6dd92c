"""Tokenisers for the four text profiles used by the word jobs.

Each profile is a preparation of the text followed by "maximal runs of characters not in a delimiter
set", evaluated with ``regexp_extract_all`` so tokenising stays inside the JVM and whole-stage code
generation.  Tokens are never empty and an empty or null text gives no tokens.

* ``whitespace`` -- runs of anything but space, tab, LF, CR and FF; case and punctuation kept.
* ``lowercase``  -- the same after Unicode lower-casing.
* ``prose``      -- lower-case, a space before every ``[`` and after every ``]``, every ``--`` replaced by
                    a space, then runs of characters other than space . ! ? , _ : ; and double quote.
* ``verse``      -- lower-case, then runs of characters other than space . ! ? ( ) ' , _ : ; and double quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns: runs of characters outside each profile's delimiter set.
WHITESPACE_TOKEN = "[^ \t\n\r\f]+"
PROSE_TOKEN = '[^ .!?,_:;"]+'
VERSE_TOKEN = "[^ .!?()',_:;\"]+"

PROFILES = ("whitespace", "lowercase", "prose", "verse")


def _prose_prepare(text: Column) -> Column:
    spaced = F.replace(F.replace(F.lower(text), F.lit("["), F.lit(" [")), F.lit("]"), F.lit("] "))
    return F.replace(spaced, F.lit("--"), F.lit(" "))


def tokens(text: Column | str, profile: str = "whitespace") -> Column:
    """Array of the tokens of ``text`` under ``profile`` (null text gives an empty array)."""
    text = F.col(text) if isinstance(text, str) else text
    if profile == "whitespace":
        prepared, pattern = text, WHITESPACE_TOKEN
    elif profile == "lowercase":
        prepared, pattern = F.lower(text), WHITESPACE_TOKEN
    elif profile == "prose":
        prepared, pattern = _prose_prepare(text), PROSE_TOKEN
    elif profile == "verse":
        prepared, pattern = F.lower(text), VERSE_TOKEN
    else:
        raise ValueError(f"unknown token profile {profile!r}; expected one of {PROFILES}")
    return F.coalesce(F.regexp_extract_all(prepared, F.lit(pattern), 0), F.array().cast("array<string>"))
