"""Typing, validation and de-duplication of the raw click log.

A raw click-log row has sixteen text fields.  ``parse_events`` types the valid rows into events and
``quarantine`` returns the rejected rows unchanged with the first rule they break, so accepted plus
quarantined rows always equal the input.  Both are a single projection and filter over the scan: no
shuffle, and Catalyst prunes the columns a later step does not use.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.text import decimal_text, int_text, missing_to_null
from ridgeline.sources.files import CLICK_LOG_FIELDS

# Event actions (first word of the raw event type), upper-cased.
ACTIONS = ("CHANGE", "CLICK", "DISPLAY", "EDIT", "SHOW", "SUBMIT", "VISIT")
# Event subtypes (the words after the action, upper-cased and joined with underscores).
SUBTYPES = (
    "ALTERNATIVE", "BADGES", "BADGE_DETAIL", "CONTACT_BANNER", "CONTACT_BUTTON", "CONTACT_FORM",
    "DEALER_PHONE", "FEATURES", "GET_DIRECTIONS", "MARKET_REPORT", "PHOTO_MODAL", "VEHICLE_HISTORY",
)
# Vehicle conditions, body styles and cab styles, upper-cased.
CONDITIONS = ("NEW", "USED", "CPO")
BODY_STYLES = ("CHASSIS", "CONVERTIBLE", "COUPE", "HATCHBACK", "MINIVAN", "PICKUP", "SUV", "SEDAN", "VAN",
               "WAGON")
CAB_STYLES = ("CREW", "EXTENDED", "REGULAR")

# Accepted event time text: date, space, time, optional fraction of 1 to 6 digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Columns of a typed event, in order.
EVENT_FIELDS = (
    "event_type", "event_subtype", "event_time", "city", "vin", "condition", "year", "make", "model",
    "trim", "body_style", "cab_style", "price", "mileage", "free_carfax_report", "features",
)
EVENT_COLUMNS = ("user_id",) + EVENT_FIELDS

# Event fields after time, type and subtype: the tie-breakers of the session order.
EVENT_TIEBREAK = tuple(f for f in EVENT_FIELDS if f not in ("event_time", "event_type", "event_subtype"))
SESSION_ORDER = ("event_time", "event_type", "event_subtype") + EVENT_TIEBREAK


def _one_of(c: Column, words: Sequence[str], rest: str = "") -> Column:
    """Whether the upper-cased text is missing or one of ``words``, up to a match of ``rest``."""
    return c.isNull() | (c == "null") | F.upper(c).rlike(rf"\A((?:{'|'.join(words)}){rest}|)\z")


def _present_or(c: Column, typed: Column) -> Column:
    """Whether the text is missing or could be typed."""
    return c.isNull() | c.isin("", "null") | typed.isNotNull()


def _rules() -> dict[str, Column]:
    """What a valid row fulfils, by the name of the raw field, in the order in which broken rules are reported.

    The conditions are kept small on purpose: together with the typing they must fit in one generated method of the
    size that the JVM still compiles, or every row is interpreted and parsing takes three times as long.
    """
    raw = {f: F.col(f) for f in CLICK_LOG_FIELDS}
    subtypes = "|".join(s.replace("_", "[ _]") for s in SUBTYPES)
    return {
        "event_type": F.upper("event_type").rlike(rf"\A(?:{'|'.join(ACTIONS)}) (?:{subtypes})\z"),
        "event_timestamp": _event_time().isNotNull(),
        "vehicle_condition": _one_of(raw["vehicle_condition"], CONDITIONS),
        "year": _present_or(raw["year"], int_text(raw["year"])),
        "body_style": _one_of(raw["body_style"], BODY_STYLES),
        "cab_style": _one_of(raw["cab_style"], CAB_STYLES, r"(?: [\s\S]*)?"),
        "price": _present_or(raw["price"], decimal_text(raw["price"])),
        "mileage": _present_or(raw["mileage"], int_text(raw["mileage"])),
    }


def _event_time() -> Column:
    raw = F.col("event_timestamp")
    return F.when(raw.rlike(EVENT_TIME_PATTERN), raw.try_cast("timestamp_ntz"))


def _reason() -> Column:
    """The first rule that a raw row breaks, or null."""
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in _rules().items()])


def _typed() -> dict[str, Column]:
    """The typed columns of a valid raw row."""
    m = {f: missing_to_null(F.col(f)) for f in CLICK_LOG_FIELDS}
    action = F.substring_index("event_type", " ", 1)
    features = F.when(m["features"].isNull(), F.array().cast("array<string>")).otherwise(
        F.sort_array(F.array_remove(F.split(m["features"], ":"), "")))
    return {
        "user_id": F.col("user_id"),
        "event_type": F.upper(action),
        "event_subtype": F.replace(F.upper(F.substr("event_type", F.length(action) + 2)), F.lit(" "), F.lit("_")),
        "event_time": _event_time(),
        "city": m["city"],
        "vin": m["vin"],
        "condition": F.upper(m["vehicle_condition"]),
        "year": int_text(F.col("year")),
        "make": m["make"],
        "model": m["model"],
        "trim": m["trim"],
        "body_style": F.upper(m["body_style"]),
        "cab_style": F.upper(F.substring_index(m["cab_style"], " ", 1)),
        "price": decimal_text(F.col("price")),
        "mileage": int_text(F.col("mileage")),
        "free_carfax_report": F.coalesce(F.col("free_carfax_report") == "t", F.lit(False)),
        "features": features,
    }


def parse_events(raw: DataFrame) -> DataFrame:
    """Valid raw click-log rows typed as events (``EVENT_COLUMNS``); repeated rows stay.

    Empty and ``null`` fields are missing.  The raw event type splits at its first space into an
    action and a subtype (upper-cased, spaces to underscores) that must both be known; the time must
    read ``yyyy-MM-dd HH:mm:ss[.f{1,6}]``; condition, body style and the first word of the cab style
    must be known when present; year and mileage must be whole integers and price a decimal number
    when present.  Features are split on colons, empty pieces dropped, sorted, repeats kept.
    """
    valid = reduce(Column.__and__, _rules().values())
    return raw.filter(valid).select(*[c.alias(name) for name, c in _typed().items()])


def classify_events(raw: DataFrame, also: Sequence[str]) -> DataFrame:
    """Every raw row typed as by ``parse_events``, with its columns ``also`` and ``reason``: the first rule it breaks, or null."""
    return raw.select(*also, _reason().alias("reason"), *[c.alias(name) for name, c in _typed().items()])


def quarantine(raw: DataFrame) -> DataFrame:
    """Rejected raw rows, all sixteen fields unchanged, with ``reason`` = the first broken rule."""
    return raw.select(*CLICK_LOG_FIELDS, _reason().alias("reason")).filter("reason is not null")


def dedup_events(events: DataFrame, columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """Distinct events over ``columns`` (nulls equal, feature lists compared element by element).

    A hash aggregate with a map-side partial step: copies are removed before the shuffle, and a hot
    user's events spread over many reducers because the key is the whole event.
    """
    return events.select(*columns).distinct()


def quarantine_reason_counts(raw: DataFrame) -> DataFrame:
    """Rejected rows per broken rule and per day of the raw timestamp (null when it has no date)."""
    rejected = quarantine(raw)
    day = F.when(F.col("event_timestamp").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                 F.substring("event_timestamp", 1, 10).try_cast("date"))
    return rejected.groupBy("reason", day.alias("day")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
