"""Sessions: all distinct events of a key, their order, classification, sampling and statistics.

A session is every distinct event of one user (or one user and city); there is no inactivity gap.
Two representations are used:

* **rows** -- one row per event with ``seq``, its 0-based position in the session.  Built with
  ``number_within_groups`` so a crawler's huge session is numbered by many tasks.
* **arrays** -- one row per session holding ``events`` as an ordered array, the form of the delivered
  session files.  Operators on delivered sessions use array functions (``exists``, ``filter``,
  ``size``), which need no shuffle at all.
"""

from __future__ import annotations

import gzip
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.context import shared_root
from ridgeline.functions.hashing import sampled
from ridgeline.functions.moments import moment_aggs, with_mean_variance
from ridgeline.operators.clicklog import EVENT_FIELDS, SESSION_ORDER, SUBTYPES
from ridgeline.operators.positions import GROUP_SLICE_ROWS, number_within_groups, running_sum_within_groups

# Session classes in rule order; the first matching rule wins.
SESSION_TYPES = ("submitter", "clicker", "shower", "visitor", "other")
# Actions that, with the CONTACT_FORM subtype, make a session a submitter.
SUBMIT_ACTIONS = ("CHANGE", "EDIT", "SUBMIT")
# Sampling rates in percent per class for the class sample (classes not listed are kept whole).
DEFAULT_CLASS_RATES = {"submitter": 100, "clicker": 10, "shower": 2, "visitor": 100, "other": 100}
DEFAULT_SEED = 42
DEFAULT_MAX_EVENTS = 100
STAT_COLUMNS = ("session_type", "event_subtype", "session_count", "total_count", "sum_of_squares", "mean",
                "variance")
#: Events in one packed piece of a session.
PIECE_EVENTS = 1000
#: Events in the JSON text of a piece; times are text as Spark casts them, which keeps every digit.
PIECE_SCHEMA = ("array<struct<event_type:string,event_subtype:string,event_time:string,city:string,vin:string,"
                "condition:string,year:int,make:string,model:string,trim:string,body_style:string,cab_style:string,"
                "price:double,mileage:int,free_carfax_report:boolean,features:array<string>>>")


# ---------------------------------------------------------------------------------------------- rows

def session_rows(events: DataFrame, key: str = "user_id", slice_rows: int = GROUP_SLICE_ROWS,
                 large: DataFrame | None = None, bucket: Column | None = None) -> DataFrame:
    """One row per distinct event of each ``key`` with ``seq`` in session order.

    Order: event time, type, subtype, then the remaining event fields in column order, nulls first,
    features compared element by element.  Users with more than ``slice_rows`` events are numbered by
    several tasks; ``large`` names them where the caller knows them from ``large_groups``.

    With ``bucket``, which each key must have one of, rows also have that column and lie in its order.
    """
    buckets = [] if bucket is None else [bucket.alias("bucket")]
    keys = ["bucket", key] if buckets else [key]
    numbered = number_within_groups(events.select(*buckets, key, *EVENT_FIELDS), keys, SESSION_ORDER, "seq", slice_rows, once=True,
                                    large=large, ranged=bool(buckets))
    return numbered.select(key, F.col("seq").cast("int"), *EVENT_FIELDS, *keys[:-1])


def gap_sessions(rows: DataFrame, gap_minutes: int = 30, key: str = "user_id",
                 slice_rows: int = 4_000_000) -> DataFrame:
    """Split each key's session rows (with ``seq``) wherever more than ``gap_minutes`` pass between
    consecutive events: ``key, session_index, start_time, end_time, events``.

    The previous event comes from a join on (key, seq - 1), and the session index is a running sum of
    the "starts a session" flags computed in position slices, so a crawler's rows are spread over
    many tasks.
    """
    shared_root(rows.sparkSession)
    rows = rows.select(key, "seq", "event_time").checkpoint(eager=True)
    prev = rows.select(key, (F.col("seq") + 1).alias("seq"), F.col("event_time").alias("_prev_time"))
    flagged = rows.select(key, "seq", "event_time").join(prev, [key, "seq"], "left").withColumn(
        "_starts", F.when(F.col("_prev_time").isNull()
                          | (F.col("event_time") > F.col("_prev_time") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")),
                          F.lit(1)).otherwise(F.lit(0)))
    indexed = running_sum_within_groups(flagged, [key], "seq", "_starts", "_index", slice_rows)
    return indexed.groupBy(key, (F.col("_index") - 1).cast("int").alias("session_index")).agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).cast("bigint").alias("events"))


def session_arrays(rows: DataFrame, key: str = "user_id") -> DataFrame:
    """Sessions as ``key, events`` with events ordered by ``seq``.

    Each session becomes one array value, so the largest session must fit in one task's memory;
    this is the delivered record format.  Rows are pre-sorted by the key's range so ordering the
    collected array is a cheap, already-sorted pass.
    """
    event = F.struct(*[F.col(f) for f in EVENT_FIELDS])
    return (rows.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct(F.col("seq"), event.alias("e")))).alias("_ev"))
            .select(key, F.transform("_ev", lambda x: x["e"]).alias("events")))


def packed_sessions(rows: DataFrame, key: str = "user_id") -> DataFrame:
    """Sessions as ``key, events`` with events packed in pieces ``{first, json_gz}``, ordered by ``first``.

    A piece holds up to ``PIECE_EVENTS`` events from position ``first`` on, as a gzipped JSON array.  Pieces are packed
    by many tasks, and only packed ones meet in the session's record.  As plain structs, some five million
    events exceed the 2 GB that a Spark row can hold.
    """
    pack = F.udf(lambda text: gzip.compress(text.encode(), mtime=0), "binary", useArrow=False)
    event = F.struct(*[F.col(f).cast("string").alias(f) if f == "event_time" else F.col(f) for f in EVENT_FIELDS])
    first = (F.col("seq") - F.col("seq") % PIECE_EVENTS).alias("first")
    pieces = rows.groupBy(key, first).agg(F.array_sort(F.collect_list(F.struct("seq", event.alias("e")))).alias("_ev"))
    packed = pieces.select(key, F.struct("first", pack(F.to_json(F.col("_ev.e"))).alias("json_gz")).alias("_piece"))
    return packed.groupBy(key).agg(F.array_sort(F.collect_list("_piece")).alias("events"))


def unpacked_rows(pieces: DataFrame, piece: str = "piece") -> DataFrame:
    """One row per event of each packed ``piece``, with ``seq`` and the event's fields in its place."""
    unpack = F.udf(lambda data: gzip.decompress(data).decode(), "string", useArrow=False)
    others = [c for c in pieces.columns if c != piece]
    texts = pieces.select(*others, F.col(piece)["first"].alias("_first"), unpack(F.col(piece)["json_gz"]).alias("_text"))
    events = texts.select(*others, "_first", F.posexplode(F.from_json("_text", PIECE_SCHEMA, {"mode": "FAILFAST"})).alias("_at", "_e"))
    fields = [F.col("_e")[f].cast("timestamp_ntz").alias(f) if f == "event_time" else F.col("_e")[f].alias(f) for f in EVENT_FIELDS]
    return events.select(*others, (F.col("_first") + F.col("_at")).alias("seq"), *fields)


# ---------------------------------------------------------------------------- delivered session files

def delivered_sessions(session_file: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """``key, events`` from delivered ``{key, value{user_id, events}}`` records; null events read as [].

    With ``fields``, each event keeps only those fields.  They are taken as whole nested columns
    (``value.events.<field>``) and zipped back together, so the Parquet scan reads just those leaf
    columns instead of every event field.
    """
    if fields is None:
        events = F.col("value.events")
        element = session_file.schema["value"].dataType["events"].dataType.elementType
    else:
        events = F.arrays_zip(*[F.col(f"value.events.{f}").alias(f) for f in fields])
        full = session_file.schema["value"].dataType["events"].dataType.elementType
        element = T.StructType([full[f] for f in fields])
    empty = F.array().cast(T.ArrayType(element))
    return session_file.select("key", F.coalesce(events, empty).alias("events"))


def with_event_count(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("event_count", F.size("events").cast("int"))


def drop_large_sessions(sessions: DataFrame, max_events: int = DEFAULT_MAX_EVENTS) -> DataFrame:
    """Keep sessions with at most ``max_events`` events (empty sessions included)."""
    return sessions.filter(F.size("events") <= max_events)


def session_class(events: Column | str = "events") -> Column:
    """Class of a session's event array, first match wins; order of events is irrelevant."""
    ev = F.col(events) if isinstance(events, str) else events

    def any_event(pred):
        return F.coalesce(F.exists(ev, pred), F.lit(False))

    return (F.when(any_event(lambda e: e["event_type"].isin(*SUBMIT_ACTIONS)
                             & (e["event_subtype"] == "CONTACT_FORM")), F.lit("submitter"))
            .when(any_event(lambda e: e["event_type"] == "CLICK"), F.lit("clicker"))
            .when(any_event(lambda e: e["event_type"].isin("SHOW", "DISPLAY")), F.lit("shower"))
            .when(any_event(lambda e: e["event_type"] == "VISIT"), F.lit("visitor"))
            .otherwise(F.lit("other")))


def classify_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``session_type`` to sessions with an ``events`` array."""
    return sessions.withColumn("session_type", session_class("events"))


def class_rate(rates: Mapping[str, int], column: str = "session_type") -> Column:
    expr = None
    for cls, rate in rates.items():
        expr = (F.when(F.col(column) == cls, F.lit(rate)) if expr is None
                else expr.when(F.col(column) == cls, F.lit(rate)))
    return expr.otherwise(F.lit(100)) if expr is not None else F.lit(100)


def sample_by_class(classified: DataFrame, rates: Mapping[str, int] | None = None, seed: int = DEFAULT_SEED,
                    key: str = "key") -> DataFrame:
    """Reproducible sample of whole sessions: keep when md5(seed:key) draw < the class rate."""
    rates = dict(DEFAULT_CLASS_RATES if rates is None else rates)
    return classified.filter(sampled(class_rate(rates), seed, F.col(key)))


def binning_outcomes(sessions: DataFrame, rates: Mapping[str, int] | None = None, seed: int = DEFAULT_SEED,
                     max_events: int = DEFAULT_MAX_EVENTS, key: str = "key") -> DataFrame:
    """Every session labelled with its class and outcome: written, dropped_large or dropped_sample."""
    rates = dict(DEFAULT_CLASS_RATES if rates is None else rates)
    large = F.size("events") > max_events
    cls = F.when(large, F.lit("any")).otherwise(session_class("events"))
    kept = sampled(class_rate(rates, "session_type"), seed, F.col(key))
    return (sessions.withColumn("session_type", cls)
            .withColumn("outcome", F.when(large, F.lit("dropped_large"))
                        .when(kept, F.lit("written")).otherwise(F.lit("dropped_sample"))))


# ----------------------------------------------------------------------------------------- statistics

def per_subtype_counts(sessions: DataFrame, subtypes: Sequence[str] = SUBTYPES, with_any: bool = True
                       ) -> DataFrame:
    """One row per (session, subtype) with x = its events of that subtype (0 if none).

    Evaluated with array functions inside each session row, so zero counts are produced without a
    join against a subtype domain and without a shuffle; ``any`` counts all the session's events.
    """
    domain = F.array(*[F.lit(s) for s in subtypes])
    counts = F.transform(domain, lambda s: F.struct(
        s.alias("event_subtype"),
        F.size(F.filter("events", lambda e: e["event_subtype"] == s)).alias("x")))
    if with_any:
        counts = F.concat(counts, F.array(F.struct(F.lit("any").alias("event_subtype"),
                                                   F.size("events").alias("x"))))
    return sessions.select("session_type", F.inline(counts))


def class_subtype_moments(counts: DataFrame, overall: bool = False) -> DataFrame:
    """Moments of x per (session_type, event_subtype); with ``overall`` also per subtype across classes
    (labelled session_type ``any``).  A tiny final aggregate after a map-side partial one."""
    if overall:
        agg = (counts.rollup("event_subtype", "session_type")
               .agg(*moment_aggs(F.col("x")), F.grouping_id().alias("_gid"))
               .filter(F.col("_gid") < 3)
               .withColumn("session_type", F.when(F.col("_gid") == 1, F.lit("any"))
                           .otherwise(F.col("session_type"))))
    else:
        agg = counts.groupBy("session_type", "event_subtype").agg(*moment_aggs(F.col("x")))
    return with_mean_variance(agg).select(*STAT_COLUMNS)


def merge_stats(partials: DataFrame, keys: Sequence[str] = ("session_type", "event_subtype")) -> DataFrame:
    """Merge stored moment rows by adding n, sum and sum of squares, then recompute mean and variance."""
    agg = partials.groupBy(*keys).agg(
        F.sum("session_count").cast("bigint").alias("session_count"),
        F.sum("total_count").cast("bigint").alias("total_count"),
        F.sum("sum_of_squares").cast("bigint").alias("sum_of_squares"))
    return with_mean_variance(agg).select(*keys, "session_count", "total_count", "sum_of_squares", "mean",
                                          "variance")
