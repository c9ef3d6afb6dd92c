"""One current record per vehicle from dated observations, and how its price compares with the market."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.text import decimal_text, int_text, missing_to_null
from ridgeline.operators.clicklog import CONDITIONS
from ridgeline.operators.filelines import event_time
from ridgeline.operators.positions import number_within_groups

ATTRIBUTES = {"condition": "string", "year": "int", "make": "string", "model": "string", "trim": "string", "body_style": "string",
              "price": "double", "mileage": "int"}


def age(time: Column) -> Column:
    """A value that is smaller the later the time, so that the smallest (age, value) is the latest, ties by value."""
    return F.expr("timestamp_ntz'9999-12-31 00:00:00'") - time


def observations(rows: DataFrame) -> DataFrame:
    """``vin, event_time`` and the attributes of rows with a vin and a time; a price of zero and columns that ``rows`` lacks are null."""
    def value(name: str) -> Column:
        known = F.col(name) if name in rows.columns else F.lit(None)
        return (F.nullif(known, F.lit(0.0)) if name == "price" and name in rows.columns else known).cast(ATTRIBUTES[name]).alias(name)

    return rows.filter("vin is not null and event_time is not null").select("vin", "event_time", *[value(a) for a in ATTRIBUTES])


def listing_observations(listings: DataFrame) -> DataFrame:
    """Observations from listing events in text; a value that doesn't read as its column's kind is missing."""
    raw = {c: missing_to_null(c) for c in ("vin", "event_time", "condition", "year", "make", "model", "price", "mileage")}
    condition = F.upper(raw["condition"])
    typed = raw | {"event_time": event_time(raw["event_time"]), "condition": F.when(condition.isin(*CONDITIONS), condition),
                   "year": int_text(raw["year"]), "price": decimal_text(raw["price"]), "mileage": int_text(raw["mileage"])}
    return observations(listings.select(*[c.alias(n) for n, c in typed.items()]))


def catalog(seen: DataFrame) -> DataFrame:
    """One row per vin: each attribute's latest known value, of several at that time the smallest, and the first and last time.

    Observations alike in all attributes are first reduced to their first and last time, which combines before the
    shuffle: a vehicle shows few different records, however often it is looked at.
    """
    alike = seen.groupBy("vin", *ATTRIBUTES).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    latest = [F.min(F.when(F.col(a).isNotNull(), F.struct(age(F.col("last")).alias("age"), F.col(a).alias("value"))))["value"].alias(a) for a in ATTRIBUTES]
    return alike.groupBy("vin").agg(*latest, F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def differences(clicks: DataFrame, listings: DataFrame) -> DataFrame:
    """``vin, attribute, clicked, listed``: both catalogs' values as text, for each attribute that either knows."""
    shared = [a for a in ATTRIBUTES if a not in ("trim", "body_style")]
    both = clicks.alias("c").join(listings.alias("l"), "vin", "full")
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(f"c.{a}").cast("string").alias("clicked"), F.col(f"l.{a}").cast("string").alias("listed"),
                               F.col(f"c.{a}").eqNullSafe(F.col(f"l.{a}")).alias("same")) for a in shared])
    return both.select("vin", F.inline(pairs)).filter("clicked is not null or listed is not null")


def agreement(found: DataFrame) -> DataFrame:
    """For every attribute the vehicles on which the two sources agree, differ, or of which only one knows it."""
    both, clicked, listed = "clicked is not null and listed is not null", "listed is null", "clicked is null"
    counts = found.groupBy("attribute").agg(*[F.count_if(F.expr(c)).alias(n) for n, c in (
        ("agree", f"same and {both}"), ("differ", f"not same and {both}"), ("click_only", clicked), ("listing_only", listed))])
    names = found.sparkSession.createDataFrame([(a,) for a in ATTRIBUTES if a not in ("trim", "body_style")], "attribute string")
    filled = names.join(counts, "attribute", "left").fillna(0)
    return filled.withColumn("agree_rate", F.expr("agree / nullif(agree + differ, 0)"))


def deal_ratings(listings: DataFrame) -> DataFrame:
    """Each vehicle's latest asking price against the exact median of its make, model and year.

    Only observations with all of make, model, year and a price above zero count; at equal times the lowest price
    does.  Prices are numbered within their group by range partitions and the middle ones picked by number, so no
    group is held in memory.
    """
    group = ["make", "model", "year"]
    order = F.struct(age(F.col("event_time")).alias("age"), "price", *group)
    usable = reduce(Column.__and__, [F.col(c).isNotNull() for c in group]) & (F.col("price") > 0)
    latest = listings.filter(usable).groupBy("vin").agg(F.min(order).alias("latest")).select("vin", *[F.col(f"latest.{c}").alias(c) for c in (*group, "price")])
    numbered = number_within_groups(latest, group, ["price", "vin"], "position")
    sizes = numbered.groupBy(*group).agg(F.count(F.lit(1)).alias("comparables"))
    middle = F.expr("position in ((comparables - 1) div 2, comparables div 2)")
    medians = numbered.join(sizes, group).filter(middle).groupBy(*group, "comparables").agg(F.avg("price").alias("median_price"))
    return (numbered.join(medians, group)
            .select("vin", *group, "price", "comparables", "median_price", ((F.col("price") - F.col("median_price")) / F.col("median_price")).alias("price_gap")))
