"""Per-VIN engagement, marketplace impressions, their join, and the listing reports.

Engagement takes *flat* events (one row per event with a session key), so the same operators serve
delivered session files (after ``inline``) and events typed from the raw log, and Catalyst can prune
every event field the aggregation does not read.  Both sides of the VIN join are aggregated to one
row per VIN before joining, so the join never sees a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.text import decimal_text, int_text, long_text


def flat_session_events(sessions: DataFrame) -> DataFrame:
    """``key`` plus the event fields, one row per event of delivered ``key, events`` sessions."""
    return sessions.select("key", F.inline("events"))


def vin_engagement(events: DataFrame, key: str = "key") -> DataFrame:
    """Per VIN: distinct sessions with any event on it and with an EDIT CONTACT_FORM event on it."""
    edit = (F.col("event_type") == "EDIT") & (F.col("event_subtype") == "CONTACT_FORM")
    per_user = (events.filter(F.col("vin").isNotNull())
                .groupBy("vin", key)
                .agg(F.coalesce(F.bool_or(edit), F.lit(False)).alias("_edit")))
    return per_user.groupBy("vin").agg(
        F.count(F.lit(1)).cast("bigint").alias("unique_users"),
        F.count_if(F.col("_edit")).cast("bigint").alias("edit_contact_form"))


def vin_click_map(events: DataFrame, key: str = "key") -> DataFrame:
    """Per VIN: map of click subtype -> distinct sessions that clicked it (empty map if none).

    One chain of aggregates and no join: (vin, session, clicked subtype or null) triples are made
    distinct, counted per (vin, subtype) with the null subtype standing for "seen", and folded into
    one map per VIN (at most one entry per subtype).
    """
    clicked = F.when(F.col("event_type") == "CLICK", F.col("event_subtype"))
    triples = events.filter(F.col("vin").isNotNull()).select("vin", key, clicked.alias("_sub")).distinct()
    per_sub = triples.groupBy("vin", "_sub").agg(F.count(F.lit(1)).cast("bigint").alias("_n"))
    entry = F.when(F.col("_sub").isNotNull(), F.struct(F.col("_sub").alias("event_subtype"), F.col("_n").alias("n")))
    return per_sub.groupBy("vin").agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).cast("map<string,bigint>").alias("clicks"))


def vin_engagement_with_clicks(events: DataFrame, key: str = "key") -> DataFrame:
    """``vin, unique_users, clicks, edit_contact_form`` in one plan."""
    return (vin_engagement(events, key).join(vin_click_map(events, key), "vin")
            .select("vin", "unique_users", "clicks", "edit_contact_form"))


def impression_totals(impressions: DataFrame) -> DataFrame:
    """Per VIN: summed counts of search-page (type exactly ``SRP``) and all other (detail) views.

    Rows whose count is not a base-10 integer fitting a bigint are skipped; negatives count.
    """
    count = long_text(F.col("count"))
    valid = impressions.select("vin", "impression_type", count.alias("n")).filter(F.col("n").isNotNull())
    srp = F.coalesce(F.col("impression_type") == "SRP", F.lit(False))
    return valid.groupBy("vin").agg(
        F.sum(F.when(srp, F.col("n")).otherwise(0)).cast("bigint").alias("marketplace_srps"),
        F.sum(F.when(~srp, F.col("n")).otherwise(0)).cast("bigint").alias("marketplace_vdps"))


# ---------------------------------------------------------------------------------- listing reports

def listing_fields(listings: DataFrame) -> DataFrame:
    """Listing events with empty fields as null and numbers typed (null when malformed)."""
    cols = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in listings.columns]
    typed = listings.select(*cols)
    return typed.select("*",
                        decimal_text(F.col("price")).alias("price_value"),
                        int_text(F.col("mileage")).alias("mileage_value"),
                        int_text(F.col("year")).alias("year_value"))


def price_report(listings: DataFrame) -> DataFrame:
    """Per (make, model): min, max and average of distinct (vin, make, model, price) with price != 0."""
    rows = (listing_fields(listings)
            .filter(F.col("price_value").isNotNull() & (F.col("price_value") != 0))
            .select("vin", "make", "model", "price_value").distinct())
    return rows.groupBy("make", "model").agg(
        F.min("price_value").alias("min_price"), F.max("price_value").alias("max_price"),
        F.avg("price_value").alias("avg_price"))


def mileage_report(listings: DataFrame) -> DataFrame:
    """Per year (as text): min, max and average of distinct (vin, year, mileage) with mileage != 0."""
    rows = (listing_fields(listings)
            .filter(F.col("mileage_value").isNotNull() & (F.col("mileage_value") != 0))
            .select("vin", "year", "mileage_value").distinct())
    return rows.groupBy("year").agg(
        F.min("mileage_value").cast("int").alias("min_mileage"),
        F.max("mileage_value").cast("int").alias("max_mileage"),
        F.avg("mileage_value").alias("avg_mileage"))


def vin_event_report(listings: DataFrame) -> DataFrame:
    """Per (vin, first word of event): listing rows with a non-null event, without de-duplication."""
    rows = listing_fields(listings).filter(F.col("vin").isNotNull() & (F.col("vin") != "vin"))
    action = F.substring_index(F.col("event"), " ", 1)
    return rows.groupBy("vin", action.alias("event_action")).agg(
        F.count("event").cast("bigint").alias("count"))


def price_quantiles(listings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per (make, model): exact count and approximate median and 90th percentile of distinct prices.

    ``percentile_approx`` keeps one bounded quantile summary per group (rank error at most
    ``n / accuracy``, a tenth of the 1% a dashboard tolerates), merged across tasks.
    """
    rows = (listing_fields(listings)
            .filter(F.col("price_value").isNotNull() & (F.col("price_value") != 0))
            .select("vin", "make", "model", "price_value").distinct())
    q = F.percentile_approx("price_value", [0.5, 0.9], accuracy)
    return (rows.groupBy("make", "model")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
            .select("make", "model", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def price_model(listings: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per make: ordinary least squares of price on year and mileage.

    Two aggregation passes: means per make, then centred cross-products, which keeps the 2x2 normal
    equations well conditioned (years near 2000, mileages near 10^5).  The intercept follows from the
    means.  Makes with fewer than ``min_rows`` rows or a singular system are left out.
    """
    f = listing_fields(listings)
    rows = (f.filter(F.col("price_value").isNotNull() & (F.col("price_value") != 0)
                     & F.col("year_value").isNotNull() & F.col("mileage_value").isNotNull()
                     & F.col("make").isNotNull())
            .select("vin", "make", F.col("year_value").cast("double").alias("x1"),
                    F.col("mileage_value").cast("double").alias("x2"),
                    F.col("price_value").alias("y"))
            .distinct())
    means = rows.groupBy("make").agg(F.count(F.lit(1)).alias("rows"), F.avg("x1").alias("m1"),
                                     F.avg("x2").alias("m2"), F.avg("y").alias("my"))
    c = rows.join(means, "make").select(
        "make", "rows", "m1", "m2", "my",
        (F.col("x1") - F.col("m1")).alias("d1"), (F.col("x2") - F.col("m2")).alias("d2"),
        (F.col("y") - F.col("my")).alias("dy"))
    s = c.groupBy("make", "rows", "m1", "m2", "my").agg(
        F.sum(F.col("d1") * F.col("d1")).alias("s11"), F.sum(F.col("d2") * F.col("d2")).alias("s22"),
        F.sum(F.col("d1") * F.col("d2")).alias("s12"), F.sum(F.col("d1") * F.col("dy")).alias("s1y"),
        F.sum(F.col("d2") * F.col("dy")).alias("s2y"), F.sum(F.col("dy") * F.col("dy")).alias("syy"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    scale = F.col("s11") * F.col("s22")
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    fitted = (s.filter((F.col("rows") >= min_rows) & (scale > 0) & (det > 1e-9 * scale))
              .withColumn("year_coef", b1).withColumn("mileage_coef", b2))
    sse = F.col("syy") - F.col("year_coef") * F.col("s1y") - F.col("mileage_coef") * F.col("s2y")
    return fitted.select(
        "make", F.col("rows").cast("bigint"),
        (F.col("my") - F.col("year_coef") * F.col("m1") - F.col("mileage_coef") * F.col("m2")).alias("intercept"),
        "year_coef", "mileage_coef",
        F.when(F.col("syy") > 0, 1 - sse / F.col("syy")).alias("r2"))


def combine_vin_records(engagement: DataFrame, totals: DataFrame) -> DataFrame:
    """Left outer join on VIN expressed as one record type: both inputs become
    ``vin, unique_users, clicks, edit_contact_form, marketplace_srps, marketplace_vdps`` records, are
    unioned and merged per VIN in a single shuffle.  VINs without engagement are dropped; missing
    impression totals are 0.
    """
    zero = F.lit(0).cast("bigint")
    left = engagement.select("vin", "unique_users", "clicks", "edit_contact_form",
                             zero.alias("marketplace_srps"), zero.alias("marketplace_vdps"),
                             F.lit(True).alias("_engaged"))
    right = totals.select("vin", zero.alias("unique_users"), F.lit(None).cast("map<string,bigint>").alias("clicks"),
                          zero.alias("edit_contact_form"), "marketplace_srps", "marketplace_vdps",
                          F.lit(False).alias("_engaged"))
    merged = left.unionByName(right).groupBy("vin").agg(
        F.sum("unique_users").cast("bigint").alias("unique_users"),
        F.first("clicks", ignorenulls=True).alias("clicks"),
        F.sum("edit_contact_form").cast("bigint").alias("edit_contact_form"),
        F.sum("marketplace_srps").cast("bigint").alias("marketplace_srps"),
        F.sum("marketplace_vdps").cast("bigint").alias("marketplace_vdps"),
        F.bool_or("_engaged").alias("_engaged"))
    return merged.filter("_engaged").drop("_engaged")
