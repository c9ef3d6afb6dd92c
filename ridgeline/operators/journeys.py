"""What users do over time: the way to their first contact form, later weeks, and models they consider together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.sessions import SUBMIT_ACTIONS


def lead_attribution(events: DataFrame) -> DataFrame:
    """Leads credited to the kind of event that came first, last or at all before a user's first contact form.

    A user's events are reduced to the first and last time of each kind before they meet, at most one row for each kind
    of event, so a crawler is no larger than anyone else.
    """
    form = F.col("event_type").isin(*SUBMIT_ACTIONS) & (F.col("event_subtype") == "CONTACT_FORM")
    leads = events.filter(form).groupBy("user_id").agg(F.min("event_time").alias("lead_time"))
    kinds = (events.join(leads, "user_id").filter("event_time < lead_time").groupBy("user_id", "event_type", "event_subtype")
             .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")))
    kind = F.struct("event_type", "event_subtype")
    touches = kinds.select("user_id", kind.alias("kind"), F.struct("first", kind.alias("kind")).alias("first"), F.struct("last", kind.alias("kind")).alias("last"))
    every = touches.unionByName(leads.select("user_id"), allowMissingColumns=True)
    users = every.groupBy("user_id").agg(F.min("first")["kind"].alias("first"), F.max("last")["kind"].alias("last"), F.collect_set("kind").alias("kinds"))
    none = F.array(F.lit(None).cast("struct<event_type:string,event_subtype:string>"))
    credited = users.select("first", "last", F.explode(F.when(F.size("kinds") > 0, F.col("kinds")).otherwise(none)).alias("kind"))
    return credited.groupBy("kind.event_type", "kind.event_subtype").agg(
        F.count_if(F.col("first").eqNullSafe(F.col("kind"))).alias("first_touch_leads"),
        F.count_if(F.col("last").eqNullSafe(F.col("kind"))).alias("last_touch_leads"), F.count(F.lit(1)).alias("assisted_leads"))


def retention(events: DataFrame) -> DataFrame:
    """For each week's new users, how many are active in that and each later week; weeks start on Monday."""
    weeks = events.select("user_id", F.trunc(F.to_date("event_time"), "week").alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    offset = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = cohorts.groupBy("cohort_week", offset.alias("week_offset")).agg(F.count(F.lit(1)).alias("active_users"))
    users = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_users", users)
            .select("cohort_week", "week_offset", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def cross_shopping(events: DataFrame) -> DataFrame:
    """Pairs of models that the same users consider, and how much more often than if users chose independently.

    Each user counts once for a pair, however many events they have, so a crawler adds one to every pair and no more.
    Pairs are counted before the shuffle; their number is bounded by the models on sale, not by the log.
    """
    considered = (events.filter("make is not null and model is not null")
                  .select("user_id", F.struct("make", "model").alias("model")).distinct())
    users = considered.groupBy("user_id").agg(F.array_sort(F.collect_set("model")).alias("models"))
    later = F.explode(F.slice("models", F.col("at") + 2, F.size("models"))).alias("b")
    pairs = (users.select("models", F.posexplode("models").alias("at", "a")).select("a", later)
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("users_both")))
    alone = considered.groupBy("model").agg(F.count(F.lit(1)).alias("users"))
    total = users.agg(F.count(F.lit(1)).alias("total"))
    found = (pairs.join(alone.select(F.col("model").alias("a"), F.col("users").alias("users_a")), "a")
             .join(alone.select(F.col("model").alias("b"), F.col("users").alias("users_b")), "b").join(F.broadcast(total)))
    lift = F.col("users_both").cast("double") * F.col("total") / (F.col("users_a").cast("double") * F.col("users_b"))
    return found.select(F.col("a.make").alias("make_a"), F.col("a.model").alias("model_a"), F.col("b.make").alias("make_b"), F.col("b.model").alias("model_b"),
                        "users_a", "users_b", "users_both", lift.alias("lift"))
