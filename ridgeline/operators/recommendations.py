"""Vehicles to show to users, learned from what all users looked at.

One used car is seen by few people, so tastes are learned for vehicle models: the share of a model's viewers who also
looked at another model.  A user's interest in a model is the sum of these shares over the vehicles they looked at, and
within a model vehicles are weighted by their share of its views.  Shares of models are whole millionths, so that the
order of summing can't change a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.context import shared_root
from ridgeline.operators.journeys import cross_shopping
from ridgeline.operators.positions import number_within_groups
from ridgeline.operators.skew import join_groups

MILLION = 1_000_000
#: So many of each model's vehicles are sent to all users; those further down are looked up for the users who need them.
FIRST_VEHICLES = 50


def viewed_vehicles(events: DataFrame) -> DataFrame:
    """``user_id, vin, make, model, viewers``, one row for each vehicle a user looked at.

    A vehicle logged under several models counts for the last by name; one without make or model is left out.
    """
    named = F.when(F.col("make").isNotNull() & F.col("model").isNotNull(), F.struct("make", "model"))
    seen = events.filter("vin is not null").groupBy("user_id", "vin").agg(F.max(named).alias("named"))
    vehicles = seen.groupBy("vin").agg(F.max("named").alias("of"), F.count(F.lit(1)).alias("viewers")).filter("of is not null")
    return seen.select("user_id", "vin").join(vehicles, "vin").select("user_id", "vin", "of.make", "of.model", "viewers")


def interests(viewed: DataFrame, neighbours: int, models: int) -> DataFrame:
    """``user_id, make, model, interest, seen``: each user's ``models`` most interesting models, and vehicles seen of each."""
    pairs = cross_shopping(viewed)
    one_way = pairs.select("make_a", "model_a", "make_b", "model_b", "users_both", "users_a")
    other_way = pairs.select(F.col("make_b").alias("make_a"), F.col("model_b").alias("model_a"), F.col("make_a").alias("make_b"),
                             F.col("model_a").alias("model_b"), "users_both", F.col("users_b").alias("users_a"))
    near = F.row_number().over(Window.partitionBy("make_a", "model_a").orderBy(F.desc("share"), "make_b", "model_b"))
    shares = (one_way.unionByName(other_way).withColumn("share", F.expr(f"{MILLION} * users_both div users_a"))
              .withColumn("near", near).filter(F.col("near") <= neighbours))
    itself = (viewed.select(F.col("make").alias("make_a"), F.col("model").alias("model_a")).distinct()
              .select("*", F.col("make_a").alias("make_b"), F.col("model_a").alias("model_b"), F.lit(MILLION).cast("bigint").alias("share"), F.lit(1).alias("own")))
    leads = itself.unionByName(shares.select("make_a", "model_a", "make_b", "model_b", "share", F.lit(0).alias("own")))
    # Rows stay with their user from here on: models are few, so what they lead to is sent to the users.
    own = viewed.repartition("user_id").groupBy("user_id", "make", "model").agg(F.count(F.lit(1)).alias("seen"))
    led_to = own.join(F.broadcast(leads), (F.col("make") == F.col("make_a")) & (F.col("model") == F.col("model_a")))
    summed = (led_to.groupBy("user_id", F.col("make_b").alias("make"), F.col("model_b").alias("model"))
              .agg(F.sum(F.col("seen") * F.col("share")).alias("interest"), F.sum(F.col("seen") * F.col("own")).alias("seen")))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("interest"), "make", "model"))
    return summed.withColumn("place", place).filter(F.col("place") <= models).drop("place")


def recommend(events: DataFrame, most: int = 10, models: int = 5, neighbours: int = 20) -> DataFrame:
    """``user_id, rank, vin, make, model, score``: up to ``most`` vehicles that each user has not looked at, best first.

    They come from the user's ``models`` most interesting models, where each model leads to its ``neighbours`` nearest.
    Users who looked at no vehicle get none.  With s vehicles of a model seen, the best unseen ones are among its first
    ``most`` + s, so only those are looked up: work grows with what users saw, not with users times vehicles.
    """
    shared_root(events.sparkSession)
    viewed = viewed_vehicles(events).checkpoint(eager=True)
    vehicles = viewed.select("vin", "make", "model", "viewers", (-F.col("viewers")).alias("fewest")).distinct()
    ranked = number_within_groups(vehicles, ["make", "model"], ["fewest", "vin"], "at").drop("fewest")
    of_model = ranked.groupBy("make", "model").agg(F.count(F.lit(1)).alias("vehicles"), F.sum("viewers").alias("views"))
    wanted = (interests(viewed, neighbours, models).join(F.broadcast(of_model), ["make", "model"])
              .withColumn("last", F.least(F.col("seen") + most, "vehicles") - 1))
    first = F.sequence(F.lit(0).cast("bigint"), F.least(F.col("last"), F.lit(FIRST_VEHICLES - 1)))
    near = (wanted.withColumn("at", F.explode(first))
            .join(F.broadcast(ranked.filter(F.col("at") < FIRST_VEHICLES)), ["make", "model", "at"]))
    slot = F.to_json(F.struct("make", "model", "at"))
    further = (wanted.filter(F.col("last") >= FIRST_VEHICLES).withColumn("at", F.explode(F.sequence(F.lit(FIRST_VEHICLES).cast("bigint"), "last")))
               .select("user_id", "interest", "views", slot.alias("slot")))
    sizes = further.groupBy("slot").agg(F.count(F.lit(1)).alias("size"))
    far = join_groups(further, ranked.select(slot.alias("slot"), "vin", "make", "model", "viewers").join(sizes, "slot"), "slot", F.col("user_id"))
    score = F.col("interest").cast("double") * F.col("viewers") / F.col("views")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "vin"))

    def best(offered: DataFrame) -> DataFrame:
        unseen = offered.join(viewed.select("user_id", "vin").repartition("user_id"), ["user_id", "vin"], "left_anti")
        return (unseen.withColumn("score", score).withColumn("rank", rank).filter(F.col("rank") <= most)
                .select("user_id", "rank", "vin", "make", "model", "score"))

    return (best(near).unionByName(best(far.repartition("user_id"))).withColumn("rank", rank).filter(F.col("rank") <= most))
