"""Reports that follow users through the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.operators import journeys as J
from ridgeline.operators.recommendations import recommend
from ridgeline.plans.clicklog import load_distinct_events, load_typed_events


def lead_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which events lead to users' first contact forms, by first, last and any touch."""
    return J.lead_attribution(load_distinct_events(spark, data_dir))


def user_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts of new users and the share of each that is active again in later weeks."""
    return J.retention(load_typed_events(spark, data_dir))


def model_cross_shopping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle models that the same users consider, with the lift over chance."""
    return J.cross_shopping(load_distinct_events(spark, data_dir))


def vehicle_recommendation_job(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """Per user, up to ``most`` vehicles they haven't looked at, learned from what all users looked at."""
    return recommend(load_typed_events(spark, data_dir), most)
