"""Jobs about vehicles: the current record of each, how far its sources agree, and how its price compares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.context import scratch_path
from ridgeline.operators import catalog as C
from ridgeline.plans.clicklog import load_typed_events
from ridgeline.sources.tables import read_table


def _clicked(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.observations(load_typed_events(spark, data_dir))


def _listed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.listing_observations(read_table(spark, data_dir, "listing_events"))


def vehicle_catalog_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The vehicle table, written as Parquet: the latest known value of each attribute from click log and listings."""
    out = output_dir or scratch_path(spark, "vehicle_catalog")
    found = C.catalog(_clicked(spark, data_dir).unionByName(_listed(spark, data_dir)))
    found.write.mode("errorifexists").parquet(out)
    return spark.read.schema(found.schema).parquet(out)


def vehicle_source_check_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How far click log and listings agree about the same vehicles; writes every vin and attribute that differs."""
    out = output_dir or scratch_path(spark, "vehicle_source_check")
    found = C.differences(C.catalog(_clicked(spark, data_dir)), C.catalog(_listed(spark, data_dir))).checkpoint()
    (found.filter("not same and clicked is not null and listed is not null").select("vin", "attribute", "clicked", "listed")
     .write.mode("errorifexists").parquet(out))
    return C.agreement(found)


def deal_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's latest asking price against the median of the same make, model and year."""
    return C.deal_ratings(_listed(spark, data_dir))
