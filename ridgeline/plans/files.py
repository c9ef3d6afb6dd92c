"""Jobs that load raw delivery files into typed tables, set bad lines aside and account for every line.

Each job takes the lines either as a table (``line_id, file_name, value``) or, in its ``load_`` form, from text files
at several paths.  It writes, below its output folder, ``loaded`` (the typed table), ``rejected`` (lines with file and
reason) and ``counts`` (lines read, skipped, rejected, repeated and loaded for each file).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.context import scratch_path, shared_root
from ridgeline.operators.clicklog import EVENT_COLUMNS
from ridgeline.operators.filelines import LISTING_COLUMNS, click_lines, first_of_equal, listing_lines, numbered_lines
from ridgeline.sources.tables import read_table


def _deliver(lines: DataFrame, loaded: DataFrame, out: str) -> DataFrame:
    """Write the loaded rows, the rejected lines and the counts for each file; return the loaded rows as stored."""
    spark = lines.sparkSession
    loaded.write.mode("errorifexists").parquet(f"{out}/loaded")
    stored = spark.read.schema(loaded.schema).parquet(f"{out}/loaded")
    lines.filter("outcome = 'rejected'").select("line_id", "file_name", "reason", "value").write.mode("errorifexists").parquet(f"{out}/rejected")
    kept = stored.groupBy(F.col("file_name").alias("_file")).agg(F.count(F.lit(1)).alias("kept"))
    read = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("read"), *[F.count_if(F.col("outcome") == o).alias(o) for o in ("skipped", "rejected", "accepted")])
    found = F.coalesce("kept", F.lit(0))
    (read.join(kept, F.col("file_name").eqNullSafe(F.col("_file")), "left")
     .select("file_name", "read", "skipped", "rejected", (F.col("accepted") - found).alias("repeated"), found.alias("loaded"))
     .write.mode("errorifexists").parquet(f"{out}/counts"))
    return stored


def _load_clicks(lines: DataFrame, out: str) -> DataFrame:
    shared_root(lines.sparkSession)
    found = click_lines(lines).checkpoint()
    return _deliver(found, first_of_equal(found.filter("outcome = 'accepted'"), EVENT_COLUMNS), out)


def _load_listings(lines: DataFrame, out: str) -> DataFrame:
    shared_root(lines.sparkSession)
    found = listing_lines(lines).checkpoint()
    return _deliver(found, found.filter("outcome = 'accepted'").select("line_id", "file_name", *LISTING_COLUMNS), out)


def load_click_files(spark: SparkSession, paths: Sequence[str], output_dir: str) -> DataFrame:
    """Load the click-log text files at ``paths``, in that order, as ``click_file_load_job`` does."""
    return _load_clicks(numbered_lines(spark, paths), output_dir)


def load_listing_files(spark: SparkSession, paths: Sequence[str], output_dir: str) -> DataFrame:
    """Load the listing-event CSV files at ``paths``, in that order, as ``listing_file_load_job`` does."""
    return _load_listings(numbered_lines(spark, paths), output_dir)


def click_file_load_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed events of raw click-log lines, each with its line and file; of equal events the first line's stays.

    Lines that arrive again, in the same or a later file, change nothing.
    """
    return _load_clicks(read_table(spark, data_dir, "click_files"), output_dir or scratch_path(spark, "click_files"))


def listing_file_load_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed listing events of raw CSV lines with quoted fields, each with its line and file; repeats stay."""
    return _load_listings(read_table(spark, data_dir, "listing_files"), output_dir or scratch_path(spark, "listing_files"))
