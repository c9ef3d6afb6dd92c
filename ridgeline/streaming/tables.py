"""Tables kept current by the streaming jobs and the session upsert.

A table is a folder partitioned by a ``bucket`` (or ``day``) column.  An update writes the whole new content of the
partitions it touches into a folder of its own below ``data/`` and then adds one small file to ``published/`` that names
those partitions.  Readers take each partition from the latest update that was published.  A job stopped at any
point therefore leaves the table as it was before or after the update, and running the update again gives the same rows.

Nothing is deleted: ``superseded`` names the folders that no reader needs any more, for a clean-up job to remove once
no query that started earlier is still running.  One job at a time may update a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: What Spark tells of files that it lists; the content is read only if it is selected.
FILE_FIELDS = "path string, modificationTime timestamp, length bigint, content binary"


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Stable hash bucket of the key columns (nulls hash consistently)."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _published(spark: SparkSession, path: str) -> list[Row]:
    """``part`` and the ``version`` that holds it now, one row for each partition of the table."""
    try:
        log = spark.read.schema("part string, version string").parquet(f"{path}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return log.groupBy("part").agg(F.max("version").alias("version")).collect()


def _read_versions(spark: SparkSession, path: str, versions: Sequence[str], schema: StructType) -> DataFrame:
    folders = [f"{path}/data/version={v}" for v in versions]
    return spark.read.schema(StructType([*schema.fields, StructField("version", StringType())])).option("basePath", f"{path}/data").parquet(*folders)


def current_rows(spark: SparkSession, path: str, partition_col: str, schema: StructType | str) -> DataFrame:
    """The table's rows with the columns of ``schema``, which name ``partition_col`` too; none before the first update."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parts: dict[str, list[str | None]] = {}
    for row in _published(spark, path):
        parts.setdefault(row["version"], []).append(row["part"])
    if not parts:
        return spark.createDataFrame([], schema)
    kept = F.lit(False)
    for version, values in parts.items():
        same = F.col(partition_col).isin([F.lit(v).cast(schema[partition_col].dataType) for v in values if v is not None])
        kept |= (F.col("version") == version) & (same | F.col(partition_col).isNull() if None in values else same)
    return _read_versions(spark, path, sorted(parts), schema).filter(kept).select(*schema.names)


def write_version(content: DataFrame, path: str, partition_col: str) -> str:
    """Write the new content of some partitions where no reader sees it yet, and return its version.

    Each task writes a file for every partition that it has rows of, so ``content`` comes with the hint "rebalance", by
    which Spark splits large partitions over several tasks and joins small ones, or already lies in the partitions' order.
    """
    latest = max((row["version"] for row in _published(content.sparkSession, path)), default="0")
    version = f"{int(latest.split('-')[0]) + 1:012d}-{uuid.uuid4().hex}"
    content.write.partitionBy(partition_col).parquet(f"{path}/data/version={version}")
    return version


def written_parts(spark: SparkSession, path: str, version: str, partition: StructField) -> DataFrame:
    """The value of the ``partition`` column for each file of ``version``, from a listing of the files: no row is read."""
    folder = f"{path}/data/version={version}"
    if partition.name not in spark.read.format("binaryFile").load(folder).columns:  # an update without rows has no partition
        return spark.createDataFrame([], StructType([partition]))
    schema = StructType([*StructType.fromDDL(FILE_FIELDS).fields, partition])
    return spark.read.format("binaryFile").schema(schema).option("basePath", folder).load(folder).select(partition.name)


def publish(spark: SparkSession, path: str, partition_col: str, version: str, schema: StructType) -> DataFrame:
    """Let readers see the partitions of ``version`` in place of earlier ones, and return their rows."""
    parts = written_parts(spark, path, version, schema[partition_col]).select(F.col(partition_col).cast("string").alias("part")).distinct()
    parts.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{path}/published")
    return _read_versions(spark, path, [version], schema).select(*schema.names)


def replace_partitions(content: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Replace exactly the partitions present in ``content``, and return their rows as stored."""
    version = write_version(content, path, partition_col)
    return publish(content.sparkSession, path, partition_col, version, content.schema)


def superseded(spark: SparkSession, path: str) -> DataFrame:
    """``version, part`` of published partitions that a later update replaced; their folders are
    ``data/version=<version>/<partition column>=<part>``."""
    log = spark.read.schema("part string, version string").parquet(f"{path}/published")
    latest = log.groupBy("part").agg(F.max("version").alias("latest")).withColumnRenamed("part", "of")
    return log.join(latest, F.col("part").eqNullSafe(F.col("of"))).filter("version < latest").select("version", "part")


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def replace_keys(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], buckets: int) -> None:
    """Upsert: rows of ``updates`` replace stored rows with the same ``keys`` (null-safe)."""
    updates = updates.withColumn("bucket", key_bucket(keys, buckets))
    stored = current_rows(spark, path, "bucket", updates.schema)
    in_touched = stored.join(updates.select("bucket").distinct(), "bucket", "left_semi")
    upd_keys = updates.select(*keys)
    kept = in_touched.join(upd_keys, _null_safe_on(in_touched, upd_keys, keys), "left_anti")
    replace_partitions(kept.select(*updates.columns).unionByName(updates).hint("rebalance", "bucket"), path, "bucket")


def merge_distinct(spark: SparkSession, path: str, new_rows: DataFrame, partition_col: str) -> DataFrame:
    """Add ``new_rows`` to a store of distinct rows; return the new content of the touched partitions."""
    stored = current_rows(spark, path, partition_col, new_rows.schema)
    touched = new_rows.select(partition_col).distinct()
    merged = stored.join(touched, partition_col, "left_semi").select(*new_rows.columns).unionByName(new_rows).distinct()
    return replace_partitions(merged.hint("rebalance", partition_col), path, partition_col)
