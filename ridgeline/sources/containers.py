"""Binary key/value containers: Avro files whose records are ``{key, value}`` pairs.

Later jobs read them back by path or glob.  The Avro data source is addressed by its class name, which
resolves wherever the Spark SQL Avro file format is on the class path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_key_value_container(df: DataFrame, key: Column | str, value: Column, path: str,
                              partition_by: str | None = None) -> StructType:
    """Write ``{key, value}`` Avro records; an existing output folder is an error.

    Returns the columns, for reading the container back: one without records has no file to tell them.
    """
    key = F.col(key) if isinstance(key, str) else key
    cols = [key.alias("key"), value.alias("value")]
    if partition_by:
        cols.append(F.col(partition_by))
    records = df.select(*cols)
    writer = records.write.mode("errorifexists").format(AVRO_FORMAT)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return records.schema


def read_key_value_container(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read ``{key, value}`` Avro records from a folder or glob, with the columns of ``schema`` if given."""
    reader = spark.read.format(AVRO_FORMAT)
    return (reader.schema(schema) if schema else reader).load(path)
