"""Input tables stored as Parquet, one ``<name>.parquet`` per table below a data folder.

Reading through the DataFrame API lets Catalyst prune columns and push filters into the Parquet scan,
so a job that needs two of sixteen click-log columns reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """The table ``name`` read as a file stream: every file already there and every file added later.

    ``schema`` fixes the stream's columns (by default the table's current schema).  The path is given
    as a one-file glob so the file source accepts both a single Parquet file and a folder of part files.
    """
    path = table_path(data_dir, name)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    glob = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(glob)
