"""Exact de-duplication by progressive refinement: length, then a hash of the beginning, then of the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.context import shared_root
from ridgeline.operators.rows import without_rows
from ridgeline.operators.skew import join_groups

#: Groups are recognised in the last pass by this many buckets of (length, hash), the rows of one broadcast.
BUCKETS = 1 << 20


def normalised(text: str) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", prefix: int = 256) -> DataFrame:
    """``doc_id, keep_id, group_size, kept`` for every row: whose text it shares, and whether it stays.

    Texts are equal if they differ in the width of white space only; of equal texts the smallest id stays.
    Rows are first grouped by length and a hash of the first ``prefix`` characters.  Only where such a group
    has several rows is the whole text hashed.  The groups are handed to that pass as hash buckets, so that
    the broadcast has at most ``BUCKETS`` rows however large the input; a bucket shared by chance costs one
    needless hash and changes no result.

    Null and empty texts are equal to each other.  Rows that repeat an id are told apart by their texts.  A row without
    an id stays only if no equal text has one.  An empty table gives no rows; other columns are ignored.
    """
    return judged_rows(docs, doc_id, text, prefix).drop("of")


def judged_rows(docs: DataFrame, doc_id: str, text: str, prefix: int = 256) -> DataFrame:
    """``exact_duplicates`` with the XXH64 of each row's text in ``of``, which tells rows of one id apart."""
    shared_root(docs.sparkSession)
    body = normalised(text)
    length, start = F.length(body), F.xxhash64(F.left(body, F.lit(prefix)))
    bucket = F.pmod(F.xxhash64(length, start), F.lit(BUCKETS))
    shared = (docs.select(length.alias("length"), start.alias("start"), bucket.alias("_bucket"))
              .groupBy("length", "start", "_bucket").count().filter("count > 1").select("_bucket").distinct())
    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("of"), body.alias("_body"), bucket.alias("_of"))
            .join(F.broadcast(shared), F.col("_of") == F.col("_bucket"), "left")
            .select("doc_id", "of", F.when(F.col("_bucket").isNotNull(), F.sha2("_body", 256)).alias("content")).checkpoint())
    groups = (rows.filter("content is not null").groupBy("content")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("size")))
    found = join_groups(rows, groups, "content", "doc_id")
    keep_id = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "of")


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no row with a smaller id has.

    Every text stays, also of rows that share an id or have none; rows equal in both id and text stay together.
    """
    return without_rows(docs, judged_rows(docs, doc_id, text).filter("not kept").select("doc_id", "of"), doc_id, text)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group, the group's size and the SHA-256 of its normalised text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    digests = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_of"), F.sha2(normalised("text"), 256).alias("text_sha256")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("of") == F.col("_of"))
    return judged_rows(docs, "doc_id", "text").join(digests, same).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
