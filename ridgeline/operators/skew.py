"""Joins and numbering that stay even when one group holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: So many of the largest groups are broadcast; any other group holds at most one row in so many.
BROADCAST_GROUPS = 1024


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread: str | Column, size: str = "size") -> DataFrame:
    """Left join ``rows`` with the one row that ``groups`` has for their ``key``.

    ``groups`` has ``key``, the number of its rows in ``size``, and any further columns; all but the key
    are added to ``rows`` (null where the key is null or unknown).  The ``BROADCAST_GROUPS`` largest groups
    are joined by broadcast, a fixed number of rows.  Their rows then pass the shuffled join of the other
    groups under keys made from ``spread``, so they are dealt over all tasks.
    """
    added = F.struct(*[c for c in groups.columns if c != key])
    largest = groups.orderBy(F.desc(size), key).limit(BROADCAST_GROUPS)
    marked = rows.join(F.broadcast(largest.select(F.col(key).alias("_large_key"), added.alias("_large"))),
                       F.col(key) == F.col("_large_key"), "left")
    alone = F.concat(F.lit("row "), F.xxhash64(spread).cast("string"))
    own = F.concat(F.lit("group "), F.col(key).cast("string"))
    marked = marked.withColumn("_key", F.when(F.col("_large").isNotNull() | F.col(key).isNull(), alone).otherwise(own))
    others = groups.select(own.alias("_key"), added.alias("_other"))
    return (marked.join(others, "_key", "left").withColumn("_found", F.coalesce("_large", "_other"))
            .select(*rows.columns, "_found.*"))


def number_rows(rows: DataFrame, group: str, row_id: str, name: str, slices: int | Column = 1024) -> DataFrame:
    """Add ``name`` (bigint): gapless numbers from 0 within each ``group``, in no set order.

    Each group is cut into ``slices``, a number or a column with one for each group, by a hash of ``row_id``;
    slices are numbered side by side and shifted by the sizes of earlier slices.  Those offsets are broadcast: at most ``slices`` rows for each group, so
    the number of groups must have a bound of its own.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(row_id), F.lit(slices)))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_size"))
              .select(F.col(group).alias("_group"), F.col("_slice").alias("_of"),
                      F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(row_id)) - 1
    numbered = sliced.withColumn("_within", within)
    return (numbered.join(F.broadcast(starts), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_of")))
            .select(*rows.columns, (F.col("_start") + F.col("_within")).cast("bigint").alias(name)))
