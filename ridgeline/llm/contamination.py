"""Passages that training documents share with benchmark items, found by winnowing.

A span of ``length`` words holds ``length - GRAM + 1`` runs of ``GRAM`` words, one of which has the smallest hash.
Every text keeps the run with the smallest hash of each such span, so two texts that share a span have kept the same
run of it (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).  A hit is then extended to the whole span and its
words are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.context import shared_root

GRAM = 6
#: So many benchmark windows, of ten words or fewer each, are broadcast at a time.
BROADCAST_WINDOWS = 200_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def upto(count: Column) -> Column:
    """The numbers from 0 to below ``count``; none if it is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def gram_hashes(of: Column, size: int) -> Column:
    """For each run of ``size`` words its hash, the lowest four bits replaced by those of its place."""
    def hashes(single: Column) -> Column:
        return F.transform(upto(F.size(single) - size + 1), lambda i: F.shiftleft(F.xxhash64(*[F.get(single, i + j) for j in range(size)]), 4).bitwiseOR(i.bitwiseAND(F.lit(15))))

    return let(F.transform(of, lambda w: F.xxhash64(w)), hashes)


def item_windows(items: DataFrame, length: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``gram, offset, window, items``: each distinct window of ``length`` words, or of a shorter item, with its run of the
    smallest hash, the run's place in it, and the items that have it.  Windows of equal smallest runs have a row for each."""
    def windows(w: Column, size: Column, gram: int) -> Column:
        count = size - gram + 1

        def smallest(g: Column, start: Column) -> Column:
            return let(F.slice(g, start + 1, count), lambda own: let(F.shiftright(F.array_min(own), 4), lambda least: F.transform(
                F.filter(upto(count), lambda o: F.shiftright(F.get(own, o), 4) == least),
                lambda o: F.struct(least.alias("gram"), o.alias("offset"), F.slice(w, start + 1, size).alias("window")))))

        return let(gram_hashes(w, gram), lambda g: F.flatten(F.transform(upto(F.size(w) - size + 1), lambda start: smallest(g, start))))

    rows = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("words")).filter(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(length))
    found = F.coalesce(*[F.when(F.least(size, F.lit(GRAM)) == gram, windows(F.col("words"), size, gram)) for gram in range(1, min(length, GRAM) + 1)])
    return rows.select("item", F.inline(found)).groupBy("gram", "offset", "window").agg(F.collect_set("item").alias("items"))


def kept_runs(w: Column, gram: int, lengths: list[int]) -> Column:
    """The runs of ``gram`` words with the smallest hash of any span of ``lengths``, and the words around each."""
    around = max(lengths) - gram

    def places(g: Column) -> Column:
        def of(length: int) -> Column:
            count = length - gram + 1
            own = [F.lit(i) for i in range(count)]
            return F.transform(upto(F.size(g) - count + 1), lambda start: start + F.pmod(
                (F.least(*[F.get(g, start + i) for i in own]) if count > 1 else F.get(g, start)) - start, F.lit(16)).cast("int"))

        return F.array_distinct(F.concat(*[of(n) for n in lengths]))

    def run(g: Column, at: Column) -> Column:
        first = F.greatest(at - around, F.lit(0))
        return F.struct(F.shiftright(F.get(g, at), 4).alias("gram"), at.alias("at"), first.alias("first"), F.slice(w, first + 1, at - first + gram + around).alias("near"))

    return let(gram_hashes(w, gram), lambda g: F.transform(places(g), lambda at: run(g, at)))


def shared_passages(docs: DataFrame, items: DataFrame, length: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
                    broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """``doc_id, n_words, spans, items`` for every document: where it has ``length`` words in a row from an item.

    ``spans`` are ``start, length`` in words, one for each such window and overlapping where the passage is longer;
    ``items`` are the ids as sorted strings.  An item of fewer words is found as a whole.  Item windows are broadcast
    in blocks of about ``broadcast_windows``; the documents are read once for each block and never shuffled.

    Null and empty texts have no words and share nothing.  Rows that repeat an id have results of their own.  An item
    without an id marks spans, but is not listed.  Other columns are ignored.
    """
    if not 1 <= length <= GRAM + 9:
        raise ValueError(f"length must be from 1 to {GRAM + 9}")
    shared_root(docs.sparkSession)
    windows = item_windows(items, length, item_id, text).checkpoint()
    lengths = sorted(r[0] for r in windows.select(F.size("window")).distinct().collect())
    blocks = windows.count() // broadcast_windows + 1
    by_gram = {gram: [n for n in lengths if min(n, GRAM) == gram] for gram in {min(n, GRAM) for n in lengths}}

    def runs(w: Column) -> Column:
        whole = F.struct(F.lit(None).cast("bigint").alias("gram"), F.size(w).alias("at"), F.lit(0).alias("first"), F.lit(None).cast("array<string>").alias("near"))
        return F.concat(F.array(whole), *[kept_runs(w, gram, some) for gram, some in by_gram.items()])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("of"), F.inline(let(words(F.col(text)), runs)))
    start, size = F.col("at") - F.col("offset"), F.size("window")
    same = F.slice("near", F.greatest(start - F.col("first") + 1, F.lit(1)), size) == F.col("window")

    def found(block: int) -> DataFrame:
        some = windows.filter(F.pmod("gram", F.lit(blocks)) == block).withColumnRenamed("gram", "item_gram")
        hits = rows.join(F.broadcast(some), (F.col("gram") == F.col("item_gram")) & (start >= F.col("first")) & same, "left")
        return hits.filter(F.col("window").isNotNull() | (F.col("gram").isNull() & F.lit(block == 0)))

    whole = F.col("gram").isNull()
    texts = (reduce(DataFrame.unionByName, [found(b) for b in range(blocks)]).groupBy("doc_id", "of")
             .agg(F.max(F.when(whole, F.col("at"))).cast("bigint").alias("n_words"), F.count_if(whole).alias("copies"),
                  F.collect_set(F.when(~whole, F.struct(start.alias("start"), size.alias("length")))).alias("spans"), F.collect_set("items").alias("items")))
    return (texts.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "n_words", "spans", F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the words in passages of ten or more that a benchmark item has too, and the items."""
    found = shared_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))).cast("bigint")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
