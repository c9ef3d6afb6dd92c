"""Document fingerprints that are sums over paragraphs, so that they ignore order and can be kept up to date.

Each paragraph is hashed to a wide vector of small numbers, and a document's fingerprint is the sum of its
paragraphs' vectors, each place modulo 2^19, after the number of paragraphs.  Adding or taking away a paragraph
adds or takes away its vector.  Equal multisets of paragraphs have equal fingerprints.  The difference of two
fingerprints is the sum over the paragraphs that only one of them has; its spread tells how many those are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A fingerprint has so many 64-bit words, each with three places of 19 bits and a free bit above each of them.
WORDS, PLACES, STEP = 32, 3, 20
MODULUS = 1 << (STEP - 1)
PLACE_MASK = sum((MODULUS - 1) << STEP * i for i in range(PLACES))
FREE_BITS = sum(MODULUS << STEP * i for i in range(PLACES))
#: One paragraph puts a number from 0 to 7 in each place; their mean and variance follow.
ENTRY_MASK, ENTRY_MEAN, ENTRY_VARIANCE = sum(7 << STEP * i for i in range(PLACES)), 3.5, 5.25


def _masked(number: Column, mask: int) -> Column:
    return number.bitwiseAND(F.lit(mask))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, an array of ``1 + WORDS`` numbers; paragraphs end at line breaks, null is empty."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    digests = F.transform(paragraphs, lambda p: F.sha2(p, 256))

    def add(total: Column, digest: Column) -> Column:
        entries = F.transform(F.sequence(F.lit(1), F.lit(WORDS)), lambda i: _masked(F.xxhash64(digest, i), ENTRY_MASK))
        return F.zip_with(total, entries, lambda a, b: _masked(a + b, PLACE_MASK))

    return F.concat(F.array(F.size(paragraphs).cast("bigint")), F.aggregate(digests, F.lit([0] * WORDS).cast("array<bigint>"), add))


def with_added(a: Column, b: Column) -> Column:
    """The fingerprint of all paragraphs of ``a`` and ``b``."""
    return F.zip_with(F.transform(a, lambda x, i: F.struct(x.alias("x"), i.alias("i"))), b, lambda p, y: F.when(
        p["i"] == 0, p["x"] + y).otherwise(_masked(p["x"] + y, PLACE_MASK)))


def with_removed(a: Column, b: Column) -> Column:
    """The fingerprint of what is left of ``a`` without the paragraphs of ``b``, which it must have."""
    return F.zip_with(F.transform(a, lambda x, i: F.struct(x.alias("x"), i.alias("i"))), b, lambda p, y: F.when(
        p["i"] == 0, p["x"] - y).otherwise(_masked(p["x"].bitwiseOR(F.lit(FREE_BITS)) - y, PLACE_MASK)))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the estimated share of paragraphs that two documents have in common; 1 for equal fingerprints."""
    more = F.get(a, F.lit(0)) - F.get(b, F.lit(0))

    def squares(x: Column, y: Column) -> Column:
        total = F.lit(0.0)
        for i in range(PLACES):
            apart = _masked(F.shiftright(x, STEP * i), MODULUS - 1) - _masked(F.shiftright(y, STEP * i), MODULUS - 1) - ENTRY_MEAN * more
            total = total + F.pow(F.pmod(apart + MODULUS // 2, F.lit(float(MODULUS))) - MODULUS // 2, F.lit(2.0))
        return total

    spread = F.aggregate(F.zip_with(F.slice(a, 2, WORDS), F.slice(b, 2, WORDS), squares), F.lit(0.0), lambda s, x: s + x)
    different = spread / (WORDS * PLACES * ENTRY_VARIANCE)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - different / (F.get(a, F.lit(0)) + F.get(b, F.lit(0)))))


def as_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_next(rows: DataFrame, row_id: str, columns: list[str], blocks: int = 4096) -> DataFrame:
    """Add ``next_<column>`` of the row with the next smaller ``row_id``; after the smallest comes the largest.

    Rows are cut into ``blocks`` of consecutive ids at approximate quantiles and looked through block by block, so
    wide rows are shuffled once.  Each block also gets a copy of the row that comes first after it.
    """
    def constants(numbers: list, kind: str) -> Column:  # one literal: thousands of them take seconds to plan
        return F.split(F.lit(",".join(map(str, numbers))), ",").cast(f"array<{kind}>")

    shares = constants([i / blocks for i in range(1, blocks)] or [0.5], "double")
    cuts = rows.agg(F.percentile_approx(row_id, shares, 100 * blocks)).first()[0] or []  # fewer than `blocks` numbers
    edges = constants(sorted(set(cuts)), "bigint") if cuts else F.array().cast("array<bigint>")
    steps = F.lit([1 << i for i in reversed(range(blocks.bit_length()))])
    of = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) <= F.col(row_id), at + step).otherwise(at))
    order = Window.orderBy("_block")
    first = (rows.select(of.alias("_block"), row_id).groupBy("_block").agg(F.max(row_id).alias("_first"))  # at most `blocks` rows
             .select("_first", F.coalesce(F.lead("_block").over(order), F.first("_block").over(order)).alias("_guest")))
    placed = rows.withColumn("_own", of).join(F.broadcast(first), F.col(row_id) == F.col("_first"), "left")
    own, guest = F.struct(F.col("_own").alias("_block"), F.lit(False).alias("_copy")), F.struct(F.col("_guest").alias("_block"), F.lit(True).alias("_copy"))
    dealt = placed.select(*rows.columns, F.inline(F.when(F.col("_guest").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    following = Window.partitionBy("_block").orderBy("_copy", F.desc_nulls_last(row_id), *columns)
    return (dealt.select(*rows.columns, "_copy", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
            .filter("not _copy").drop("_copy"))


def edit_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", blocks: int = 4096) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy, and how alike it is to that and to the next document.

    The edited copy has the last half of the characters replaced by as many from the beginning of the next document, in
    descending order of ids, or by all it has.  Null texts are empty.  A document alone is its own next one.  Rows that
    repeat an id follow each other in the order of their texts; rows without an id come last.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = with_next(rows.withColumn("vector", fingerprint(F.col("text"))), "doc_id", ["text", "vector"], blocks)
    n = F.length("text")
    half = F.expr("length(text) div 2").cast("int")
    edited = F.concat(F.left("text", n - half), F.left(F.coalesce("next_text", "text"), half))
    found = found.select("doc_id", n.cast("bigint").alias("n_chars"), "vector", F.coalesce("next_vector", "vector").alias("next_vector"), edited.alias("edited"))
    found = found.select("doc_id", "n_chars", "vector", "next_vector", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_vector"))
    return found.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("vector")).alias("fingerprint"), as_text(F.col("edited_vector")).alias("edited_fingerprint"),
                        likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"), likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edit_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
