"""Ranked lexical search: item vocabularies times document impacts as dense matrices, tile by tile.

A document's score for an item is a sum of products of whole numbers.  Products and sums stay below 2^53 in each
matrix multiplication, where float64 is exact, and are added up as 64-bit integers, so equal scores are equal.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Documents and items in one matrix multiplication.
TILE_DOCS, TILE_ITEMS = 512, 256
#: Items are searched for in blocks of about so many bytes of text, which every task gets.
BLOCK_BYTES = 16 << 20
IMPACT = 1_000_000_000
NO_ID = 2**63 - 1

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None, piece: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8 in order, as lists for pieces of the text, so that long texts take little memory."""
    line, start = (text or b"").translate(FOLD), 0
    while start < len(line):
        end = line.find(b" ", start + piece)
        end = len(line) if end < 0 else end
        yield line[start:end].split()
        start = end


def count_terms(text: bytes | None, known: dict[bytes, int]) -> tuple[int, Counter[int]]:
    """The number of terms in a text, and how often each known one occurs, by its number."""
    size, counts = 0, Counter()
    for some in terms(text):
        size += len(some)
        counts.update(some)
    return size, Counter({known[t]: n for t, n in counts.items() if t in known})


class Tile:
    """The terms of a few items, and how much each counts for every item, cut into parts whose sums stay below 2^53."""

    def __init__(self, items: Sequence[Counter[int]], weights: np.ndarray, terms: int):
        used = sorted(set().union(*items))
        self.column = np.full(terms, -1)
        self.column[used] = np.arange(len(used))
        self.values = np.zeros((len(used), len(items)), np.int64)
        for i, item in enumerate(items):
            self.values[self.column[list(item)], i] = list(item.values())
        self.values *= weights[used][:, None]
        self.dense, self.parts, total = self.values.astype(float), [0], 0
        for at, most in enumerate(self.values.max(axis=1, initial=0).tolist()):
            total += most * (IMPACT // 1000)
            if total >= 2**53:
                self.parts.append(at)
                total = most * (IMPACT // 1000)
        self.parts.append(len(used))

    def scores(self, rows: np.ndarray, found: np.ndarray, impacts: np.ndarray, docs: int) -> np.ndarray:
        """The scores of ``docs`` documents, with ``impacts`` of the terms ``found`` in documents ``rows``, for each item."""
        column = self.column[found]
        mine, total = column >= 0, np.zeros((docs, self.values.shape[1]), np.int64)
        tile = np.zeros((docs, len(self.values)))
        tile[rows[mine], column[mine]] = impacts[mine]
        for a, b in zip(self.parts, self.parts[1:]):
            if b - a == 1 and self.values[a].max() >= 2**53 // (IMPACT // 1000):
                total += tile[:, a : b].astype(np.int64) * self.values[a]
            else:
                total += (tile[:, a:b] @ self.dense[a:b]).astype(np.int64)
        return total


def leading(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of each item with the highest score, equal ones by ascending id; columns are item, score, id."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    starts = np.flatnonzero(np.diff(found[0], prepend=-1))
    return found[:, np.arange(found.shape[1]) - np.repeat(starts, np.diff(starts, append=found.shape[1])) < k]


def search_block(items: Sequence[str | None], docs: DataFrame, k: int) -> DataFrame:
    """``item, doc_id, score`` of each task's leading documents, by the place of the item in ``items``."""
    known: dict[bytes, int] = {}
    asked = [Counter(known.setdefault(t, len(known)) for some in terms((i or "").encode()) for t in some) for i in items]

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, sizes, filled = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for text in batch[1]:
                size, counts = count_terms(text.as_py(), known)
                holding[list(counts)] += 1
                sizes, filled = sizes + size, filled + (size > 0)
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([*at.tolist(), -1, -2]), pa.array([*holding[at].tolist(), filled, sizes])], ["term", "n"])

    totals = dict(docs.mapInArrow(statistics, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())
    filled, sizes = totals.pop(-1, 0), max(1, totals.pop(-2, 0))
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(known))], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [Tile(asked[i : i + TILE_ITEMS], weights, len(known)) for i in range(0, len(asked), TILE_ITEMS)]
        best = np.zeros((3, 0), np.int64)
        for batch in batches:
            for start in range(0, len(batch), TILE_DOCS):
                part = batch.slice(start, TILE_DOCS)
                ids = part[0].fill_null(NO_ID).to_numpy()
                rows, found, impacts = [], [], []
                for row, text in enumerate(part[1]):
                    size, counts = count_terms(text.as_py(), known)
                    length = 8 * (25 + 75 * size * filled // sizes)
                    rows += [row] * len(counts)
                    found += counts
                    impacts += [IMPACT * n // (1000 * n + length) for n in counts.values()]
                entries = np.array(rows, np.int64), np.array(found, np.int64), np.array(impacts, float)
                for i, tile in enumerate(tiles):
                    scores = tile.scores(*entries, len(part))
                    if len(part) > k:  # ties with the last one stay until ids decide
                        scores[scores < np.partition(scores, -k, axis=0)[-k]] = 0
                    row, item = np.nonzero(scores)
                    best = np.hstack([best, [item + i * TILE_ITEMS, scores[row, item], ids[row]]])
                best = leading(best, k)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], ["item", "score", "doc_id"])

    return docs.mapInArrow(run, "item bigint, score bigint, doc_id bigint")


def search(items: DataFrame, docs: DataFrame, k: int = 10, item_id: str = "item_id", doc_id: str = "doc_id", text: str = "text",
           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each item best, equal scores by ascending id.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z is lower-cased.  A term counts for more the
    fewer documents hold it, and less the longer the document.  Each task keeps its leading documents; the
    items' lists are then merged.  Items are taken in blocks of about ``block_bytes``, each against all documents.

    Null and empty texts match nothing.  Repeated documents rank each; those without an id come last among equals.
    Equal items with the same id are one item.  Without items or documents the result is empty.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_id).alias("item_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id"))
    results = []
    for b in range(blocks):
        block = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).orderBy("item_id", "text").collect()
        best = search_block([r["text"] for r in block], rows, k).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], f"item bigint, item_id {asked.schema['item_id'].dataType.simpleString()}")
        results.append(best.join(F.broadcast(names), "item"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{data_dir}/benchmark.parquet"), spark.read.parquet(f"{data_dir}/documents.parquet"))
