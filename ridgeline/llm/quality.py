"""Quality scores for documents, learned by Bradley-Terry ranking from pairs of a better and a worse document."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.context import shared_root
from ridgeline.operators.rows import without_rows

FEATURES = ("vocabulary", "repeated", "word_length", "short_words", "upper", "digits", "marks", "spaces", "lines", "bytes")
UPPER, DIGITS = slice(ord("A"), ord("Z") + 1), slice(ord("0"), ord("9") + 1)
#: All good and bad rows of a block are compared, so work for each row grows with this number.
BLOCK_ROWS = 1_000
MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]


def features(text: str | None) -> list[float]:
    """How varied the words of the whole text are, and the shares of capitals, digits, marks and white space."""
    data = (text or "").encode()
    words = data.split()
    n, size = len(words), max(1, len(data))
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    return [math.log1p(len(set(words))) / math.log1p(n) if n else 0.0, repeated / max(1, n - 1), (size - count[32] - count[10]) / max(1, n),
            sum(len(w) < 4 for w in words) / max(1, n), count[UPPER].sum() / size, count[DIGITS].sum() / size, count[MARKS].sum() / size,
            count[32] / size, count[10] / size, math.log1p(len(data))]


def text_features(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, features, of`` for every row; null texts count as empty, ``of`` is the text's XXH64."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py()) for t in batch[1]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch[0], found, batch[2]], ["doc_id", "features", "of"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text, F.xxhash64(text)).mapInArrow(run, "doc_id bigint, features array<double>, of bigint")


@dataclass
class Ranking:
    """A document's strength is ``weights`` times its scaled features; ``cut`` is the strength that scores 0.5."""
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.centre) / self.scale, -6, 6)
        return np.hstack([x, x * x])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(rows) @ self.weights - self.cut, -500, 500)))


def training_blocks(labelled: DataFrame) -> DataFrame:
    """``features, good, copies`` for each block of about ``BLOCK_ROWS`` rows of ``doc_id, of, features, good``, dealt by a hash.

    Repeated rows become one with their number, so that no block is much larger than the others.
    """
    rows = labelled.groupBy("doc_id", "of", "good").agg(F.any_value("features").alias("features"), F.count(F.lit(1)).alias("copies")).checkpoint()
    block = F.pmod(F.xxhash64("doc_id", "of"), F.lit(rows.count() // BLOCK_ROWS + 1))
    sorted_rows = F.array_sort(F.collect_list(F.struct("doc_id", "of", "good", "copies", "features")))
    return (rows.groupBy(block).agg(sorted_rows.alias("rows"))
            .select(F.flatten("rows.features").alias("features"), F.col("rows.good").alias("good"), F.col("rows.copies").alias("copies")).checkpoint())


def _total(blocks: DataFrame, part: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(features, good, copies)`` over all blocks; each task sends one short vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for features, good, copies in zip(*(batch[c] for c in ("features", "good", "copies"))):
                found = part(features.values.to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES)),
                             good.values.to_numpy(zero_copy_only=False).astype(bool), copies.values.to_numpy(zero_copy_only=False))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["total"])

    return np.sum([r["total"] for r in blocks.mapInArrow(run, "total array<double>").collect()], axis=0)


def fit_ranking(blocks: DataFrame, steps: int = 30, penalty: float = 1e-3) -> Ranking:
    """Fit strengths so that a good document beats a bad one: logistic loss on the differences of their inputs.

    Every row takes part: in each block all good rows are paired with all bad ones, and Newton's method sums over the
    blocks.  The cut leaves as large a share of all strengths below as the rows have bad ones.  Without rows of both
    kinds nothing can be ranked, and every document scores 0.5.
    """
    size, width = len(FEATURES), 2 * len(FEATURES)
    sums = _total(blocks, lambda x, good, n: np.concatenate([[n[good].sum(), n[~good].sum()], n[good] @ x[good], n[good] @ x[good] ** 2]))
    if not np.ndim(sums) or not sums[0] or not sums[1]:
        return Ranking(np.zeros(size), np.ones(size), np.zeros(width), 0.0)
    bad, mean = sums[1], sums[2:2 + size] / sums[0]
    model = Ranking(mean, np.sqrt(np.maximum(sums[2 + size:] / sums[0] - mean ** 2, 0)) + 1e-3, np.zeros(width), 0.0)

    def newton(x: np.ndarray, good: np.ndarray, n: np.ndarray) -> np.ndarray:
        better, worse = model.inputs(x[good]), model.inputs(x[~good])
        pairs = np.outer(n[good], n[~good])
        lost = 1 / (1 + np.exp(np.clip((better @ model.weights)[:, None] - worse @ model.weights, -500, 500)))
        close, lost = pairs * lost * (1 - lost), pairs * lost
        across = better.T @ close @ worse
        curve = (better.T * close.sum(1)) @ better + (worse.T * close.sum(0)) @ worse - across - across.T
        return np.concatenate([[pairs.sum()], better.T @ lost.sum(1) - worse.T @ lost.sum(0), curve.ravel()])

    for _ in range(steps):
        found = _total(blocks, newton)
        pairs = max(found[0], 1.0)
        step = np.linalg.solve(found[1 + width:].reshape(width, width) / pairs + penalty * np.eye(width), found[1:1 + width] / pairs - penalty * model.weights)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-9:
            break
    high = np.abs(model.weights) @ np.repeat([6.0, 36.0], size) + 1.0
    low = -high
    for _ in range(3):  # each pass narrows the place of the cut to one of 4096 parts
        edges = np.linspace(low, high, 4097)
        below = np.cumsum(_total(blocks, lambda x, good, n: np.histogram(model.inputs(x) @ model.weights, np.append(-np.inf, edges), weights=n)[0]))
        at = min(int(np.searchsorted(below, bad, "right")) - 1, 4095)
        low, high = edges[at], edges[at + 1]
    model.cut = float(low)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``doc_id, held_out, score, predicted, of`` for every row of ``docs``; a higher score means likelier good, ``of`` is the text's XXH64.

    The ranking learns from all labelled rows but those held out: ids whose CRC-32 leaves remainder 1 on division by 3.  Labels other than 0 and 1, and labels of unknown ids, are
    ignored.  Repeated ids are scored each by their own text.
    """
    shared_root(docs.sparkSession)
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    rows = text_features(docs, doc_id, text).withColumn("held_out", F.coalesce(held_out, F.lit(False))).checkpoint()
    known = labels.select(F.col(doc_id).alias("_of"), F.col(label).alias("_label")).filter("_label in (0, 1)")
    seen = rows.filter("not held_out").join(known, F.col("doc_id") == F.col("_of")).select("doc_id", "of", "features", (F.col("_label") == 1).alias("good"))
    model = fit_ranking(training_blocks(seen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(score), pa.array((score >= 0.5).astype(np.int32)), batch["of"]],
                                             ["doc_id", "held_out", "score", "predicted", "of"])

    return rows.mapInArrow(run, "doc_id bigint, held_out boolean, score double, predicted int, of bigint")


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are predicted to be good; rows that share an id are judged each by its text."""
    return without_rows(docs, score_quality(docs, labels, doc_id, text).filter("predicted = 0").select("doc_id", "of"), doc_id, text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")).drop("of")
