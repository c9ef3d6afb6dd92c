"""Packing of tokenised documents into as few training sequences of fixed length as possible.

Tokens are counted where the documents lie.  The packing itself needs only how many pieces there are of each
length, at most one number for each token of a sequence, so it is planned on the driver in the same time for
any corpus.  The plan is a list of runs: "the pieces of length 300 numbered 7,000 to 7,999 lie at offset 724 of
sequences 50,000 to 50,999".  A broadcast join then gives each piece its place.
"""

from __future__ import annotations

import bisect
import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.context import scratch_path
from ridgeline.operators.skew import number_rows

#: The word pattern of byte-level BPE vocabularies of this family.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space from so many characters on is taken out of texts first: the word pattern runs out of stack on a million.
LONG = 100_000
LONG_SPACE = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG},}}")
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids array<int>"


#: Pieces of one length are numbered in slices of about so many tokens, each by one task.
SLICE_TOKENS = 1 << 24


class Run(NamedTuple):
    """Pieces ``first`` to ``last`` of one length: ``each`` of them side by side in every sequence from ``sequence`` on."""
    length: int
    first: int
    last: int
    each: int
    sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Place ``counts[length]`` pieces of every length in sequences of ``capacity`` tokens.

    Pieces above a third of the capacity fit at most twice.  From the longest down, each takes the longest
    partner that still fits.  Shorter pieces, again from the longest down, each go where the least room is
    left that holds them, and open a new sequence only where none does.
    """
    left = {n: c for n, c in sorted(counts.items()) if c > 0}
    used = dict.fromkeys(left, 0)
    runs: list[Run] = []
    rooms: list[tuple[int, int, int]] = []  # room left, first sequence, number of sequences
    sequences = 0

    def put(length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, used[length], used[length] + pieces - 1, each, sequence, offset))
        used[length] += pieces
        left[length] -= pieces

    def open_sequences(room: int, sequence: int, number: int) -> None:
        if room and number:
            bisect.insort(rooms, (room, sequence, number))

    large = [n for n in left if 3 * n > capacity]
    for length in reversed(large):
        while left[length]:
            partner = next((p for p in reversed(large) if p <= min(length, capacity - length) and left[p] > (p == length)), None)
            number = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            put(length, number, 1, sequences, 0)
            if partner is not None:
                put(partner, number, 1, sequences, length)
            open_sequences(capacity - length - (partner or 0), sequences, number)
            sequences += number
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(rooms, (length, -1, -1))
            room, sequence, number = rooms.pop(at) if at < len(rooms) else (capacity, sequences, -(-left[length] // (capacity // length)))
            sequences = max(sequences, sequence + number)
            each = room // length
            full = min(number, left[length] // each)
            if full:
                put(length, full * each, each, sequence, capacity - room)
                open_sequences(room - each * length, sequence, full)
            rest = left[length] if full < number else 0
            if rest:
                put(length, rest, rest, sequence + full, capacity - room)
                open_sequences(room - rest * length, sequence + full, 1)
            open_sequences(room, sequence + full + bool(rest), number - full - bool(rest))
    return runs


class ByteTokens(dict):
    """Token ids, as little-endian bytes, of what follows a space up to the next; at most ``limit`` are kept.

    No token spans a space that has another character before it, so a text's ids are those of its parts in turn.
    """

    def __init__(self, vocabulary: str, limit: int = 1_000_000):
        read = json.loads(vocabulary)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in read["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in read["model"]["vocab"].items() if token not in special}
        self.coder = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.special, self.limit = tuple(special), limit

    def encode(self, text: str) -> bytes:
        done, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= LONG else ():
            # the last space belongs to the word that follows, if one does
            end = run.end() - (run.end() < len(text) and not text.startswith(self.special, run.end()))
            done += [self.encode_words(text[at : run.start()]), self.packed(self.spaces.encode_ordinary(text[run.start() : end]))]
            at = end
        return b"".join([*done, self.encode_words(text[at:])])

    def encode_words(self, text: str) -> bytes:
        return self.packed(self.coder.encode(text, allowed_special="all") if "<|" in text else self.coder.encode_ordinary(text))

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(" " + part)
        if len(part) < 100:
            if len(self) >= self.limit:
                self.clear()
            self[part] = ids
        return ids

    def of(self, text: str) -> bytes:
        first, *parts = text.split(" ")
        if "" in parts or not first:  # several spaces together, or one at either end
            return self.encode(text)
        return self.encode(first) + b"".join(map(self.__getitem__, parts))


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end: int = 2, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids``: each text's token ids and ``end``, cut to at most ``capacity``.

    Only longer documents are cut, from the end, so that every piece but the first is full.  A null text is
    an empty one, which leaves the one token ``end``.
    """
    def table(rows: list[tuple], data: bytearray) -> pa.RecordBatch:
        docs, pieces, starts, lengths = zip(*rows)
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(np.frombuffer(data, "<i4")))
        return pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), ids],
            ["doc_id", "piece", "start", "length", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(vocabulary)
        rows, data = [], bytearray()
        for batch in batches:
            for doc, body in zip(batch[0].to_pylist(), batch[1]):
                ids = tokens.of(body.as_py() or "") + end.to_bytes(4, "little")
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc, i, a, b - a) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                data += ids
                if len(data) > 1 << 22:
                    yield table(rows, data)
                    rows, data = [], bytearray()
        if rows:
            yield table(rows, data)

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end: int = 2, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The rows of ``token_pieces`` with the ``sequence_id`` and ``offset`` at which each piece lies.

    The ``ids`` of a sequence's pieces, in the order of their offsets, are its tokens.  Every row is packed, whether its id is null, repeated or its own; an empty table gives no rows.
    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer.
    """
    path = scratch_path(docs.sparkSession, "token-pieces")  # as Parquet, ids take half the room and counting skips them
    token_pieces(docs, vocabulary, capacity, end, doc_id, text).write.parquet(path)
    pieces = docs.sparkSession.read.parquet(path)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    runs = docs.sparkSession.createDataFrame(
        plan_sequences(counts, capacity), "of bigint, first bigint, last bigint, each bigint, sequence bigint, at bigint")
    slices = F.array(*[F.lit(counts.get(n, 0) * n // SLICE_TOKENS + 1) for n in range(capacity + 1)])[F.col("length")]
    numbered = number_rows(pieces.withColumn("_key", F.struct("doc_id", "piece")), "length", "_key", "_number", slices)
    nth = F.col("_number") - F.col("first")
    return (numbered.join(F.broadcast(runs), (F.col("length") == F.col("of")) & F.col("_number").between(F.col("first"), F.col("last")))
            .select(*pieces.columns, (F.col("sequence") + F.expr("(_number - first) div each")).alias("sequence_id"),
                    (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset")))


def with_checksums(packed: DataFrame) -> DataFrame:
    """``packed`` with the CRC-32 of each piece's ids, as little-endian 32-bit numbers, in place of the ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            data, bounds = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_pylist()
            sums = pa.array([zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([sums if c == "ids" else batch[c] for c in batch.schema.names],
                                             ["ids_crc32" if c == "ids" else c for c in batch.schema.names])

    return packed.mapInArrow(run, ", ".join("ids_crc32 bigint" if c == "ids" else f"{c} {kind}" for c, kind in packed.dtypes))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Checksums and places of all documents in sequences of 1,024 tokens; ``tokenizers`` is the folder of the vocabulary files."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    return with_checksums(pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary))
