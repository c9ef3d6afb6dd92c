"""Removal of passages that an earlier document has too, by suffix arrays over the places where documents may meet.

Every string of ``least`` bytes is assigned to the anchor in it: the word of ``ANCHOR`` bytes with the smallest
hash.  Neighbouring strings mostly share their anchor and form a stretch.  First only hashes of the stretches meet, by
anchor: a stretch that an earlier document has too is sure to go, and one whose anchor no other document has is sure
to stay.  The text of the others is sent on, in blocks of strings, to the task of the bytes that a block's strings
share.  That task sorts the suffixes of what it gets, and a scan of their common prefixes with a stack walks the tree
of intervals whose suffixes begin alike.  An interval whose occurrences differ in the byte before them is a maximal
repeat; where it occurs in an earlier document, it goes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.context import scratch_path

ANCHOR = 16
PLACE = np.uint64((1 << 24) - 1)
#: Longer texts are looked through in pieces of so many bytes.
PIECE = 1 << 22
#: Each partition deals with so many shares of the anchors, one after the other.
SHARES = 16
#: Bytes of text that are hashed at once.
CACHED = 1 << 16
#: Strings of one anchor whose places differ by less than this form a block.  A passage's edge then meets few different
#: surroundings, in however many documents it stands.
BLOCK = 7


def suffixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes by their first ``depth`` symbols or more, and how many each shares with the one before."""
    n, ranks, width = len(symbols), [np.unique(symbols, return_inverse=True)[1]], 1
    while width < depth:
        after = np.full(n, -1)
        after[: max(0, n - width)] = ranks[-1][width:]
        ranks.append(np.unique(ranks[-1] * (n + 1) + after + 1, return_inverse=True)[1])
        width *= 2
    order = np.argsort(ranks[-1], kind="stable")
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(max(0, n - 1), np.int64)
    for rank in reversed(ranks):
        width = 1 << (len(ranks) - 1)
        ranks.pop()
        inside = (a + width <= n) & (b + width <= n)
        same = inside & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])
        a, b, shared = a + same * width, b + same * width, shared + same * width
    return order, np.concatenate([[0], shared])[:n]


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Every maximal repeat of at least ``least`` bytes: its length and all its occurrences as ``text, start``.

    A repeat is maximal if its occurrences can't all be extended by the same byte, on either side.
    """
    ends = np.cumsum([len(t) + 1 for t in texts])
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64)
    symbols[ends - 1] = 256 + np.arange(len(texts))  # each text ends with a symbol of its own
    order, shared = suffixes(symbols, max(map(len, texts)))
    before = np.where(order == 0, -1, symbols[order - 1])
    starts = np.append(0, ends)
    alike = np.flatnonzero(shared >= least)
    for run in np.split(alike, np.flatnonzero(np.diff(alike) > 1) + 1) if len(alike) else []:
        stack: list[tuple[int, int]] = []  # shared length and first suffix of each open interval, longest last
        for i, now in zip(range(run[0], run[-1] + 2), [*shared[run].tolist(), 0]):
            first = i - 1
            while stack and stack[-1][0] > now:
                length, first = stack.pop()
                left, at = before[first:i], order[first:i]
                if left[0] < 0 or left[0] > 255 or (left != left[0]).any():
                    text = np.searchsorted(ends, at, side="right")
                    yield length, list(zip(text.tolist(), (at - starts[text]).tolist()))
            if now and (not stack or stack[-1][0] < now):
                stack.append((now, first))


def _hash_spans(words: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the bytes between two places each, from the hashes of the words that cover them."""
    sums = (stop - start).astype(np.uint64)
    for i in range(0, int((stop - start).max()) if len(start) else 0, ANCHOR):
        sums = (sums ^ words[np.minimum(start + i, stop - ANCHOR)]) * np.uint64(0x9E3779B97F4A7C15)
        sums ^= sums >> np.uint64(31)
    return sums


def stretches(texts: list[bytes], least: int, block: int = 0) -> list[np.ndarray]:
    """``text, start, end, anchor, content, sides``: the stretches of strings with one anchor, with hashes of both.

    ``sides`` has 16 bits each for the words before and after the anchor.  A string of three words or more has at least
    one of the two whole, so stretches that agree in neither have no string in common.  For shorter ones both are 0.

    With ``block`` a stretch ends after so many places, counted from the anchor, and in place of the anchor stands the
    hash of what its strings have in common.
    """
    ends = np.cumsum([len(t) for t in texts])
    found, first = [[np.zeros(0, np.int64)] * 6], 0
    while first < len(texts):  # arrays that fit in a processor's cache
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + CACHED, side="right")))
        text, *others = _stretches(texts[first:last], least, block)
        found.append([text + first, *others])
        first = last
    return [np.concatenate(c) for c in zip(*found)]


def _stretches(texts: list[bytes], least: int, block: int) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < least:
        return (np.zeros(0, np.int64),) * 6
    with np.errstate(over="ignore"):
        words, factor, width = data.astype(np.uint64) + np.uint64(1), np.uint64(0x9E3779B97F4A7C15), 1
        while width < ANCHOR:
            words = words[:-width] * factor + words[width:]
            factor, width = factor * factor, 2 * width
        words = (words ^ (words >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        words ^= words >> np.uint64(32)
        lowest, width, span = (words & ~PLACE) | np.arange(len(words), dtype=np.uint64), 1, least - ANCHOR + 1
        while 2 * width <= span:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        if span > width:
            lowest = np.minimum(lowest[: width - span], lowest[span - width :])
        at = (lowest & PLACE).astype(np.int64)
        text = np.searchsorted(ends, np.arange(len(at)), side="right")
        inside = np.arange(len(at)) + least <= ends[text]
        group = (at - np.arange(len(at))) // block if block else np.zeros(len(at), np.int64)
        new = np.flatnonzero(inside & np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (group[1:] != group[:-1])))
        stop = np.minimum(np.append(new[1:], len(at)) - 1 + least, ends[text[new]])
        sums = _hash_spans(words, new, stop)
        core = at[new] - group[new] * block
        anchor = _hash_spans(words, core, core + least - block + 1) if block else words[at[new]]
        before, after = at[new] - ANCHOR, at[new] + ANCHOR
        left = np.where(before >= new, words[np.maximum(before, 0)], sums) >> np.uint64(48)
        right = np.where(after + ANCHOR <= stop, words[np.minimum(after, len(words) - 1)], ~sums) >> np.uint64(48)
        if least < 3 * ANCHOR:
            left, right = np.zeros_like(sums), np.zeros_like(sums)
    start = np.append(0, ends)[text[new]]
    return text[new], new - start, stop - start, anchor.view(np.int64), sums.view(np.int64), (left << np.uint64(16) | right).astype(np.int64)


HASHES = "part int, anchor array<int>, content array<bigint>, doc array<bigint>, tag array<int>, start array<int>, size array<tinyint>, sides array<int>"


def _lists(columns: list[np.ndarray], types: list[pa.DataType], ends: np.ndarray) -> list[pa.Array]:
    return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c.astype(t.to_pandas_dtype()))) for c, t in zip(columns, types)]


def _hashes(docs: list[int], tags: list[int], offsets: list[int], texts: list[bytes], least: int, parts: int) -> pa.RecordBatch:
    """The hashes and places of the stretches of some texts, in one row for each part of the anchors.

    Where one of these texts has a stretch of an earlier one, it is sure to go; such places have part -1 and no hashes.
    """
    text, start, end, anchor, content, sides = stretches(texts, least)
    doc, tag, start, size = np.array(docs, np.int64)[text], np.array(tags, np.int64)[text], start + np.array(offsets, np.int64)[text], end - start
    part = (anchor.view(np.uint64) >> np.uint64(32)).astype(np.int64) % parts
    order = np.lexsort((doc, content))
    first = np.append(True, np.diff(content[order]) != 0)[: len(order)]
    part[order[doc[order] > doc[order[first]][np.cumsum(first) - 1]]] = -1
    order = np.argsort(part, kind="stable")
    part = part[order]
    heads = np.flatnonzero(np.append(True, np.diff(part) != 0)[: len(part)])
    columns = [c[order] for c in (anchor & 0x7FFFFFFF, content, doc, tag, start, size, sides)]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int8(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(part[heads], pa.int32()), *_lists(columns, types, np.append(heads, len(part)))],
                                      ["part", "anchor", "content", "doc", "tag", "start", "size", "sides"])


def _compare(met: pa.Table) -> pa.RecordBatch:
    """Of the stretches in one part: those that an earlier document has, and those that may share strings with others."""
    anchor, content, doc, tag, start, size, sides = (met[c].combine_chunks().flatten().to_numpy() for c in met.column_names[1:])
    if met["part"][0].as_py() < 0:
        known = asked = np.ones(len(doc), bool)
    else:
        order = np.lexsort((doc, content, anchor))
        anchor, content, doc, tag, start, size, sides = (c[order] for c in (anchor, content, doc, tag, start, size, sides))
        heads = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])))
        copies, first = np.diff(np.append(heads, len(doc))), doc[heads]
        known = doc > np.repeat(first, copies)
        several = np.zeros(len(heads), bool)
        for side in (sides >> 16, sides & 0xFFFF):
            key = anchor[heads].astype(np.int64) << 16 | side[heads] & 0xFFFF
            order = np.argsort(key, kind="stable")
            new = np.append(True, np.diff(key[order]) != 0)
            groups = np.flatnonzero(new)
            differ = np.minimum.reduceat(first[order], groups) < np.maximum.reduceat(first[order], groups)
            several[order] |= differ[np.cumsum(new) - 1]
        asked = known | np.repeat(several, copies)
    return pa.RecordBatch.from_arrays([pa.array(c[asked]) for c in (doc, tag, start, size, known)], ["doc", "tag", "start", "size", "known"])


def _by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of sorted batches, so that all rows with one key come in the same table."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        keys = table[key].to_numpy()
        whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if whole:
            yield table.slice(0, whole)
        rest = table.slice(whole)
    if rest:
        yield rest


def shared_stretches(docs: DataFrame, least: int) -> DataFrame:
    """``row, start, size, known``: stretches that an earlier document has (known) or may have in part."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for doc, tag, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]):
                data = text.as_buffer().to_pybytes()
                for i in range(0, max(1, len(data) - least + 1), PIECE):
                    waiting.append((doc, tag, i, data[i : i + PIECE + least - 1]))
                    size += len(waiting[-1][3])
                    if size >= PIECE:
                        yield _hashes(*map(list, zip(*waiting)), least, n * SHARES)
                        waiting, size = [], 0
        if waiting:
            yield _hashes(*map(list, zip(*waiting)), least, n * SHARES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_key(batches, "part"):
            part = table["part"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            yield from (_compare(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]))

    to = F.when(F.col("part") < 0, F.pmod(F.xxhash64(F.col("doc")[0]), F.lit(n))).otherwise(F.col("part") % n).cast("int")
    return (docs.select("doc", "tag", "text").mapInArrow(send, HASHES).repartitionById(n, to).sortWithinPartitions("part")
            .mapInArrow(compare, "doc bigint, tag int, start int, size tinyint, known boolean")
            .select(F.xxhash64("doc", "tag").alias("row"), "start", "size", "known"))


STRETCHES = "anchor bigint, doc bigint, row bigint, size int, starts array<int>, content binary"


def _send(rows: list[int], docs: list[int], offsets: list[int], texts: list[bytes], least: int) -> pa.RecordBatch:
    """The stretches of some texts, one row for each content, with those of its smallest document.

    Where a later one of these documents has the same content, it is sure to go, and only its place is sent.
    """
    text, start, end, anchor, content, _ = stretches(texts, least, BLOCK)
    doc, row = np.array(docs, np.int64)[text], np.array(rows, np.int64)[text]
    order = np.lexsort((start, row, doc, content, anchor))
    text, start, end, anchor, content, doc, row = (c[order] for c in (text, start, end, anchor, content, doc, row))
    other = np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]))[: len(text)]
    first_doc = doc[np.flatnonzero(other)][np.cumsum(other) - 1] if len(text) else doc
    heads = np.flatnonzero(other | np.append(True, row[1:] != row[:-1])[: len(text)])
    kept, size = doc[heads] == first_doc[heads], (end - start)[heads]
    data, begins = np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(t) for t in texts]))
    sent = np.where(kept, size, 0)
    at = np.append(0, np.cumsum(sent))
    taken = data[np.repeat(begins[text[heads]] + start[heads] - at[:-1], sent) + np.arange(at[-1])]
    contents = pa.Array.from_buffers(pa.binary(), len(heads), [pa.py_buffer(np.packbits(kept, bitorder="little").tobytes()), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(taken)])
    starts = pa.ListArray.from_arrays(pa.array(np.append(heads, len(text)), pa.int32()), pa.array(start + np.array(offsets, np.int64)[text], pa.int32()))
    return pa.RecordBatch.from_arrays([pa.array(anchor[heads]), pa.array(doc[heads]), pa.array(row[heads]), pa.array(size, pa.int32()), starts, contents],
                                      ["anchor", "doc", "row", "size", "starts", "content"])


def _meet(met: pa.Table, least: int) -> Iterator[tuple[int, int, int]]:
    """``row, start, end`` of what occurs in an earlier document, of stretches grouped by anchor."""
    groups: dict[int, dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
    for anchor, doc, row, size, starts, content in zip(*(c.to_pylist() for c in met.columns)):
        groups[anchor][content].append((doc, row, starts))
    texts, owners = [], []
    for contents in groups.values():
        for content, owned in contents.items():
            first = min(doc for doc, _, _ in owned)
            yield from ((row, s, s + len(content)) for doc, row, starts in owned if doc > first for s in starts)
            if len(contents) > 1:
                texts.append(content)
                owners.append((first, [(row, s) for doc, row, starts in owned if doc == first for s in starts]))
    for length, found in maximal_repeats(texts, least) if texts else []:
        first = min(owners[text][0] for text, _ in found)
        yield from ((row, s + at, s + at + length) for text, at in found if owners[text][0] > first for row, s in owners[text][1])


def repeated_spans(asked: DataFrame, least: int = 50) -> DataFrame:
    """``row, start, end``: bytes of ``text`` that lie in a string of ``least`` bytes which a smaller ``doc`` has too.

    ``asked`` has ``doc, row, text`` and ``spans``, the stretches of the text to compare, as ``start, size``.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, size = [], 0
            for doc, row, text, spans in zip(batch["doc"].to_pylist(), batch["row"].to_pylist(), batch["text"], batch["spans"]):
                data = text.as_buffer().to_pybytes()
                for start, length in zip(spans.values.field("start").to_pylist(), spans.values.field("size").to_pylist()):
                    waiting.append((row, doc, start, data[start : start + length]))
                    size += length
                    if size >= PIECE:
                        yield _send(*map(list, zip(*waiting)), least)
                        waiting, size = [], 0
            if waiting:
                yield _send(*map(list, zip(*waiting)), least)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*spans) if spans else [[]] * 3)], ["row", "start", "end"])

        for table in _by_key(batches, "anchor"):
            sure = table.filter(pc.is_null(table["content"]))
            if len(sure):
                yield out([(row, s, s + size) for row, size, starts in zip(*(sure[c].to_pylist() for c in ("row", "size", "starts"))) for s in starts])
            yield out(list(_meet(_several(table.filter(pc.is_valid(table["content"]))), least)))

    to = F.when(F.col("content").isNull(), F.xxhash64("row")).otherwise(F.col("anchor"))
    n = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (asked.select("doc", "row", "text", "spans").mapInArrow(send, STRETCHES).repartition(n, to).sortWithinPartitions("anchor")
            .mapInArrow(meet, "row bigint, start bigint, end bigint"))


def _several(table: pa.Table) -> pa.Table:
    """The rows, sorted by anchor, whose anchor another row has too."""
    anchor = table["anchor"].to_numpy()
    same = np.append(False, anchor[1:] == anchor[:-1])[: len(anchor)]
    return table.filter(pa.array(same | np.append(same[1:], False)[: len(anchor)]))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row; ``kept`` is what is left of the text's UTF-8 bytes.

    Removed are all bytes in strings of ``least`` bytes that also occur in a text with a smaller id, as the texts are
    given.  Null and short texts lose nothing, nor do rows without an id.  Rows that repeat an id lose nothing to each other.
    """
    spark, tag = docs.sparkSession, F.hash(text)
    path = scratch_path(spark, "shared-stretches")
    data = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc"), tag.alias("tag"), data.alias("text"))
    shared_stretches(texts.filter(f"doc is not null and octet_length(text) >= {least}"), least).write.parquet(path)
    shared = spark.read.parquet(path)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = texts.select("doc", F.xxhash64("doc", "tag").alias("row"), "text").repartition(n, "row")  # both joins use it
    asked = shared.filter("not known").groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    # rows that repeat another wholly find the same spans
    spans = (repeated_spans(rows.join(asked, F.col("row") == F.col("_row")), least)
             .unionByName(shared.filter("known").selectExpr("row", "cast(start as bigint) start", "cast(start + size as bigint) end")))
    found = spans.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    np.add.at(edges, spans.values.field("start").to_numpy(), 1)
                    np.subtract.at(edges, spans.values.field("end").to_numpy(), 1)
                gone = np.cumsum(edges)[:-1] > 0
                out.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), data[~gone].tobytes()))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch["doc"], *[pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, types)]],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (rows.join(found, F.col("row") == F.col("_row"), "left").select("doc", "text", "spans")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
