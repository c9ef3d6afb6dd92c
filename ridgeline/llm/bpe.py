"""Byte-pair encoding by a segment tree over the ranks of adjacent pairs.

The root of a word's tree names its leftmost pair of lowest rank.  That pair is merged, the pairs on either side
get new ranks, and only the nodes above them are renewed; this goes on until no pair has a rank.  Many words are
merged at once: each step takes one merge from every word that has one left, with numpy working across the words.
Words repeat, so each task remembers the tokens of what it has seen between two spaces.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"\t\n\x0b\x0c\r\x20\x85\p{Z}"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """Rank and result of each pair of tokens that the vocabulary merges."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.size = max(vocabulary.values()) + 1
        pairs = [(vocabulary[a] * self.size + vocabulary[b], vocabulary[a + b]) for a, b in merges]
        keys = np.array([k for k, _ in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.ranks], np.array([m for _, m in pairs], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; NONE where it doesn't merge or either side is missing (-1)."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NONE)


def merge_words(words: list[list[int]], table: MergeTable) -> list[list[int]]:
    """The tokens that remain of each word once no pair can be merged."""
    merged: list[list[int]] = [[]] * len(words)
    by_size: dict[int, list[int]] = {}
    for i, w in enumerate(words):
        by_size.setdefault(max(1, (len(w) - 1).bit_length()), []).append(i)
    for depth, rows in by_size.items():
        most = max(1, (1 << 20) >> depth)  # words at once, so that the trees stay small
        for i in range(0, len(rows), most):
            for row, ids in zip(rows[i : i + most], _merge([words[r] for r in rows[i : i + most]], 1 << depth, table)):
                merged[row] = ids
    return merged


def _merge(words: list[list[int]], width: int, table: MergeTable) -> Iterator[list[int]]:
    """Merge words of at most ``width`` tokens.  Node 1 of a tree is its root, node ``width + i`` the pair at place i."""
    tokens = np.full((len(words), width + 1), -1, np.int64)
    for row, w in zip(tokens, words):
        row[: len(w)] = w
    after = np.tile(np.arange(1, width + 2), (len(words), 1))
    before = np.tile(np.arange(-1, width), (len(words), 1))
    tree = np.full((len(words), 2 * width), NONE)
    # rank and place in one number: the smallest is the leftmost pair of lowest rank
    place = np.arange(width)
    ranks = table.rank(tokens[:, :-1], tokens[:, 1:])
    tree[:, width:] = np.where(ranks == NONE, NONE, ranks * width + place)
    for level in (1 << d for d in reversed(range(width.bit_length() - 1))):
        tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])

    def renew(rows: np.ndarray, at: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Rank the pairs at one place of each row anew, and the nodes above them."""
        found, node = table.rank(left, right), at + width
        tree[rows, node] = np.where(found == NONE, NONE, found * width + at)
        for _ in range(width.bit_length() - 1):
            node = node // 2
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    rows = np.flatnonzero(tree[:, 1] != NONE)
    while len(rows):
        rank, left = np.divmod(tree[rows, 1], width)
        right = after[rows, left]
        follows, previous = after[rows, right], before[rows, left]
        tokens[rows, left], tokens[rows, right] = table.merged[rank], -1
        after[rows, left] = follows
        inside = follows <= width
        before[rows[inside], follows[inside]] = left[inside]
        next_token = np.where(inside, tokens[rows, np.minimum(follows, width)], -1)
        previous_token = np.where(previous >= 0, tokens[rows, previous], -1)
        renew(rows, left, tokens[rows, left], next_token)
        renew(rows, right, np.full(len(rows), -1), next_token)
        has = previous >= 0
        renew(rows[has], previous[has], previous_token[has], tokens[rows, left][has])
        rows = rows[tree[rows, 1] != NONE]
    return (row[row >= 0].tolist() for row in tokens)


def token_names(read: dict) -> dict[int, str]:
    """The string of each token id of a vocabulary file."""
    return {i: t for t, i in [*read["model"]["vocab"].items(), *((t["content"], t["id"]) for t in read["added_tokens"])]}


class WordTokens:
    """The token ids, as 32-bit numbers, and token strings of each part of a text between two spaces, every one with a space before it."""

    def __init__(self, vocabulary: str, limit: int = 1_500_000):
        read = json.loads(vocabulary)
        self.vocabulary, self.special = read["model"]["vocab"], {t["content"]: t["id"] for t in read["added_tokens"]}
        self.names = {i: f" {t}" for i, t in token_names(read).items()}.__getitem__
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.end, self.letters = read["model"]["end_of_word_suffix"] or "", byte_letters()
        self.table = MergeTable(self.vocabulary, (m if isinstance(m, list) else m.split(" ") for m in read["model"]["merges"]))
        self.limit, self.ids, self.strings = limit, {}, {}

    def start(self, word: str) -> list[int]:
        letters = [self.letters[b] for b in word.encode()]
        letters[-1] += self.end
        return [self.vocabulary[c] for c in letters]

    def pieces(self, part: str) -> list[str]:
        """The special tokens and words of a part, in order."""
        cut = self.cuts.split(part) if self.cuts and "<" in part else [part]
        return [x for text in cut for x in ([text] if text in self.special else WORDS.findall(
            unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()))]

    def learn(self, parts: set[str]) -> None:
        """Encode the parts that are not known yet, all their words together."""
        new = parts - self.ids.keys()
        if len(self.ids) + len(new) > self.limit:
            self.ids.clear()
            self.strings.clear()
            new = parts
        found = {part: self.pieces(part) for part in new}
        words = list({x for pieces in found.values() for x in pieces} - self.special.keys())
        of = {x: [i] for x, i in self.special.items()} | dict(zip(words, merge_words([self.start(w) for w in words], self.table)))
        for part, pieces in found.items():
            ids = of[pieces[0]] if len(pieces) == 1 else [i for x in pieces for i in of[x]]
            self.ids[part] = array("i", ids).tobytes()
            self.strings[part] = "".join(map(self.names, ids))


def encode_texts(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` of every row: the token ids of its text, and the text that they decode to.

    ``vocabulary`` is the JSON text of a lower-casing tokenizer with word ends, whose decoder joins tokens with
    spaces.  Null texts count as empty and have no tokens; repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(vocabulary)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                texts = [(t or "").split(" ") for t in batch[1][i : i + 1000].to_pylist()]
                tokens.learn(set().union(*texts))
                ids = [b"".join(map(tokens.ids.__getitem__, parts)) for parts in texts]
                strings = ["".join(map(tokens.strings.__getitem__, parts))[1:] for parts in texts]
                bounds = np.cumsum([0, *(len(x) // 4 for x in ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch[0][i : i + 1000], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))),
                     pa.array(strings, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text).mapInArrow(
        run, "doc_id bigint, ids array<int>, decoded string")


def decode_ids(ids: Column, vocabulary: str) -> Column:
    """The text of a list of token ids, with a space between tokens; ids that the vocabulary lacks are left out, null stays null."""
    names = token_names(json.loads(vocabulary))

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return lists.map(lambda x: None if x is None else " ".join([names[i] for i in x if i in names]))

    return decode(ids)


def with_digests(encoded: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of the ids, written with spaces between them, and of the decoded text."""
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all documents; ``tokenizers`` is the folder of the vocabulary files."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    return with_digests(encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary))
