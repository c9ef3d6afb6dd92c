import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from ridgeline.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(VOCABULARY)
    t.no_truncation()
    t.no_padding()
    return t


def laid_out(runs):
    bins = defaultdict(list)
    for r in runs:
        for i in range(r.last - r.first + 1):
            bins[r.sequence + i // r.each].append((r.offset + i % r.each * r.length, r.length))
    return bins


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_every_piece_once_without_gaps(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 30, 1024])
    counts = Counter(min(capacity, int(rng.expovariate(3 / capacity)) + 1) for _ in range(rng.choice([0, 5, 300, 5000])))
    bins = laid_out(packing.plan_sequences(dict(counts), capacity))
    assert Counter(n for b in bins.values() for _, n in b) == counts
    for b in bins.values():
        end = 0
        for offset, n in sorted(b):
            assert offset == end
            end += n
        assert end <= capacity
    total = sum(n * c for n, c in counts.items())
    assert len(bins) <= 11 / 9 * -(-total // capacity) + sum(c for n, c in counts.items() if 2 * n > capacity) + 1


def test_ids_equal_the_tokenizers_library(tokenizer, spark, data_root):
    odd = ["", " ", "  ", "a  b", "a ", " a", "a\n b", "a \nb", "a\n\n  b\t", "it's  we'll 'S", "x<|endoftext|> y", " <|endoftext|>", "a <|endoftext|>b",
           " x   y", "日本語 テキスト", "é é", "🙂🙂 ok", "1234 5.6", "a" * 3000, "\n" * 50, "\x1c \x00"]
    texts = odd + [r["text"] or "" for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").limit(300).collect()]
    with open(VOCABULARY, encoding="utf-8") as f:
        tokens = packing.ByteTokens(f.read(), limit=500)
    for t in texts:
        ids = tokenizer.encode(t, add_special_tokens=False).ids
        assert tokens.of(t) == struct.pack(f"<{len(ids)}I", *ids), t[:80]


def test_packed_files(tokenizer, spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
        rows = packing.packed_sequences(spark, f"{data_root}/{folder}").collect()
        pieces, sequences = defaultdict(list), defaultdict(list)
        for r in rows:
            pieces[r["doc_id"]].append(r)
            sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert pieces.keys() == docs.keys()
        for doc, own in pieces.items():
            ids = [*tokenizer.encode(docs[doc], add_special_tokens=False).ids, 2]
            own.sort(key=lambda r: r["piece"])
            assert [r["piece"] for r in own] == list(range(-(-len(ids) // 1024)))
            assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 1024 for r in own[1:])
            assert all(zlib.crc32(struct.pack(f"<{r['length']}I", *ids[r["start"]:r["start"] + r["length"]])) == r["ids_crc32"] for r in own)
        for s in sequences.values():
            ends = [a + n for a, n in sorted(s)]
            assert [a for a, _ in sorted(s)] == [0, *ends[:-1]] and ends[-1] <= 1024
        assert len(sequences) <= 1.01 * sum(r["length"] for r in rows) / 1024 + 2


def test_no_rows_and_repeated_rows(spark):
    with open(VOCABULARY, encoding="utf-8") as f:
        vocabulary = f.read()
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id bigint, text string")
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0
    rows = packing.pack_documents(docs, vocabulary).collect()
    assert sorted((r["length"], r["offset"]) for r in rows) == [(1, 4), (2, 0), (2, 2)]


def test_sequences_hold_the_tokens_of_every_text(tokenizer, spark):
    with open(VOCABULARY, encoding="utf-8") as f:
        vocabulary = f.read()
    texts = {1: "some words to pack", 2: "a longer text that is cut into pieces " * 3, 3: "", 4: None}
    docs = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    sequences, found = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, vocabulary, capacity=10).orderBy("sequence_id", "offset").collect():
        assert r["offset"] == len(sequences[r["sequence_id"]])
        sequences[r["sequence_id"]] += r["ids"]
        found[r["doc_id"]].append((r["piece"], r["ids"]))
    assert max(map(len, sequences.values())) == 10
    for doc, text in texts.items():
        assert [i for _, ids in sorted(found[doc]) for i in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("space", [" ", "\n", "\u3000", " \n\t"])
def test_very_long_white_space(tokenizer, space):
    with open(VOCABULARY, encoding="utf-8") as f:
        tokens = packing.ByteTokens(f.read())
    run = space * (1_200_000 // len(space))
    for text in (f"some{run}words", f"{run}!", f"a b{run}", f"a{run}<|endoftext|>{run}b", f"a{run}\x1c"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert tokens.of(text) == struct.pack(f"<{len(ids)}I", *ids), text[:9]


def fewest_sequences(lengths, capacity):
    """The least number of sequences that hold ``lengths``, by trying every way to place them."""
    best = len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[at]}:
            i = rooms.index(room)
            place(at + 1, rooms[:i] + [room - lengths[at]] + rooms[i + 1 :])
        place(at + 1, [*rooms, capacity - lengths[at]])

    place(0, [])
    return best


def test_sequences_are_as_few_as_a_full_search_finds():
    rng, more = random.Random(3), 0
    for _ in range(300):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(0, 9))), reverse=True)
        sequences = len(laid_out(packing.plan_sequences(dict(Counter(lengths)), 20)))
        extra = sequences - fewest_sequences(lengths, 20)
        assert 0 <= extra <= 1, lengths
        more += extra
    assert more <= 15


def test_any_number_of_slices_gives_whole_sequences(spark, monkeypatch):
    with open(VOCABULARY, encoding="utf-8") as f:
        vocabulary = f.read()
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('word ', cast(id % 7 as int)) as text")
    found = []
    for tokens in (packing.SLICE_TOKENS, 50):
        monkeypatch.setattr(packing, "SLICE_TOKENS", tokens)
        rows = packing.pack_documents(docs, vocabulary, capacity=16).collect()
        ends = defaultdict(int)
        for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
            assert r["offset"] == ends[r["sequence_id"]]
            ends[r["sequence_id"]] += r["length"]
        assert max(ends.values()) <= 16 and len({r["doc_id"] for r in rows}) == 300
        found.append(len(ends))
    assert found[0] == found[1]
