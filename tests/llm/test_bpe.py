import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridgeline.llm import bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " ", "  ", "it's WE'LL they'D", "x<|endoftext|>y <|STARTOFTEXT|>", "<|startoftext|><|endoftext|>", "ΟΔΟΣ ΣΑΣ", "İstanbul", "é ́a",
       "日本語　テキスト", "🙂🙂ok🙂", "1234 5.6 ½ ٣", "a\x1cb\x85c d", "A" * 3000, "ab" * 900, "!?" * 500, "a\x00b", "ẞ ǅ ﬁ", "གྷ Å"]


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(VOCABULARY)
    t.no_truncation()
    t.no_padding()
    return t


def plain_merge(ids, ranks):
    while True:
        pairs = [(ranks[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in ranks]
        if not pairs:
            return ids
        (_, new), i = min(pairs)
        ids = [*ids[:i], new, *ids[i + 2:]]


def test_merges_equal_a_plain_search_for_the_lowest_rank():
    letters = "abcd"
    rng = random.Random(1)
    vocabulary, merges = {c: i for i, c in enumerate(letters)}, []
    while len(merges) < 60:
        a, b = rng.choice(list(vocabulary)), rng.choice(list(vocabulary))
        if a + b not in vocabulary:
            merges.append((a, b))
            vocabulary[a + b] = len(vocabulary)
    ranks = {(vocabulary[a], vocabulary[b]): (i, vocabulary[a + b]) for i, (a, b) in enumerate(merges)}
    words = [[rng.randrange(4) for _ in range(n)] for n in [*range(1, 40)] * 8 + [300]]
    assert bpe.merge_words(words, bpe.MergeTable(vocabulary, merges)) == [plain_merge(w, ranks) for w in words]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", None])
def test_equals_the_tokenizers_library(tokenizer, spark, data_root, folder):
    docs = (spark.read.parquet(f"{data_root}/{folder}/documents.parquet") if folder
            else spark.createDataFrame([*enumerate(ODD), (None, None), (0, "")], "doc_id bigint, text string"))
    rows = bpe.document_tokens(spark, f"{data_root}/{folder}").collect() if folder else bpe.with_digests(bpe.encode_texts(docs, open(VOCABULARY, encoding="utf-8").read())).collect()
    expected = []
    for r in docs.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((r["doc_id"], len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    wrong = [(a, b) for a, b in zip(sorted(map(tuple, rows), key=str), sorted(expected, key=str)) if a != b]
    assert len(rows) == len(expected) and not wrong, wrong[:3]


def test_ids_and_decoded_texts_are_returned(tokenizer, spark):
    with open(VOCABULARY, encoding="utf-8") as f:
        vocabulary = f.read()
    docs = spark.createDataFrame([*enumerate(ODD), (-1, None)], "doc_id bigint, text string")
    rows = bpe.encode_texts(docs, vocabulary).withColumn("again", bpe.decode_ids(F.col("ids"), vocabulary)).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        ids = tokenizer.encode(ODD[r["doc_id"]] if r["doc_id"] >= 0 else "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == r["again"] == tokenizer.decode(ids, skip_special_tokens=False)
    given = spark.createDataFrame([([320, 10**6],), ([],), (None,)], "ids array<int>")
    assert [r[0] for r in given.select(bpe.decode_ids(F.col("ids"), vocabulary)).collect()] == [tokenizer.decode([320, 10**6]), "", None]
