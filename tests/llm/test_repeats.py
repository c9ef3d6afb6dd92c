import hashlib
import random

import pytest

from ridgeline.llm import repeats


def plain_repeats(texts, least):
    """All maximal repeats, by looking at every pair of places."""
    found = {}
    for length in range(least, max(map(len, texts)) + 1):
        places = {}
        for i, t in enumerate(texts):
            for at in range(len(t) - length + 1):
                places.setdefault(t[at:at + length], []).append((i, at))
        for word, at in places.items():
            left = {texts[i][a - 1:a] if a else ("edge", i) for i, a in at}
            right = {texts[i][a + length:a + length + 1] or ("edge", i) for i, a in at}
            if len(at) > 1 and len(left) > 1 and len(right) > 1:
                found[word] = sorted(at)
    return found


@pytest.mark.parametrize("seed", range(25))
def test_maximal_repeats_equal_a_plain_search(seed):
    rng = random.Random(seed)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(1, 25))) for _ in range(rng.randrange(1, 7))]
    texts += texts[:1]
    least = rng.choice([1, 2, 4])
    found = {texts[at[0][0]][at[0][1]:at[0][1] + n]: sorted(at) for n, at in repeats.maximal_repeats(texts, least)}
    assert found == plain_repeats(texts, least)


def plain_removal(docs, least=50):
    first = {}
    for i, data in sorted(docs.items()):
        for at in range(len(data) - least + 1):
            first.setdefault(data[at:at + least], i)
    for i, data in docs.items():
        gone = bytearray(len(data))
        for at in range(len(data) - least + 1):
            if first[data[at:at + least]] < i:
                gone[at:at + least] = b"\1" * least
        kept = bytes(b for b, g in zip(data, gone) if not g)
        yield i, len(data), sum(gone), sum(g and not b for b, g in zip(b"\0" + gone, gone)), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_on_files(spark, data_root, folder):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    rows = sorted(map(tuple, repeats.repeated_passages(spark, f"{data_root}/{folder}").collect()))
    assert rows == sorted(plain_removal(texts))


def test_made_texts_in_small_pieces(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 300)
    rng = random.Random(5)
    parts = ["".join(rng.choices("abc ", k=n)) for n in (49, 50, 51, 70, 120, 300)] + ["x" * 200, "an. " * 60, "é" * 30]
    texts = ["".join(rng.choices(parts, k=rng.randrange(4))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(4)
    found = repeats.without_repeats(docs).collect()
    rows = [(*r[:4], hashlib.sha256(r["kept"]).hexdigest()) for r in found]
    assert sorted(rows) == sorted(plain_removal({i: t.encode() for i, t in enumerate(texts)}))


def test_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "y" * 60), (2, "y" * 60), (2, "y" * 60), (3, "y" * 60), (4, None)], "doc_id bigint, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in repeats.without_repeats(docs).collect()) == [(0, 0), (2, 0), (2, 0), (3, 60), (4, 0)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0
