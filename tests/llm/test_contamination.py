import hashlib
import random
import re

import pytest

from ridgeline.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, length=10):
    """Every window of every item looked up in every document."""
    windows = {}
    for i, text in items:
        w = words(text)
        size = min(length, len(w))
        for at in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[at:at + size]), set()).add(None if i is None else str(i))
    found = []
    for i, text in docs:
        w, hit, ids = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if tuple(w[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    ids |= windows[tuple(w[at:at + size])]
        found.append((i, len(w), len(hit), sorted(ids - {None})))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_benchmark_items(spark, data_root, folder):
    items, docs = ([(r[0], r["text"]) for r in spark.read.parquet(f"{data_root}/{folder}/{t}.parquet").collect()] for t in ("benchmark", "documents"))
    expected = [(i, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0) for i, n, hit, ids in plain(docs, items)]
    assert any(e[-1] for e in expected)
    assert sorted(map(tuple, contamination.benchmark_contamination(spark, f"{data_root}/{folder}").collect())) == sorted(expected)


@pytest.mark.parametrize(("length", "at_once"), [(10, 200_000), (10, 40), (7, 200_000), (4, 60), (15, 200_000)])
def test_repeated_words_short_items_and_odd_rows(spark, length, at_once):
    rng = random.Random(length)

    def text(n):
        return " ".join(rng.choice(["a", "B", "a", "É", "d-", "x1"]) for _ in range(n))

    items = [(i, text(rng.choice([1, 3, 5, 6, 8, 9, 10, 11, 14, 30]))) for i in range(4, 30)] + [(None, text(12)), (1, None), (2, ""), (3, "..."), (4, "a a a a a a a a a a a a")]
    docs = [(i, text(rng.randrange(60))) for i in range(40)] + [(None, None), (None, "a " * 30), (7, ""), (7, items[5][1]), (7, items[5][1]), (41, "a" * 100_000), (42, "a b " * 3_000)]
    for some in (items, [i for i in items if len(words(i[1])) > 9], []):
        table = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id bigint, text string, gram int, items string")
        found = contamination.shared_passages(table, spark.createDataFrame(some, "item_id int, text string"), length, broadcast_windows=at_once).collect()
        rows = [(r["doc_id"], r["n_words"], len({p for s in r["spans"] for p in range(s["start"], s["start"] + s["length"])}), r["items"]) for r in found]
        assert sorted(map(str, rows)) == sorted(map(str, plain(docs, some, length)))
    assert contamination.shared_passages(table.limit(0), spark.createDataFrame(items, "item_id int, text string")).count() == 0
