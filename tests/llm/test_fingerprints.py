import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ridgeline.llm import fingerprints as fp


def edited_texts(docs):
    """The edited text of each (id, text), by walking the sorted list."""
    docs = sorted(((i, t or "") for i, t in docs), reverse=True)
    for (i, t), (_, after) in zip(docs, docs[1:] + docs[:1]):
        half = len(t) // 2
        yield i, t, t[:len(t) - half] + after[:half], after


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_on_files(spark, data_root, folder):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()]
    rows = {r["doc_id"]: r for r in fp.edited_fingerprints(spark, f"{data_root}/{folder}").collect()}
    assert len(rows) == len(docs)
    close, far = [], []
    for i, text, edited, after in edited_texts(docs):
        r = rows[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r["near_next"] <= 1 and (r["near_edited"] == 1) == (text == edited) and (r["near_next"] == 1) == (text == after)
        if text.count("\n") > 20:
            close.append(r["near_edited"])
            far.append(r["near_next"])
    assert sum(close) / len(close) > 0.35 > 0.2 > sum(far) / len(far)
    texts = {t or "" for _, t in docs}
    assert len({r["fingerprint"] for r in rows.values()}) == len(texts)


def test_sums_ignore_order_and_follow_edits(spark):
    rows = spark.createDataFrame([("a\nb\nc", "c\na\nb", "a\nb\nc\nd\nd", "d\nd")], "a string, moved string, more string, new string")
    v = {c: fp.fingerprint(F.col(c)) for c in rows.columns}
    assert rows.select(v["a"] == v["moved"], v["a"] == v["more"], fp.with_added(v["a"], v["new"]) == v["more"],
                       fp.with_removed(v["more"], v["new"]) == v["a"]).first()[:] == (True, False, True, True)


def test_likeness_estimates_the_shared_paragraphs(spark):
    texts = ["\n".join(f"line {j}" for j in range(i, i + 200)) for i in (0, 50, 100, 200)] + ["\n".join(map(str, range(200_000)))]
    rows = spark.createDataFrame([(texts[0], t) for t in texts], "a string, b string")
    vectors = rows.select(fp.fingerprint(F.col("a")).alias("a"), fp.fingerprint(F.col("b")).alias("b")).checkpoint()
    found = [r[0] for r in vectors.select(fp.likeness(F.col("a"), F.col("b"))).collect()]
    assert found[0] == 1 and all(abs(x - y) < 0.2 for x, y in zip(found, (1, 0.75, 0.5, 0, 0)))


@pytest.mark.parametrize("blocks", [1, 2, 5, 64])
def test_every_block_size_finds_the_next_row(spark, blocks):
    rows = spark.createDataFrame([(i * i, str(i)) for i in range(40)], "id bigint, v string")
    found = {r["id"]: r["next_v"] for r in fp.with_next(rows, "id", ["v"], blocks).collect()}
    assert found == {i * i: str((i - 1) % 40) for i in range(40)}


def test_one_no_and_odd_rows(spark):
    docs = spark.createDataFrame([(7, "abcd", "x")], "doc_id bigint, text string, vector string")
    assert fp.edit_report(docs).first()["edited_sha256"] == hashlib.sha256(b"abab").hexdigest()
    assert fp.edit_report(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a"), (1, None), (1, None), (2, "b" * 100_000)], "doc_id bigint, text string")
    assert fp.edit_report(odd).count() == 4


def test_likeness_of_texts_that_differ_by_very_many_paragraphs(spark):
    rng, n = random.Random(1), 80_000

    def vector(sums, count):
        places = [s % fp.MODULUS for s in sums]
        return [count, *(sum(p << fp.STEP * i for i, p in enumerate(places[w::fp.WORDS])) for w in range(fp.WORDS))]

    # made-up sums of n random entries, as n paragraphs would give them
    half, other = ([round(rng.gauss(fp.ENTRY_MEAN * n, (fp.ENTRY_VARIANCE * n) ** 0.5)) for _ in range(fp.WORDS * fp.PLACES)] for _ in range(2))
    rows = spark.createDataFrame([(vector([a + b for a, b in zip(half, other)], 2 * n), vector(half, n))], "a array<bigint>, b array<bigint>")
    there, back = rows.select(fp.likeness(F.col("a"), F.col("b")), fp.likeness(F.col("b"), F.col("a"))).first()
    assert abs(there - 2 / 3) < 0.15 and abs(back - 2 / 3) < 0.15
