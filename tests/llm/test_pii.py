"""All addresses and numbers here are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from ridgeline.llm import pii
from ridgeline.operators import samples

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
ODD = ["", "a@b.c@d.e @f.g x@@y.z", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255", "4111 1111-1111 1111", "4111111111111112", "+1 (614) 555-8001 12 3", "++12345678901+1234567890",
       "é" * 10 + "x@y.z", "7" * 3000, "a" * 5000 + "@", "1" * 5000 + ".1.1.1", "+1" + "(" * 3000, "q.r@s-t.u."]


def plain_spans(text):
    found = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1]))
            if (kind == "email" or kind == "ip" and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and doubled % 10 == 0 or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((*m.span(), k))
    return sorted(found, key=lambda s: (s[0], s[2]))


@pytest.mark.parametrize("text", ODD)
def test_rules_equal_plain_patterns(text):
    assert pii.rule_spans(text) == plain_spans(text)


def test_gradient_equals_differences():
    rng = np.random.default_rng(0)
    tagger = pii.Tagger(3)
    tagger.p = {k: v.astype(float) for k, v in tagger.p.items()}
    x, y = rng.integers(0, pii.CLASSES, (9, 4)), rng.integers(0, 5, (9, 4))
    for name, slope in tagger.gradient(x, y)[1].items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value, found = tagger.p[name][at], []
        for step in (1e-4, -1e-4):
            tagger.p[name][at] = value + step
            found.append(tagger.gradient(x, y)[0])
        tagger.p[name][at] = value
        assert abs((found[0] - found[1]) / 2e-4 - slope[at]) < 1e-5


def plain_labels(tagger, text):
    """The best labels of a whole text by a search through all its places, with label 0 before and after it."""
    move, best, came = tagger.p["move"], None, []
    for scores in tagger.scores(pii.classes(text)[:, None])[:, :, 0] if text else []:
        paths = np.array([np.full(5, -1e9)] * 5) if best is None else best[:, None] + move
        paths[0] = move[0] if best is None else paths[0]
        came.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + scores
    labels = [] if best is None else [int((best + move[:, 0]).argmax())]
    for back in came[:0:-1]:
        labels.append(int(back[labels[-1]]))
    return labels[::-1]


def test_whole_texts_are_decoded_from_windows():
    texts = ["a1@." * 40, "", "x", "+1 (5) " * 100, "plain words and 12 " * 9]
    for seed in range(4):
        tagger = pii.Tagger(4, seed=seed)
        tagger.p["move"] = np.random.default_rng(seed).normal(0, 0.1, (5, 5)).astype(np.float32)
        tagger.p["bias"][0] = seed
        for text in texts:  # alone, as windows of one batch are padded to the same length
            assert pii.label_texts(tagger, [text], size=1000)[0].tolist() == plain_labels(tagger, text)
        parts = pii.label_texts(tagger, texts, size=64, overlap=48, at_once=3)
        assert np.mean(np.concatenate(parts) == np.concatenate([plain_labels(tagger, t) for t in texts])) > 0.9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_and_mask_on_files(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = pii.personal_data(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(texts)
    added = 0
    for r in rows:
        base = plain_spans(texts[r["doc_id"]] or "")
        line = [f"{pii.KINDS[k]}:{a}:{b}" for a, b, k in base]
        assert r["base_sha256"] == hashlib.sha256(",".join(line).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in pii.KINDS] == [sum(s[2] == i for s in base) for i in range(4)]
        spans = r["spans"].split(",") if r["spans"] else []
        assert set(line) <= set(spans)
        added += len(spans) - len(line)
    assert added <= 0.1 * sum(len(plain_spans(t or "")) for t in texts.values())
    masked = pii.mask(docs)
    assert masked.columns == docs.columns
    for r in masked.collect():
        assert (r["text"] is None) == (texts[r["doc_id"]] is None)
        assert not plain_spans(r["text"] or "")


def test_numbers_of_texts_not_trained_on(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").filter("text is not null")
    tagger = pii.train_tagger(docs.filter("doc_id % 4 > 0"))
    texts = [r["text"] for r in docs.filter("doc_id % 4 = 0 and text rlike '[0-9@]'").collect()]
    hits = [(labels[a:b] == k + 1).mean() > 0.8 for t, labels in zip(texts, pii.label_texts(tagger, texts)) for a, b, k in pii.rule_spans(t)]
    assert len(hits) > 50 and np.mean(hits) > 0.9
    # the same numbers written in ways that the rules don't know
    rng = np.random.default_rng(1)
    other = [pii.rewritten(t, pii.rule_spans(t), rng) for t in texts]
    found = [any(a <= start and end <= b for a, b, _ in spans) for (_, own), (_, spans) in zip(other, pii.all_spans(tagger, [t for t, _ in other])) for start, end, _ in own]
    assert np.mean(found) > 0.9
    # made-up sentences with numbers that are no personal data
    clean = ["on 2026-03-01 at 10:15:30 we sold 1,250 units for $12,500.99", "see section 4.2.1, pages 120-135 (2019)", "version 10.4 of 3 May 2021, order 48213"]
    assert all(spans == [] for _, spans in pii.all_spans(tagger, clean))


def test_no_rows_and_no_numbers(spark):
    docs = spark.createDataFrame([(1, None, "s"), (1, "words", "s")], "doc_id bigint, text string, spans string")
    assert pii.find_personal_data(docs.limit(0)).count() == 0
    assert [r["spans"] for r in pii.find_personal_data(docs).collect()] == [[], []]
    assert pii.mask(docs).collect() == docs.collect()


def test_samples_are_bounded_for_any_number_of_tasks(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id")).repartition(60)
    assert 60 < len(samples.take_sample(rows, 40_000, 100, "doc_id")) <= 100
    assert len(samples.take_sample(rows.filter("doc_id < 50"), 50, 100, "doc_id")) == 50
    assert len(samples.take_sample(spark.range(5_000).select(F.lit(1).alias("doc_id")), 5_000, 100, "doc_id")) <= 100
