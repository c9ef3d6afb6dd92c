import zlib

import numpy as np
import pytest

from ridgeline.llm import quality


def test_held_out_documents_are_ranked_right(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality.document_quality(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for r in rows)
    assert all(r["predicted"] == int(r["score"] >= 0.5) for r in rows)
    good = np.array([r["score"] for r in rows if r["held_out"] and labels.get(r["doc_id"]) == 1])
    bad = np.array([r["score"] for r in rows if r["held_out"] and labels.get(r["doc_id"]) == 0])
    assert (good[:, None] > bad[None]).mean() > 0.99
    assert (good >= 0.5).mean() > 0.98 and (bad < 0.5).mean() > 0.95


def test_odd_rows_and_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(1, None, 2.0), (2, "", 3.0), (None, "a b", None), (3, "word " * 50_000, 1.0), (3, "a", 1.0)],
                                 "doc_id bigint, text string, score double")
    for rows in ([], [(1, 1), (3, 1)], [(1, None), (None, 0), (3, 7)]):
        labels = spark.createDataFrame(rows, "doc_id bigint, quality int")
        found = quality.score_quality(docs, labels).collect()
        assert len(found) == 5 and all(r["score"] == 0.5 for r in found)
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_every_labelled_row_counts(spark):
    """The cut leaves exactly the bad rows' share of all 30,000 rows below, and repeating all rows changes nothing."""
    rng = np.random.default_rng(5)
    good = rng.random(30_000) < 0.7
    x = rng.normal(size=(len(good), len(quality.FEATURES))) + good[:, None] * 0.5
    rows = spark.createDataFrame([(i, i, x[i].tolist(), bool(good[i])) for i in range(len(good))],
                                 "doc_id bigint, of bigint, features array<double>, good boolean")
    model = quality.fit_ranking(quality.training_blocks(rows))
    assert (model.score(x) < 0.5).sum() == (~good).sum()
    twice = quality.fit_ranking(quality.training_blocks(rows.unionByName(rows)))
    assert np.allclose(twice.weights, model.weights) and np.isclose(twice.cut, model.cut)


@pytest.mark.parametrize("text", [None, "", "   ", "É", "a a a"])
def test_features_are_finite(text):
    assert np.isfinite(quality.features(text)).all() and len(quality.features(text)) == len(quality.FEATURES)
