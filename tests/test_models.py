"""Model jobs: held-out quality of the propensity model and stability of the topic clusters."""

from pyspark.sql import functions as F

from ridgeline.operators.models import topic_clusters
from ridgeline.plans import models


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_propensity_beats_chance_on_later_sessions(spark, sf):
    scored = models.submit_propensity_model(spark, sf)
    rows = scored.collect()
    assert len(rows) == spark.read.parquet(f"{sf}/session_file.parquet").count()
    held_out = [(r["score"], r["label"]) for r in rows if not r["in_training"]]
    assert held_out and any(y for _, y in held_out) and not all(y for _, y in held_out)
    assert _auc(held_out) > 0.6
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)


def test_topic_clusters_cover_every_paragraph_once(spark, sf):
    out = models.paragraph_topic_clusters(spark, sf, k=6)
    n = spark.read.parquet(f"{sf}/paragraphs.parquet").count()
    assert out.count() == n and out.select("para_id").distinct().count() == n
    topics = {r[0] for r in out.select("topic").distinct().collect()}
    assert topics <= set(range(6)) and len(topics) > 1
    again = models.paragraph_topic_clusters(spark, sf, k=6)
    assert out.join(again.withColumnRenamed("topic", "t2"), ["para_id"]).filter(F.col("topic") != F.col("t2")).count() == 0


def test_words_of_a_single_paragraph_count(spark):
    # made-up paragraphs: two topics whose words each occur in one paragraph only, besides a word that all share
    rows = [(i, "a", "and " + " ".join(f"rare{i}" for _ in range(9))) for i in range(2)]
    found = {r["para_id"]: r for r in topic_clusters(spark.createDataFrame(rows, "para_id bigint, source string, value string"), k=2).collect()}
    assert found[0]["topic"] != found[1]["topic"]
    assert [found[i]["topic_terms"] for i in range(2)] == [["rare0"], ["rare1"]]
