"""Model fits over sessions and paragraphs, trained with Spark MLlib's distributed estimators.

* ``submit_propensity`` -- logistic regression of "the session sends a contact form" on the events before
  the first form, trained on the earlier sessions (by first event time) and applied to all sessions.
* ``topic_clusters`` -- k-means over L2-normalised TF-IDF vectors of the prose tokens of each
  paragraph, with the most telling words of each cluster as its label.

Features per session are array expressions evaluated inside each session row (no shuffle); the
estimators aggregate gradients and centres across partitions, and only model parameters (a few
dozen coefficients, ``k`` centres) reach the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.tokens import tokens
from ridgeline.operators.clicklog import ACTIONS, SUBTYPES
from ridgeline.operators.sessions import SUBMIT_ACTIONS


def _is_label_event(e):
    return e["event_type"].isin(*SUBMIT_ACTIONS) & (e["event_subtype"] == "CONTACT_FORM")


def session_features(sessions: DataFrame) -> DataFrame:
    """``key, first_time, label`` and numeric feature columns ``f_*`` of delivered sessions."""
    ev = F.col("events")
    # Only what precedes the first contact form: later events would give the answer away.
    first = F.array_position(F.transform(ev, lambda e: F.coalesce(_is_label_event(e), F.lit(False))), True)
    other = F.when(first > 0, F.slice(ev, F.lit(1), (first - 1).cast("int"))).otherwise(ev)
    def count_where(field, value):
        return F.size(F.filter(other, lambda e: e[field] == value)).cast("double")

    cols = [count_where("event_type", t).alias(f"f_type_{t.lower()}") for t in ACTIONS]
    cols += [count_where("event_subtype", s).alias(f"f_sub_{s.lower()}") for s in SUBTYPES]
    cols += [F.size(other).cast("double").alias("f_events"),
             F.size(F.array_distinct(F.transform(other, lambda e: e["vin"]))).cast("double").alias("f_vins"),
             F.size(F.array_distinct(F.transform(other, lambda e: e["make"]))).cast("double").alias("f_makes")]
    label = F.coalesce(F.exists(ev, _is_label_event), F.lit(False))
    first_time = F.array_min(F.transform(ev, lambda e: e["event_time"].cast("string").try_cast("timestamp_ntz")))
    return sessions.select("key", first_time.alias("first_time"), label.cast("double").alias("label"), *cols)


def submit_propensity(sessions: DataFrame, train_fraction: float = 0.8, reg: float = 0.01) -> DataFrame:
    """``key, first_time, in_training, label, score`` for every session.

    Sessions whose first event time is below the ``train_fraction`` quantile of first times train the
    model; every session is scored with the probability of a contact-form submission.
    """
    feats = session_features(sessions)
    feature_cols = [c for c in feats.columns if c.startswith("f_")]
    moment = F.col("first_time").cast("timestamp").cast("double")
    cutoff = feats.select(F.percentile_approx(moment, train_fraction, 10000)).first()[0]
    flagged = feats.withColumn("in_training", F.coalesce(moment < F.lit(cutoff), F.lit(False))
                               if cutoff is not None else F.lit(False))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100,
                           standardization=True),
    ])
    model = pipeline.fit(flagged.filter("in_training"))
    scored = model.transform(flagged)
    return scored.select("key", "first_time", "in_training", F.col("label").cast("boolean").alias("label"),
                         vector_to_array("probability")[1].alias("score"))


def topic_clusters(paragraphs: DataFrame, k: int = 8, seed: int = 42, top_terms: int = 5, buckets: int = 1 << 18) -> DataFrame:
    """``para_id, source, topic, topic_terms`` for every paragraph (empty ones included).

    Every word counts, however rare: words are hashed to ``buckets`` features, so no vocabulary is collected.  A topic's
    terms are the words with most occurrences in it times the log of how few paragraphs have them.
    """
    words = paragraphs.select("para_id", "source", tokens("value", "prose").alias("words"))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=buckets),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
        KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed, maxIter=30),
    ])
    found = pipeline.fit(words).transform(words).select("para_id", "source", F.col("topic").cast("int").alias("topic"), "words")
    return found.drop("words").join(F.broadcast(topic_terms(found, top_terms)), "topic", "left").select(
        "para_id", "source", "topic", F.coalesce("topic_terms", F.array().cast("array<string>")).alias("topic_terms"))


def topic_terms(found: DataFrame, most: int) -> DataFrame:
    """``topic, topic_terms`` from rows with ``topic`` and ``words``: the ``most`` telling words of each topic, best first."""
    counts = found.select("topic", "para_id", F.explode("words").alias("word")).groupBy("topic", "para_id", "word").agg(F.count(F.lit(1)).alias("n"))
    by_topic = counts.groupBy("topic", "word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("paragraphs"))
    holding = by_topic.groupBy("word").agg(F.sum("paragraphs").alias("holding"))
    total = found.agg(F.count(F.lit(1)).alias("total"))
    score = F.col("n") * F.log((F.col("total") + 1) / (F.col("holding") + 1))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("score"), "word"))
    best = by_topic.join(holding, "word").join(F.broadcast(total)).withColumn("score", score).filter("score > 0").withColumn("rank", rank).filter(F.col("rank") <= most)
    return best.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda x: x["word"]).alias("topic_terms"))
