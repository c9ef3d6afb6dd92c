"""Model jobs: contact-form propensity of sessions and topic clusters of paragraphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.operators.models import submit_propensity, topic_clusters
from ridgeline.plans.sessions import load_sessions
from ridgeline.sources.tables import read_table


def submit_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered session: probability of sending a contact form, learned from earlier sessions."""
    return submit_propensity(load_sessions(spark, data_dir, ("event_type", "event_subtype", "event_time", "vin", "make")))


def paragraph_topic_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Per paragraph: its k-means topic over TF-IDF word frequencies and the topic's leading words."""
    return topic_clusters(read_table(spark, data_dir, "paragraphs"), k=k)
