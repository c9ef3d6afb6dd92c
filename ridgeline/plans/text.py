"""Word jobs over the prose corpus (all paragraph files read as one input)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.context import scratch_path
from ridgeline.operators import text as T
from ridgeline.operators.positions import number_within_groups
from ridgeline.sources.sinks import write_key_value_text, write_record_text, write_tuple_text
from ridgeline.sources.tables import read_table


def load_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "paragraphs")


def word_count_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Occurrences of every whitespace token; writes ``word<TAB>count`` lines (fails if the folder exists)."""
    counts = T.word_count(load_paragraphs(spark, data_dir), "whitespace").checkpoint(eager=True)
    write_key_value_text(counts, "word", ["count"], output_dir or scratch_path(spark, "word_count"))
    return counts


def sorted_word_count_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word counts in ascending word order with their 1-based ``rank``; writes ``(word,count)`` lines
    globally ordered across the output files."""
    counts = T.word_count(load_paragraphs(spark, data_dir), "whitespace")
    ranked = number_within_groups(counts, [], ["word"], "_pos")
    ranked = ranked.select("word", "count", (F.col("_pos") + 1).cast("bigint").alias("rank")).checkpoint(eager=True)
    write_tuple_text(ranked, F.col("word"), F.col("count"), output_dir or scratch_path(spark, "sorted_word_count"),
                     order=[F.col("word")])
    return ranked.orderBy("word")


def corpus_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, tokens emitted and distinct words of the word-count job."""
    return T.corpus_counts(load_paragraphs(spark, data_dir), "whitespace")


def word_stats_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per prose word: paragraphs containing it, mean and population variance of its count there.

    Writes ``word<TAB>paragraph_count,mean,variance`` lines.
    """
    stats = T.word_moments(load_paragraphs(spark, data_dir), "prose").select(
        "word", "paragraph_count", "mean", "variance").checkpoint(eager=True)
    write_key_value_text(stats, "word", ["paragraph_count", "mean", "variance"],
                         output_dir or scratch_path(spark, "word_stats"))
    return stats


def word_stats_full_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per lower-cased whitespace token: document count, total, min, max, squares, mean, variance.

    Writes ``word<TAB>{statistics JSON}`` lines.
    """
    stats = T.word_moments(load_paragraphs(spark, data_dir), "lowercase", with_min_max=True, n_name="document_count")
    stats = stats.select("word", "document_count", "total_count", "min", "max", "sum_of_squares", "mean",
                         "variance").checkpoint(eager=True)
    record = F.struct("document_count", "total_count", "min", "max", "sum_of_squares", "mean", "variance")
    write_record_text(stats, "word", record, output_dir or scratch_path(spark, "word_stats_full"))
    return stats


def word_stats_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file and prose word: paragraph count, total, squares, mean and variance."""
    stats = T.word_moments(load_paragraphs(spark, data_dir), "prose", by=("source",))
    return stats.select("source", "word", "paragraph_count", "total_count", "sum_of_squares", "mean", "variance")


def term_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each prose word within each paragraph."""
    return T.term_frequencies(load_paragraphs(spark, data_dir), "prose")


def paragraph_length_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, minimum and maximum of paragraph length in prose tokens, over all source files."""
    return T.paragraph_length_stats(load_paragraphs(spark, data_dir), "prose")


def paragraph_tokens(spark: SparkSession, data_dir: str, profile: str = "prose") -> DataFrame:
    """One row per token occurrence: ``para_id, position, word``."""
    return T.token_rows(load_paragraphs(spark, data_dir), profile)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent whitespace tokens with their counts and rank."""
    return T.top_words(load_paragraphs(spark, data_dir), k)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line and token counts with an approximate vocabulary size."""
    return T.approx_corpus_counts(load_paragraphs(spark, data_dir))
