"""Word statistics over a corpus of paragraphs.

Every paragraph row is one paragraph (equal rows stay separate, identified by their id).  Tokenising
is a JVM-side regular expression; counting is a hash aggregate with a map-side partial step, so very
frequent words are combined before the shuffle.  Per-word moments come from two aggregates: counts
per (paragraph, word), then moments per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.moments import moment_aggs, with_mean_variance
from ridgeline.functions.tokens import tokens


def token_rows(paragraphs: DataFrame, profile: str = "prose", id_col: str = "para_id",
               text_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``id_col, position, word`` (position is 0-based)."""
    return paragraphs.select(id_col, *keep, F.posexplode(tokens(text_col, profile)).alias("position", "word")) \
        .withColumn("position", F.col("position").cast("int"))


def word_count(paragraphs: DataFrame, profile: str = "whitespace", text_col: str = "value") -> DataFrame:
    """Occurrences of each token over all rows."""
    words = paragraphs.select(F.explode(tokens(text_col, profile)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def corpus_counts(paragraphs: DataFrame, profile: str = "whitespace", text_col: str = "value") -> DataFrame:
    """One row: lines read, tokens emitted and distinct tokens (exact).

    Lines and per-word counts are unioned as partial rows and summed in one global aggregate.
    """
    lines = paragraphs.select(F.lit(1).cast("bigint").alias("lines"), F.lit(0).cast("bigint").alias("words"),
                              F.lit(0).cast("bigint").alias("distinct_words"))
    words = word_count(paragraphs, profile, text_col).select(
        F.lit(0).cast("bigint").alias("lines"), F.col("count").alias("words"),
        F.lit(1).cast("bigint").alias("distinct_words"))
    return lines.unionByName(words).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                                          for c in ("lines", "words", "distinct_words")])


def approx_corpus_counts(paragraphs: DataFrame, profile: str = "whitespace", text_col: str = "value",
                         rsd: float = 0.007) -> DataFrame:
    """One row: exact lines and tokens, and a HyperLogLog++ estimate of the distinct tokens.

    One pass over the paragraphs and no shuffle of the tokens: every paragraph yields at least one
    row (``posexplode_outer``), each task keeps one sketch (2^15 registers for the default relative
    standard deviation of 0.7%) and the sketches are merged.
    """
    rows = paragraphs.select(F.posexplode_outer(tokens(text_col, profile)).alias("pos", "w"))
    return rows.agg(
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).cast("bigint").alias("lines"),
        F.count("w").cast("bigint").alias("words"),
        F.approx_count_distinct("w", rsd).cast("bigint").alias("approx_distinct_words"))


def top_words(paragraphs: DataFrame, k: int = 100, profile: str = "whitespace", text_col: str = "value"
              ) -> DataFrame:
    """The ``k`` most frequent tokens with ``rank`` (count descending, then word)."""
    counts = word_count(paragraphs, profile, text_col)
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    return top.select("word", F.col("count").alias("approx_count"),
                      F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
                      .cast("int").alias("rank"))


def term_frequencies(paragraphs: DataFrame, profile: str = "prose", id_col: str = "para_id",
                     text_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each word within each paragraph: ``id_col, word, count``."""
    words = paragraphs.select(id_col, *keep, F.explode(tokens(text_col, profile)).alias("word"))
    return words.groupBy(id_col, *keep, "word").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def word_moments(paragraphs: DataFrame, profile: str = "prose", by: tuple[str, ...] = (),
                 id_col: str = "para_id", text_col: str = "value", with_min_max: bool = False,
                 n_name: str = "paragraph_count") -> DataFrame:
    """Per word (and ``by`` columns): moments of its per-paragraph count over paragraphs containing it."""
    tf = term_frequencies(paragraphs, profile, id_col, text_col, keep=by)
    aggs = moment_aggs(F.col("count"), n_name, "total_count", "sum_of_squares")
    if with_min_max:
        aggs += [F.min("count").cast("bigint").alias("min"), F.max("count").cast("bigint").alias("max")]
    return with_mean_variance(tf.groupBy(*by, "word").agg(*aggs), n_name, "total_count", "sum_of_squares")


def paragraph_length_stats(paragraphs: DataFrame, profile: str = "prose", text_col: str = "value"
                           ) -> DataFrame:
    """One row: moments, min and max of tokens per paragraph (an empty paragraph has length 0)."""
    lengths = paragraphs.select(F.size(tokens(text_col, profile)).cast("bigint").alias("n"))
    agg = lengths.agg(*moment_aggs(F.col("n"), "paragraph_count", "total_count", "sum_of_squares"),
                      F.min("n").alias("min"), F.max("n").alias("max"))
    return with_mean_variance(agg, "paragraph_count", "total_count", "sum_of_squares").select(
        "paragraph_count", "total_count", "min", "max", "sum_of_squares", "mean", "variance")
