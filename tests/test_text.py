"""Word jobs against their DuckDB statements, plus the error bounds of the approximate jobs."""

import pytest
from pyspark.sql import functions as F

from ridgeline.functions.tokens import tokens
from ridgeline.plans import text
from ridgeline.plans import text_sql as Q
from tests.helpers import assert_same_rows, duck, rows_of

CASES = [
    ("word_count_job", text.word_count_job, Q.WORD_COUNT),
    ("sorted_word_count_job", text.sorted_word_count_job, Q.SORTED_WORD_COUNT),
    ("corpus_audit_job", text.corpus_audit_job, Q.CORPUS_AUDIT),
    ("term_frequency_job", text.term_frequency_job, Q.TERM_FREQUENCY),
    ("word_stats_job", text.word_stats_job, Q.WORD_STATS),
    ("word_stats_full_job", text.word_stats_full_job, Q.WORD_STATS_FULL),
    ("word_stats_by_source", text.word_stats_by_source, Q.WORD_STATS_BY_SOURCE),
    ("paragraph_length_stats_job", text.paragraph_length_stats_job, Q.PARAGRAPH_LENGTH_STATS),
    ("paragraph_tokens", text.paragraph_tokens, Q.PARAGRAPH_TOKENS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_expected_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(rows_of(job(spark, data_dir)), duck(data_dir, sql))


def test_sorted_word_count_is_ordered(spark, sf):
    rows = text.sorted_word_count_job(spark, sf).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["word"] for r in rows] == sorted(r["word"] for r in rows)


def test_token_profiles(spark):
    # made-up text exercising brackets, dashes, apostrophes and parentheses
    df = spark.createDataFrame([("Tide--tide, it's well-fed[12]now (ok).",), ("The ship's (old) mast-head; the end.",),
                                ("",), (None,)], "value string")
    got = [r[0] for r in df.select(tokens("value", "prose")).collect()]
    assert got[0] == ["tide", "tide", "it's", "well-fed", "[12]", "now", "(ok)"]
    assert got[2] == [] and got[3] == []
    verse = df.select(tokens("value", "verse")).collect()[1][0]
    assert verse == ["the", "ship", "s", "old", "mast-head", "the", "end"]
    ws = df.select(tokens("value", "whitespace")).collect()[0][0]
    assert ws == ["Tide--tide,", "it's", "well-fed[12]now", "(ok)."]


def test_word_stats_small_case(spark):
    df = spark.createDataFrame([(1, "Oak oak oak"), (2, "oak"), (3, "elm")], "para_id long, value string")
    from ridgeline.operators.text import word_moments
    oak = word_moments(df, "prose").filter(F.col("word") == "oak").first()
    assert (oak["paragraph_count"], oak["mean"], oak["variance"]) == (2, 2.0, 1.0)
    full = spark.createDataFrame([(1, "x " * 6), (2, "x " * 5)], "para_id long, value string")
    x = word_moments(full, "lowercase", with_min_max=True, n_name="document_count").first()
    assert (x["document_count"], x["total_count"], x["min"], x["max"], x["sum_of_squares"], x["mean"],
            x["variance"]) == (2, 11, 5, 6, 61, 5.5, 0.25)


def test_approx_top_words_within_tolerance(spark, sf):
    exact = dict(duck(sf, Q.WORD_COUNT))
    n = sum(exact.values())
    got = text.approx_top_words(spark, sf).collect()
    assert len(got) == min(100, len(exact))
    for r in got:
        assert exact[r["word"]] <= r["approx_count"] <= exact[r["word"]] + 0.001 * n
    hundredth = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    must = {w for w, c in exact.items() if c > hundredth + 0.001 * n}
    assert must <= {r["word"] for r in got}
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_approx_distinct_words_within_tolerance(spark, sf):
    lines, words, distinct = duck(sf, Q.CORPUS_AUDIT)[0]
    r = text.approx_distinct_words(spark, sf).first()
    assert (r["lines"], r["words"]) == (lines, words)
    assert abs(r["approx_distinct_words"] - distinct) <= 0.02 * distinct
