"""DuckDB SQL stating what the word jobs return.  Used by the tests."""

# Whitespace tokens: runs of characters other than space, tab, LF, CR and FF.
_WS = r"regexp_extract_all(value, '[^ \t\n\r\f]+')"
_LOWER_WS = r"regexp_extract_all(lower(value), '[^ \t\n\r\f]+')"
# Prose tokens: lower-case, space before [ and after ], -- to space, runs outside the delimiter set.
_PROSE = ("regexp_extract_all(replace(replace(replace(lower(value), '[', ' ['), ']', '] '), '--', ' '), "
          "'[^ .!?,_:;\"]+')")

WORD_COUNT = f"SELECT word, count(*) AS count FROM (SELECT unnest({_WS}) AS word FROM paragraphs) GROUP BY word"

SORTED_WORD_COUNT = f"""
SELECT word, count, row_number() OVER (ORDER BY word) AS rank FROM ({WORD_COUNT})
"""

CORPUS_AUDIT = f"""
SELECT (SELECT count(*) FROM paragraphs) AS lines,
       (SELECT coalesce(sum(len({_WS})), 0) FROM paragraphs) AS words,
       (SELECT count(*) FROM ({WORD_COUNT})) AS distinct_words
"""

TERM_FREQUENCY = f"""
SELECT para_id, word, count(*) AS count FROM (SELECT para_id, unnest({_PROSE}) AS word FROM paragraphs) GROUP BY ALL
"""

_MOMENTS = """count(*) AS {n}, sum(count) AS total_count, sum(count * count) AS sum_of_squares,
  sum(count) / count(*) AS mean, sum(count * count) / count(*) - (sum(count) / count(*)) ** 2 AS variance"""

WORD_STATS = f"""
SELECT word, count(*) AS paragraph_count, sum(count) / count(*) AS mean,
  sum(count * count) / count(*) - (sum(count) / count(*)) ** 2 AS variance
FROM ({TERM_FREQUENCY}) GROUP BY word
"""

WORD_STATS_FULL = f"""
WITH tf AS (SELECT para_id, word, count(*) AS count
            FROM (SELECT para_id, unnest({_LOWER_WS}) AS word FROM paragraphs) GROUP BY ALL)
SELECT word, count(*) AS document_count, sum(count) AS total_count, min(count) AS "min", max(count) AS "max",
  sum(count * count) AS sum_of_squares, sum(count) / count(*) AS mean,
  sum(count * count) / count(*) - (sum(count) / count(*)) ** 2 AS variance
FROM tf GROUP BY word
"""

WORD_STATS_BY_SOURCE = f"""
WITH tf AS (SELECT para_id, source, word, count(*) AS count
            FROM (SELECT para_id, source, unnest({_PROSE}) AS word FROM paragraphs) GROUP BY ALL)
SELECT source, word, {_MOMENTS.format(n="paragraph_count")} FROM tf GROUP BY ALL
"""

PARAGRAPH_LENGTH_STATS = f"""
WITH l AS (SELECT CAST(len({_PROSE}) AS BIGINT) AS count FROM paragraphs)
SELECT count(*) AS paragraph_count, sum(count) AS total_count, min(count) AS "min", max(count) AS "max",
  sum(count * count) AS sum_of_squares, sum(count) / count(*) AS mean,
  sum(count * count) / count(*) - (sum(count) / count(*)) ** 2 AS variance
FROM l
"""

PARAGRAPH_TOKENS = f"""
SELECT para_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT para_id, {_PROSE} AS t FROM paragraphs)
"""

TOP_WORD_CANDIDATES = WORD_COUNT
