"""DuckDB SQL stating what the verse and mail index jobs return.  Used by the tests."""

# Accepted verse lines: non-blank, id book:chapter:verse with positive integer chapter and verse.
PARSE_VERSE_LINES = r"""
WITH s AS (
  SELECT line_id, value, regexp_extract(value, '^([^ \t]*)', 1) AS id,
         regexp_extract(value, '(?s)^[^ \t]*[ \t](.*)$', 1) AS text
  FROM verses WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[ \t\n\r\f\x0B]*')
), p AS (
  SELECT line_id, regexp_extract(id, '^([^:]+):([0-9]+):([0-9]+)$', 1) AS book,
         TRY_CAST(regexp_extract(id, '^([^:]+):([0-9]+):([0-9]+)$', 2) AS INTEGER) AS chapter,
         TRY_CAST(regexp_extract(id, '^([^:]+):([0-9]+):([0-9]+)$', 3) AS INTEGER) AS verse, text,
         regexp_full_match(id, '([^:]+):([0-9]+):([0-9]+)') AS well_formed
  FROM s
)
SELECT line_id, book, chapter, verse, text FROM p WHERE well_formed AND chapter > 0 AND verse > 0
"""

VERSE_INDEX = f"""
WITH w AS (
  SELECT book, chapter, verse,
         unnest(list_distinct(regexp_extract_all(lower(text), '[^ .!?()'',_:;"]+'))) AS word
  FROM ({PARSE_VERSE_LINES})
)
SELECT word, list(book || ':' || chapter || ':' || verse ORDER BY book, chapter, verse) AS "references"
FROM w GROUP BY word
"""

VERSE_INDEX_BY_FREQUENCY = f"""
SELECT word, CAST(len("references") AS BIGINT) AS reference_count, "references",
  row_number() OVER (ORDER BY len("references") DESC, word) AS rank
FROM ({VERSE_INDEX})
"""

_LABELS = ("Message-ID:|Date:|From:|To:|Subject:|Cc:|Mime-Version:|Content-Type:|Content-Transfer-Encoding:|"
           "Bcc:|X-From:")


def _field(label: str) -> str:
    return f"replace(regexp_extract(h, '{label}(.*?)({_LABELS}|$)', 1), ' ', '')"


MAIL_REFERENCE_EDGES = f"""
WITH h AS (
  SELECT line_id, split_part(translate(value, '\\/"' || chr(9), '    '), 'X-From:', 1) AS h FROM mail_lines
), f AS (
  SELECT line_id, {_field('Message-ID:')} AS message_id,
    [{{'role': 'From', 'v': {_field('From:')}}}, {{'role': 'To', 'v': {_field('To:')}}},
     {{'role': 'Cc', 'v': {_field('Cc:')}}}, {{'role': 'Bcc', 'v': {_field('Bcc:')}}}] AS roles
  FROM h
), r AS (
  SELECT line_id, message_id, unnest(roles, recursive := true) FROM f WHERE message_id <> ''
)
SELECT line_id, message_id, role, address
FROM (SELECT line_id, message_id, role, unnest(string_split(v, ',')) AS address FROM r)
WHERE address <> ''
"""

MAIL_INDEX = f"""
SELECT role, address, list(message_id ORDER BY message_id) AS message_ids
FROM (SELECT DISTINCT * FROM ({MAIL_REFERENCE_EDGES})) GROUP BY ALL
"""

MAIL_CONTACT_PAIRS = f"""
WITH e AS ({MAIL_REFERENCE_EDGES})
SELECT s.address AS sender, r.address AS recipient, count(DISTINCT s.message_id) AS messages,
  list(DISTINCT r.role ORDER BY r.role) AS roles
FROM e s JOIN e r ON s.line_id = r.line_id AND s.role = 'From' AND r.role <> 'From'
GROUP BY ALL
"""

CHAPTER_KEYWORDS = f"""
WITH w AS (
  SELECT book, chapter, unnest(regexp_extract_all(lower(text), '[^ .!?()'',_:;"]+')) AS word FROM ({PARSE_VERSE_LINES})
), c AS (SELECT book, chapter, word, count(*) AS occurrences FROM w GROUP BY ALL),
n AS (SELECT word, count(*) AS holding FROM c GROUP BY word),
s AS (
  SELECT book, chapter, word, occurrences,
    round(occurrences * ln((SELECT count(DISTINCT (book, chapter)) FROM c) / holding), 6) AS score
  FROM c JOIN n USING (word)
)
SELECT book, chapter, row_number() OVER (PARTITION BY book, chapter ORDER BY score DESC, word) AS rank, word, occurrences, score
FROM s QUALIFY rank <= 10
"""
