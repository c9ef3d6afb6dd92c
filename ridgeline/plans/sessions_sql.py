"""DuckDB SQL stating what the session jobs return.  Used by the tests."""

from ridgeline.plans.clicklog_sql import DEDUP_CLICK_EVENTS

# Delivered sessions with their class (first matching rule) and size.
CLASSIFIED_SESSIONS = r"""
SELECT key, coalesce(value.events, []) AS events, CAST(len(coalesce(value.events, [])) AS INTEGER) AS event_count,
  CASE
    WHEN len(list_filter(coalesce(value.events, []), lambda e: e.event_type IN ('CHANGE', 'EDIT', 'SUBMIT')
                                                 AND e.event_subtype = 'CONTACT_FORM')) > 0 THEN 'submitter'
    WHEN len(list_filter(coalesce(value.events, []), lambda e: e.event_type = 'CLICK')) > 0 THEN 'clicker'
    WHEN len(list_filter(coalesce(value.events, []), lambda e: e.event_type IN ('SHOW', 'DISPLAY'))) > 0 THEN 'shower'
    WHEN len(list_filter(coalesce(value.events, []), lambda e: e.event_type = 'VISIT')) > 0 THEN 'visitor'
    ELSE 'other' END AS session_type
FROM session_file
"""

LARGE_SESSION_FILTER = f"SELECT key, event_count FROM ({CLASSIFIED_SESSIONS}) WHERE event_count <= 100"

SESSION_CLASSES = f"SELECT key, session_type, event_count FROM ({CLASSIFIED_SESSIONS})"

_DRAW = "(('0x' || substr(md5('42:' || key), 1, 8))::BIGINT % 100)"
_RATE = "CASE session_type WHEN 'clicker' THEN 10 WHEN 'shower' THEN 2 ELSE 100 END"

CLASS_SAMPLE = f"""
SELECT key, session_type FROM ({CLASSIFIED_SESSIONS}) WHERE event_count <= 100 AND {_DRAW} < {_RATE}
"""

BINNING_COUNTS = f"""
WITH s AS (
  SELECT CASE WHEN event_count > 100 THEN 'any' ELSE session_type END AS session_type,
         CASE WHEN event_count > 100 THEN 'dropped_large' WHEN {_DRAW} < {_RATE} THEN 'written'
              ELSE 'dropped_sample' END AS outcome
  FROM ({CLASSIFIED_SESSIONS})
), wanted(session_type, outcome) AS (
  VALUES ('any', 'dropped_large'), ('submitter', 'written'), ('clicker', 'written'), ('shower', 'written'),
         ('visitor', 'written'), ('other', 'written'), ('clicker', 'dropped_sample'), ('shower', 'dropped_sample')
)
SELECT w.session_type, w.outcome, count(s.outcome) AS count
FROM wanted w LEFT JOIN s USING (session_type, outcome) GROUP BY ALL
"""

_SUBTYPES = """(VALUES ('ALTERNATIVE'), ('BADGES'), ('BADGE_DETAIL'), ('CONTACT_BANNER'), ('CONTACT_BUTTON'),
  ('CONTACT_FORM'), ('DEALER_PHONE'), ('FEATURES'), ('GET_DIRECTIONS'), ('MARKET_REPORT'), ('PHOTO_MODAL'),
  ('VEHICLE_HISTORY')) d(event_subtype)"""

_PER_SUBTYPE = f"""
SELECT c.key, c.session_type, d.event_subtype,
  len(list_filter(c.events, lambda e: e.event_subtype = d.event_subtype)) AS x
FROM ({CLASSIFIED_SESSIONS}) c, {_SUBTYPES}
WHERE c.event_count <= 100 AND c.session_type <> 'other'
UNION ALL
SELECT key, session_type, 'any', event_count FROM ({CLASSIFIED_SESSIONS})
WHERE event_count <= 100 AND session_type <> 'other'
"""

_MOMENTS = """count(*) AS session_count, CAST(sum(x) AS BIGINT) AS total_count,
  CAST(sum(x * x) AS BIGINT) AS sum_of_squares, sum(x) / count(*) AS mean,
  sum(x * x) / count(*) - (sum(x) / count(*)) * (sum(x) / count(*)) AS variance"""

SUBTYPE_STATS = f"""
SELECT session_type, event_subtype, {_MOMENTS} FROM ({_PER_SUBTYPE}) WHERE event_subtype <> 'any' GROUP BY ALL
"""

SESSION_SIZE_STATS = f"""
SELECT session_type, event_subtype, {_MOMENTS} FROM ({_PER_SUBTYPE}) WHERE event_subtype = 'any' GROUP BY ALL
"""

SUBTYPE_STATS_OVERALL = f"""
SELECT 'any' AS session_type, event_subtype, {_MOMENTS} FROM ({_PER_SUBTYPE}) GROUP BY ALL
"""

SUBTYPE_STATS_CHAIN = f"""
SELECT session_type, event_subtype, {_MOMENTS} FROM ({_PER_SUBTYPE}) GROUP BY ALL
UNION ALL
{SUBTYPE_STATS_OVERALL}
"""

MERGE_STORED_STATS = """
SELECT session_type, event_subtype, CAST(sum(session_count) AS BIGINT) AS session_count,
  CAST(sum(total_count) AS BIGINT) AS total_count, CAST(sum(sum_of_squares) AS BIGINT) AS sum_of_squares,
  sum(total_count) / sum(session_count) AS mean,
  sum(sum_of_squares) / sum(session_count) - (sum(total_count) / sum(session_count)) ** 2 AS variance
FROM stat_partials GROUP BY ALL
"""

SESSION_LENGTH_HISTOGRAM = f"""
SELECT session_type,
  CASE WHEN event_count = 0 THEN 0 ELSE CAST(2 ** (length(bin(event_count)) - 1) AS BIGINT) END AS bucket_low,
  count(*) AS sessions, CAST(sum(event_count) AS BIGINT) AS events
FROM ({CLASSIFIED_SESSIONS}) GROUP BY ALL
"""

CLASS_SIZE_ESTIMATE = f"""
WITH k AS (SELECT session_type, count(*) AS kept FROM ({CLASS_SAMPLE}) GROUP BY ALL),
classes(session_type, rate) AS (VALUES ('submitter', 100), ('clicker', 10), ('shower', 2), ('visitor', 100),
                                       ('other', 100))
SELECT c.session_type, coalesce(k.kept, 0) AS kept, c.rate, coalesce(k.kept, 0) * 100.0 / c.rate AS estimated_sessions
FROM classes c LEFT JOIN k USING (session_type)
"""

# Sessions built from the click log: one row per distinct valid event with its 0-based position.
SESSION_ROWS = f"""
SELECT user_id,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_time NULLS FIRST, event_type NULLS FIRST,
    event_subtype NULLS FIRST, city NULLS FIRST, vin NULLS FIRST, condition NULLS FIRST, "year" NULLS FIRST,
    make NULLS FIRST, model NULLS FIRST, "trim" NULLS FIRST, body_style NULLS FIRST, cab_style NULLS FIRST,
    price NULLS FIRST, mileage NULLS FIRST, free_carfax_report NULLS FIRST, features NULLS FIRST) - 1 AS INTEGER)
    AS seq,
  event_type, event_subtype, event_time, city, vin, condition, "year", make, model, "trim", body_style, cab_style,
  price, mileage, free_carfax_report, features
FROM ({DEDUP_CLICK_EVENTS})
"""

SESSION_CONTAINER_ROWS = f"SELECT user_id AS record_key, * FROM ({SESSION_ROWS})"

SESSION_GAP_SPLIT = f"""
WITH r AS ({SESSION_ROWS}),
f AS (
  SELECT user_id, seq, event_time,
    CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY seq) IS NULL
           OR event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY seq) + INTERVAL 30 MINUTE
         THEN 1 ELSE 0 END AS starts
  FROM r
), i AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY seq) - 1 AS session_index FROM f)
SELECT user_id, CAST(session_index AS INTEGER) AS session_index, min(event_time) AS start_time,
  max(event_time) AS end_time, count(*) AS events
FROM i GROUP BY ALL
"""

SESSION_BINNING = f"""
SELECT key, session_type, event_count FROM ({CLASSIFIED_SESSIONS}) WHERE event_count <= 100 AND {_DRAW} < {_RATE}
"""
