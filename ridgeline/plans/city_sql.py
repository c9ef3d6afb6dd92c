"""DuckDB SQL stating what the per-user, per-city session jobs return."""

from ridgeline.plans.clicklog_sql import DEDUP_CLICK_EVENTS

# Distinct unvalidated city events: raw type split at the first space, spelling kept.
CITY_EVENTS = """
SELECT DISTINCT user_id, NULLIF(NULLIF(city, ''), 'null') AS city,
  CASE WHEN position(' ' IN event_type) > 0 THEN substr(event_type, 1, position(' ' IN event_type) - 1)
       ELSE event_type END AS event_type,
  CASE WHEN position(' ' IN event_type) > 0 THEN substr(event_type, position(' ' IN event_type) + 1) END
    AS event_subtype,
  event_timestamp AS event_time, vin
FROM click_log
"""

CITY_SHOWER_FLAGS = f"""
SELECT user_id, city, count(*) AS event_count,
  coalesce(bool_or(lower(event_type) IN ('show', 'display')), false)
  AND NOT coalesce(bool_or(lower(event_type) = 'click'), false)
  AND NOT coalesce(bool_or(lower(event_subtype) = 'contact form'), false) AS is_shower
FROM ({CITY_EVENTS}) GROUP BY user_id, city
"""

_KEPT = "(NOT is_shower OR ('0x' || substr(md5('42:' || user_id || ':' || coalesce(city, 'null')), 1, 8))::BIGINT % 100 < 10)"

SHOWER_SAMPLE = f"SELECT user_id, city, is_shower FROM ({CITY_SHOWER_FLAGS}) WHERE {_KEPT}"

CITY_SESSION_COUNTS = f"""
SELECT CAST(sum(event_count) AS BIGINT) AS events_before,
  CAST(sum(CASE WHEN {_KEPT} THEN event_count ELSE 0 END) AS BIGINT) AS events_after,
  count(*) AS sessions, count(*) FILTER (WHERE is_shower) AS showers,
  count(*) FILTER (WHERE is_shower AND NOT {_KEPT}) AS showers_dropped
FROM ({CITY_SHOWER_FLAGS})
"""

CITY_CLASS_MIX = f"""
WITH s AS (
  SELECT user_id, city,
    CASE WHEN bool_or(event_type IN ('CHANGE', 'EDIT', 'SUBMIT') AND event_subtype = 'CONTACT_FORM') THEN 'submitter'
         WHEN bool_or(event_type = 'CLICK') THEN 'clicker'
         WHEN bool_or(event_type IN ('SHOW', 'DISPLAY')) THEN 'shower'
         WHEN bool_or(event_type = 'VISIT') THEN 'visitor' ELSE 'other' END AS session_type
  FROM ({DEDUP_CLICK_EVENTS}) GROUP BY user_id, city
)
SELECT city, session_type, count(*) AS sessions FROM s GROUP BY ALL
"""

CITY_SESSIONS = f"""
WITH e AS ({CITY_EVENTS}), f AS ({CITY_SHOWER_FLAGS})
SELECT e.user_id, e.city, any_value(f.is_shower) AS is_shower,
  list([e.event_type, e.event_subtype, e.event_time, e.vin]
       ORDER BY e.event_time NULLS FIRST, e.event_type NULLS FIRST, e.event_subtype NULLS FIRST, e.vin NULLS FIRST)
    AS events
FROM e JOIN f ON e.user_id = f.user_id AND e.city IS NOT DISTINCT FROM f.city
WHERE {_KEPT.replace('is_shower', 'f.is_shower').replace('user_id', 'f.user_id').replace('coalesce(city', 'coalesce(f.city')}
GROUP BY e.user_id, e.city
"""
