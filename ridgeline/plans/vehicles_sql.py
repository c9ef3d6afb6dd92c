"""DuckDB SQL stating what the VIN and listing jobs return.  Used by the tests."""

from ridgeline.plans.clicklog_sql import DEDUP_CLICK_EVENTS

IMPRESSION_TOTALS = r"""
WITH v AS (
  SELECT vin, impression_type, CASE WHEN regexp_full_match("count", '-?[0-9]+') THEN TRY_CAST("count" AS BIGINT) END AS n
  FROM impressions
)
SELECT vin, CAST(sum(CASE WHEN impression_type = 'SRP' THEN n ELSE 0 END) AS BIGINT) AS marketplace_srps,
  CAST(sum(CASE WHEN impression_type = 'SRP' THEN 0 ELSE n END) AS BIGINT) AS marketplace_vdps
FROM v WHERE n IS NOT NULL GROUP BY vin
"""

SESSION_EVENTS = """
SELECT key, e.vin AS vin, e.event_type AS event_type, e.event_subtype AS event_subtype
FROM (SELECT key, unnest(value.events) AS e FROM session_file)
"""

VIN_ENGAGEMENT = f"""
SELECT vin, count(DISTINCT key) AS unique_users,
  count(DISTINCT CASE WHEN event_type = 'EDIT' AND event_subtype = 'CONTACT_FORM' THEN key END) AS edit_contact_form
FROM ({SESSION_EVENTS}) WHERE vin IS NOT NULL GROUP BY vin
"""


def _click_map(events_sql: str, key: str) -> str:
    return f"""
WITH c AS (
  SELECT vin, event_subtype, count(DISTINCT {key}) AS n FROM ({events_sql})
  WHERE vin IS NOT NULL AND event_type = 'CLICK' GROUP BY ALL
), m AS (SELECT vin, map_from_entries(list({{'k': event_subtype, 'v': n}})) AS clicks FROM c GROUP BY vin)
SELECT v.vin, coalesce(m.clicks, MAP {{}}::MAP(VARCHAR, BIGINT)) AS clicks
FROM (SELECT DISTINCT vin FROM ({events_sql}) WHERE vin IS NOT NULL) v LEFT JOIN m USING (vin)
"""


VIN_CLICK_MAP = _click_map(SESSION_EVENTS, "key")


def _joined(events_sql: str, key: str) -> str:
    return f"""
WITH eng AS (
  SELECT vin, count(DISTINCT {key}) AS unique_users,
    count(DISTINCT CASE WHEN event_type = 'EDIT' AND event_subtype = 'CONTACT_FORM' THEN {key} END)
      AS edit_contact_form
  FROM ({events_sql}) WHERE vin IS NOT NULL GROUP BY vin
), cm AS ({_click_map(events_sql, key)}), imp AS ({IMPRESSION_TOTALS})
SELECT eng.vin, eng.unique_users, cm.clicks, eng.edit_contact_form,
  coalesce(imp.marketplace_srps, 0) AS marketplace_srps, coalesce(imp.marketplace_vdps, 0) AS marketplace_vdps
FROM eng JOIN cm USING (vin) LEFT JOIN imp USING (vin)
"""


VIN_IMPRESSION_JOIN = _joined(SESSION_EVENTS, "key")

CLICK_VIN_IMPRESSIONS = _joined(DEDUP_CLICK_EVENTS, "user_id")

_LISTINGS = r"""
SELECT NULLIF(vin, '') AS vin, NULLIF(make, '') AS make, NULLIF(model, '') AS model, NULLIF("year", '') AS "year",
  NULLIF(event, '') AS event,
  CASE WHEN regexp_full_match(price, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(price AS DOUBLE) END AS p,
  CASE WHEN regexp_full_match(mileage, '-?[0-9]+') THEN TRY_CAST(mileage AS INTEGER) END AS mi
FROM listing_events
"""

LISTING_PRICE_REPORT = f"""
SELECT make, model, min(p) AS min_price, max(p) AS max_price, avg(p) AS avg_price
FROM (SELECT DISTINCT vin, make, model, p FROM ({_LISTINGS}) WHERE p IS NOT NULL AND p <> 0) GROUP BY ALL
"""

LISTING_MILEAGE_REPORT = f"""
SELECT "year", min(mi) AS min_mileage, max(mi) AS max_mileage, avg(mi) AS avg_mileage
FROM (SELECT DISTINCT vin, "year", mi FROM ({_LISTINGS}) WHERE mi IS NOT NULL AND mi <> 0) GROUP BY ALL
"""

LISTING_VIN_EVENT_REPORT = f"""
SELECT vin, split_part(event, ' ', 1) AS event_action, count(event) AS count
FROM ({_LISTINGS}) WHERE vin IS NOT NULL AND vin <> 'vin' GROUP BY ALL
"""

PRICE_VALUES = f"SELECT DISTINCT vin, make, model, p FROM ({_LISTINGS}) WHERE p IS NOT NULL AND p <> 0"

PRICE_MODEL_ROWS = f"""
SELECT DISTINCT vin, make, CASE WHEN regexp_full_match("year", '-?[0-9]+') THEN TRY_CAST("year" AS INTEGER) END AS y,
  mi, p
FROM ({_LISTINGS.replace('NULLIF("year", \'\') AS "year"', '"year"')})
WHERE p IS NOT NULL AND p <> 0 AND mi IS NOT NULL AND make IS NOT NULL
  AND regexp_full_match("year", '-?[0-9]+')
"""

VIN_FUNNEL = f"""
WITH e AS (SELECT * FROM ({DEDUP_CLICK_EVENTS}) WHERE vin IS NOT NULL),
eng AS (
  SELECT vin, count(DISTINCT user_id) AS users,
    count(DISTINCT CASE WHEN event_type = 'CLICK' THEN user_id END) AS clickers,
    count(DISTINCT CASE WHEN event_type IN ('CHANGE', 'EDIT', 'SUBMIT') AND event_subtype = 'CONTACT_FORM'
                        THEN user_id END) AS contacts
  FROM e GROUP BY vin
), imp AS ({IMPRESSION_TOTALS})
SELECT coalesce(eng.vin, imp.vin) AS vin, coalesce(imp.marketplace_srps, 0) AS marketplace_srps,
  coalesce(imp.marketplace_vdps, 0) AS marketplace_vdps, coalesce(eng.users, 0) AS users,
  coalesce(eng.clickers, 0) AS clickers, coalesce(eng.contacts, 0) AS contacts,
  CASE WHEN coalesce(imp.marketplace_vdps, 0) > 0
       THEN coalesce(eng.contacts, 0) * 1000.0 / imp.marketplace_vdps END AS contacts_per_1000_vdps
FROM eng FULL OUTER JOIN imp ON eng.vin = imp.vin
"""

CLICK_STREAM_VIN_ENGAGEMENT = f"""
WITH j AS ({CLICK_VIN_IMPRESSIONS})
SELECT vin, unique_users, clicks, edit_contact_form FROM j
"""
