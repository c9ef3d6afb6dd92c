"""DuckDB SQL stating what the click-log jobs return, over the raw tables.

Used by the tests to check the Spark jobs against an independent formulation.
"""

# Typed, validated click events: one row per valid raw row (repeats kept).
TYPED_CLICK_EVENTS = r"""
WITH m AS (
  SELECT user_id,
    NULLIF(NULLIF(event_type, ''), 'null') AS et,
    NULLIF(NULLIF(event_timestamp, ''), 'null') AS ts,
    NULLIF(NULLIF(city, ''), 'null') AS city,
    NULLIF(NULLIF(vin, ''), 'null') AS vin,
    NULLIF(NULLIF(vehicle_condition, ''), 'null') AS cond,
    NULLIF(NULLIF("year", ''), 'null') AS yr,
    NULLIF(NULLIF(make, ''), 'null') AS make,
    NULLIF(NULLIF(model, ''), 'null') AS model,
    NULLIF(NULLIF("trim", ''), 'null') AS "trim",
    NULLIF(NULLIF(body_style, ''), 'null') AS body,
    NULLIF(NULLIF(cab_style, ''), 'null') AS cab,
    NULLIF(NULLIF(price, ''), 'null') AS pr,
    NULLIF(NULLIF(mileage, ''), 'null') AS mi,
    NULLIF(NULLIF(free_carfax_report, ''), 'null') AS fc,
    NULLIF(NULLIF(features, ''), 'null') AS feats
  FROM click_log
), t AS (
  SELECT *,
    upper(CASE WHEN position(' ' IN et) > 0 THEN substr(et, 1, position(' ' IN et) - 1) END) AS a_type,
    replace(upper(CASE WHEN position(' ' IN et) > 0 THEN substr(et, position(' ' IN et) + 1) END), ' ', '_') AS a_sub,
    CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST(ts AS TIMESTAMP) END AS a_time,
    upper(cond) AS a_cond,
    CASE WHEN regexp_full_match(yr, '-?[0-9]+') THEN TRY_CAST(yr AS INTEGER) END AS a_year,
    upper(body) AS a_body,
    upper(split_part(cab, ' ', 1)) AS a_cab,
    CASE WHEN regexp_full_match(pr, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(pr AS DOUBLE) END AS a_price,
    CASE WHEN regexp_full_match(mi, '-?[0-9]+') THEN TRY_CAST(mi AS INTEGER) END AS a_mileage
  FROM m
)
SELECT user_id, a_type AS event_type, a_sub AS event_subtype, a_time AS event_time, city, vin,
  a_cond AS condition, a_year AS "year", make, model, "trim", a_body AS body_style, a_cab AS cab_style,
  a_price AS price, a_mileage AS mileage, coalesce(fc = 't', false) AS free_carfax_report,
  CASE WHEN feats IS NULL THEN []::VARCHAR[] ELSE list_sort(list_filter(string_split(feats, ':'), lambda x: x <> '')) END
    AS features
FROM t
WHERE a_type IN ('CHANGE', 'CLICK', 'DISPLAY', 'EDIT', 'SHOW', 'SUBMIT', 'VISIT')
  AND a_sub IN ('ALTERNATIVE', 'BADGES', 'BADGE_DETAIL', 'CONTACT_BANNER', 'CONTACT_BUTTON', 'CONTACT_FORM',
                'DEALER_PHONE', 'FEATURES', 'GET_DIRECTIONS', 'MARKET_REPORT', 'PHOTO_MODAL', 'VEHICLE_HISTORY')
  AND a_time IS NOT NULL
  AND (cond IS NULL OR a_cond IN ('NEW', 'USED', 'CPO'))
  AND (yr IS NULL OR a_year IS NOT NULL)
  AND (body IS NULL OR a_body IN ('CHASSIS', 'CONVERTIBLE', 'COUPE', 'HATCHBACK', 'MINIVAN', 'PICKUP', 'SUV',
                                  'SEDAN', 'VAN', 'WAGON'))
  AND (cab IS NULL OR a_cab IN ('CREW', 'EXTENDED', 'REGULAR'))
  AND (pr IS NULL OR a_price IS NOT NULL)
  AND (mi IS NULL OR a_mileage IS NOT NULL)
"""

PARSE_CLICK_EVENTS = TYPED_CLICK_EVENTS

DEDUP_CLICK_EVENTS = f"SELECT DISTINCT * FROM ({TYPED_CLICK_EVENTS})"

HOURLY_EVENT_COUNTS = f"""
SELECT date_trunc('hour', event_time) AS hour_start, event_type, event_subtype,
  count(*) AS events, count(DISTINCT user_id) AS users
FROM ({DEDUP_CLICK_EVENTS}) GROUP BY ALL
"""

DAILY_ACTIVE_USERS_BY_CITY = f"""
SELECT CAST(event_time AS DATE) AS day, city, count(DISTINCT user_id) AS users, count(*) AS events
FROM ({DEDUP_CLICK_EVENTS}) GROUP BY ALL
"""

MAKE_MODEL_ENGAGEMENT = f"""
SELECT make, model, count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT vin) AS vins,
  count(DISTINCT CASE WHEN event_type IN ('CHANGE', 'EDIT', 'SUBMIT') AND event_subtype = 'CONTACT_FORM'
                      THEN user_id END) AS contact_users,
  count(DISTINCT CASE WHEN event_type IN ('CHANGE', 'EDIT', 'SUBMIT') AND event_subtype = 'CONTACT_FORM'
                      THEN user_id END) / count(DISTINCT user_id) AS contact_rate
FROM ({DEDUP_CLICK_EVENTS}) GROUP BY ALL
"""

VIN_PRICE_VARIANTS = f"""
SELECT vin, count(DISTINCT price) AS price_count, min(price) AS min_price, max(price) AS max_price,
  min(event_time) AS first_seen
FROM ({TYPED_CLICK_EVENTS}) WHERE vin IS NOT NULL AND price IS NOT NULL AND price <> 0 GROUP BY vin
"""

FEATURE_POPULARITY_BY_BODY_STYLE = f"""
SELECT body_style, feature, count(DISTINCT vin) AS vins
FROM (SELECT vin, body_style, unnest(features) AS feature FROM ({TYPED_CLICK_EVENTS}) WHERE vin IS NOT NULL)
GROUP BY ALL
"""

CLICK_FIELD_PROFILE = r"""
WITH src AS (
  SELECT event_type, city, vehicle_condition, "year", make, model, "trim", body_style, cab_style,
         free_carfax_report FROM click_log
), v AS (
  FROM src UNPIVOT INCLUDE NULLS (value FOR field IN (event_type, city, vehicle_condition, "year", make, model,
                                                      "trim", body_style, cab_style, free_carfax_report))
)
SELECT field, coalesce(NULLIF(value, ''), 'null') AS value, count(*) AS count FROM v GROUP BY ALL
"""

FEATURE_POSITION_PROFILE = r"""
WITH p AS (
  SELECT string_split(regexp_replace(features, ':+$', ''), ':') AS pieces
  FROM click_log
  WHERE features IS NOT NULL AND features <> '' AND regexp_replace(features, ':+$', '') <> ''
)
SELECT CAST(i - 1 AS INTEGER) AS position, pieces[i] AS feature, count(*) AS count
FROM p, range(1, len(pieces) + 1) r(i)
WHERE pieces[1] <> 'null'
GROUP BY ALL
"""

APPROX_USERS_PER_VIN_EXACT = f"""
SELECT vin, count(DISTINCT user_id) AS approx_users FROM ({TYPED_CLICK_EVENTS}) WHERE vin IS NOT NULL GROUP BY vin
"""

REPRICING_EVENTS = f"""
WITH s AS (SELECT DISTINCT vin, event_time, price FROM ({TYPED_CLICK_EVENTS})
           WHERE vin IS NOT NULL AND price IS NOT NULL AND price <> 0),
o AS (SELECT vin, event_time, price, lag(price) OVER (PARTITION BY vin ORDER BY event_time, price) AS old_price FROM s)
SELECT vin, event_time AS changed_at, old_price, price AS new_price FROM o
WHERE old_price IS NOT NULL AND old_price <> price
"""
