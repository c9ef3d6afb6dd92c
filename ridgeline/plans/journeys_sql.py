"""DuckDB SQL stating what the reports on users' journeys return.  Used by the tests."""

from ridgeline.plans.clicklog_sql import DEDUP_CLICK_EVENTS, TYPED_CLICK_EVENTS

LEAD_ATTRIBUTION = f"""
WITH e AS ({DEDUP_CLICK_EVENTS}), lead AS (
  SELECT user_id, min(event_time) AS t FROM e
  WHERE event_type IN ('CHANGE', 'EDIT', 'SUBMIT') AND event_subtype = 'CONTACT_FORM' GROUP BY user_id
), touch AS (
  SELECT lead.user_id, event_type, event_subtype,
    row_number() OVER (PARTITION BY lead.user_id ORDER BY event_time, event_type, event_subtype) AS up,
    row_number() OVER (PARTITION BY lead.user_id ORDER BY event_time DESC, event_type DESC, event_subtype DESC) AS down
  FROM lead LEFT JOIN e ON e.user_id = lead.user_id AND event_time < t
)
SELECT event_type, event_subtype, count(*) FILTER (up = 1) AS first_touch_leads,
  count(*) FILTER (down = 1) AS last_touch_leads, count(DISTINCT user_id) AS assisted_leads
FROM touch GROUP BY ALL
"""

USER_RETENTION = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM ({TYPED_CLICK_EVENTS})),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, max(cohort_users) AS cohort_users,
  count(*) AS active_users, count(*) / max(cohort_users) AS retention
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY ALL
"""

MODEL_CROSS_SHOPPING = f"""
WITH d AS (SELECT DISTINCT user_id, make, model FROM ({DEDUP_CLICK_EVENTS}) WHERE make IS NOT NULL AND model IS NOT NULL),
n AS (SELECT make, model, count(*) AS users FROM d GROUP BY ALL),
p AS (
  SELECT a.make AS make_a, a.model AS model_a, b.make AS make_b, b.model AS model_b, count(*) AS users_both
  FROM d a JOIN d b ON a.user_id = b.user_id AND (a.make, a.model) < (b.make, b.model) GROUP BY ALL
)
SELECT make_a, model_a, make_b, model_b, a.users AS users_a, b.users AS users_b, users_both,
  users_both * (SELECT count(DISTINCT user_id) FROM d) / (a.users * b.users) AS lift
FROM p JOIN n a ON a.make = make_a AND a.model = model_a JOIN n b ON b.make = make_b AND b.model = model_b
"""

# Scores every vehicle of a user's five most interesting models, then leaves out those seen.
VEHICLE_RECOMMENDATION = f"""
WITH pairs AS (SELECT user_id, vin, max(CASE WHEN make IS NOT NULL AND model IS NOT NULL THEN (make, model) END) AS named
    FROM ({TYPED_CLICK_EVENTS}) WHERE vin IS NOT NULL GROUP BY ALL),
  vehicles AS (SELECT vin, max(named) AS m, count(*) AS viewers FROM pairs GROUP BY vin HAVING m IS NOT NULL),
  viewed AS (SELECT user_id, vin, m, viewers FROM pairs JOIN vehicles USING (vin)),
  own AS (SELECT user_id, m, count(*) AS seen FROM viewed GROUP BY ALL),
  users AS (SELECT m, count(*) AS n FROM own GROUP BY m),
  shares AS (SELECT a.m AS a, b.m AS b, 1000000 * count(*) // any_value(users.n) AS share
    FROM own a JOIN own b ON a.user_id = b.user_id AND a.m <> b.m JOIN users ON users.m = a.m GROUP BY ALL),
  near AS (SELECT * FROM shares QUALIFY row_number() OVER (PARTITION BY a ORDER BY share DESC, b) <= 20),
  interests AS (SELECT user_id, m, sum(part) AS interest FROM (
      SELECT user_id, m, seen * 1000000 AS part FROM own
      UNION ALL SELECT user_id, b, seen * share FROM own JOIN near ON m = a) GROUP BY user_id, m
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sum(part) DESC, m) <= 5),
  views AS (SELECT m, sum(viewers) AS views FROM vehicles GROUP BY m),
  scored AS (SELECT user_id, vin, m, interest::DOUBLE * viewers / views AS score
    FROM interests JOIN vehicles USING (m) JOIN views USING (m) ANTI JOIN viewed USING (user_id, vin))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, vin) AS rank, vin, m[1] AS make, m[2] AS model, score
FROM scored QUALIFY rank <= 10
"""
