"""DuckDB SQL stating what the vehicle catalog jobs return.  Used by the tests."""

from ridgeline.plans.clicklog_sql import TYPED_CLICK_EVENTS

_LISTED = r"""
SELECT * FROM (
  SELECT NULLIF(NULLIF(vin, ''), 'null') AS vin,
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST(event_time AS TIMESTAMP) END AS t,
    CASE WHEN upper(condition) IN ('NEW', 'USED', 'CPO') THEN upper(condition) END AS condition,
    CASE WHEN regexp_full_match("year", '-?[0-9]+') THEN TRY_CAST("year" AS INTEGER) END AS "year",
    NULLIF(NULLIF(make, ''), 'null') AS make, NULLIF(NULLIF(model, ''), 'null') AS model,
    NULL::VARCHAR AS "trim", NULL::VARCHAR AS body_style,
    CASE WHEN regexp_full_match(price, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(price AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(mileage, '-?[0-9]+') THEN TRY_CAST(mileage AS INTEGER) END AS mileage
  FROM listing_events)
WHERE vin IS NOT NULL AND t IS NOT NULL
"""

_CLICKED = f"""
SELECT vin, event_time AS t, condition, "year", make, model, "trim", body_style, price, mileage
FROM ({TYPED_CLICK_EVENTS}) WHERE vin IS NOT NULL
"""


def _catalog(seen: str) -> str:
    def latest(a: str) -> str:
        known = f"{a} IS NOT NULL" + (" AND price <> 0" if a == "price" else "")
        return f"first({a} ORDER BY t DESC, {a}) FILTER ({known}) AS {a}"

    values = ", ".join(latest(a) for a in ("condition", '"year"', "make", "model", '"trim"', "body_style", "price", "mileage"))
    return f"SELECT vin, {values}, min(t) AS first_seen, max(t) AS last_seen FROM ({seen}) GROUP BY vin"


VEHICLE_CATALOG = _catalog(f"{_CLICKED} UNION ALL {_LISTED}")

VEHICLE_SOURCE_CHECK = f"WITH c AS ({_catalog(_CLICKED)}), l AS ({_catalog(_LISTED)})" + " UNION ALL ".join(f"""
SELECT '{a}' AS attribute, count(*) FILTER (c.{a} = l.{a}) AS agree, count(*) FILTER (c.{a} <> l.{a}) AS differ,
  count(*) FILTER (c.{a} IS NOT NULL AND l.{a} IS NULL) AS click_only,
  count(*) FILTER (c.{a} IS NULL AND l.{a} IS NOT NULL) AS listing_only,
  count(*) FILTER (c.{a} = l.{a}) / nullif(count(*) FILTER (c.{a} IS NOT NULL AND l.{a} IS NOT NULL), 0) AS agree_rate
FROM c FULL JOIN l USING (vin)""" for a in ("condition", "year", "make", "model", "price", "mileage"))

DEAL_RATING = f"""
WITH v AS (
  SELECT vin, unnest(first({{'make': make, 'model': model, 'year': "year", 'price': price}} ORDER BY t DESC, price, make, model, "year"))
  FROM ({_LISTED}) WHERE make IS NOT NULL AND model IS NOT NULL AND "year" IS NOT NULL AND price > 0 GROUP BY vin
), m AS (SELECT make, model, "year", count(*) AS comparables, median(price) AS median_price FROM v GROUP BY ALL)
SELECT vin, make, model, "year", price, comparables, median_price, (price - median_price) / median_price AS price_gap
FROM v JOIN m USING (make, model, "year")
"""
