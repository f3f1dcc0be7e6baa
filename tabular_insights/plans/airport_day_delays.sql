-- How unusual each day's late departures are at each Californian airport.
WITH f AS (
  SELECT ORIGIN_AIRPORT_ID, TRY_CAST(FL_DATE AS DATE) AS day, coalesce(DEP_DELAY > 10 AND NOT isnan(DEP_DELAY), false) AS is_late
  FROM flights WHERE CANCELLED = 0 AND ORIGIN_STATE_ABR = 'CA' AND regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), d AS (
  SELECT ORIGIN_AIRPORT_ID, day, count(*) AS flights, count(*) FILTER (is_late) AS late FROM f WHERE day IS NOT NULL GROUP BY ALL
), n AS (
  SELECT *, CAST(sum(flights) OVER a AS DOUBLE) AS n, CAST(sum(late) OVER a AS DOUBLE) AS l FROM d WINDOW a AS (PARTITION BY ORIGIN_AIRPORT_ID)
), s AS (
  SELECT TRY_CAST(DATE AS DATE) AS day, STATION,
         max(CASE WHEN (PRCP > 0 AND NOT isnan(PRCP)) OR 1 IN (WT01, WT02, WT03, WT04, WT05, WT06, WT07, WT08, WT11) THEN 1.0 ELSE 0.0 END) AS bad
  FROM weather WHERE NAME LIKE '%AIR%' AND regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY ALL
)
SELECT ORIGIN_AIRPORT_ID, day, flights, late,
       CASE WHEN l > 0 AND l < n THEN (late * n - flights * l) / sqrt(flights * l * (n - l)) END AS score,
       (SELECT avg(bad) FROM s WHERE s.day = n.day) AS adverse_share
FROM n
