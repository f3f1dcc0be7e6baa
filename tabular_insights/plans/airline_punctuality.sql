WITH own AS (
    SELECT ORIGIN_AIRPORT_ID, YEAR, MONTH, DAY_OF_MONTH, AIRLINE_ID,
           count(*) AS n, count(*) FILTER (WHERE DEP_DELAY > 10 AND NOT isnan(DEP_DELAY)) AS late_n
    FROM flights
    WHERE CANCELLED = 0
    GROUP BY ALL
),
compared AS (
    SELECT *,
           sum(n) OVER day - n AS others,
           sum(late_n) OVER day - late_n AS others_late
    FROM own
    WINDOW day AS (PARTITION BY ORIGIN_AIRPORT_ID, YEAR, MONTH, DAY_OF_MONTH)
),
summed AS (
    SELECT AIRLINE_ID,
           CAST(sum(n) AS BIGINT) AS flights,
           CAST(coalesce(sum(n) FILTER (WHERE others > 0), 0) AS BIGINT) AS compared,
           CAST(coalesce(sum(late_n) FILTER (WHERE others > 0), 0) AS BIGINT) AS late,
           coalesce(sum(n * CAST(others_late AS DOUBLE) / others) FILTER (WHERE others > 0), 0.0) AS expected
    FROM compared
    GROUP BY AIRLINE_ID
)
SELECT *, CASE WHEN compared > 0 THEN (late - expected) / compared END AS excess
FROM summed
