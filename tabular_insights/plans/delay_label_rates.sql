-- Share of flown departures late beyond each threshold, per month.
WITH flown AS (SELECT * FROM flights WHERE CANCELLED = 0),
thresholds AS (SELECT * FROM (VALUES (10), (25), (35)) t(threshold))
SELECT MONTH, CAST(threshold AS INTEGER) AS threshold, count(*) AS flights,
       count(*) FILTER (WHERE NOT isnan(DEP_DELAY) AND DEP_DELAY > threshold) AS late,
       count(*) FILTER (WHERE NOT isnan(DEP_DELAY) AND DEP_DELAY > threshold) / count(*) AS share
FROM flown, thresholds GROUP BY MONTH, threshold
