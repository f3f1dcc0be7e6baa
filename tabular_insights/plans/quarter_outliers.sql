-- Quarterly totals with their z-score over all quarters; outliers beyond two deviations.
WITH totals AS (
  SELECT period, sum(amount) AS total FROM transfers WHERE period IS NOT NULL GROUP BY period
), kept AS (SELECT * FROM totals WHERE total IS NOT NULL),
stats AS (SELECT avg(CAST(total AS DOUBLE)) AS m, stddev_samp(CAST(total AS DOUBLE)) AS s FROM kept)
SELECT period, CAST(total AS DECIMAL(28,2)) AS total,
       CASE WHEN s IS NULL OR s = 0 THEN NULL ELSE (CAST(total AS DOUBLE) - m) / s END AS z,
       coalesce(abs(CASE WHEN s IS NULL OR s = 0 THEN NULL ELSE (CAST(total AS DOUBLE) - m) / s END) > 2, false) AS outlier
FROM kept, stats
