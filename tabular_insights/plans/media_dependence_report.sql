-- Payers with at least 5% of an outlet's income, outlets with at least 50,000; first 100.
WITH kept AS (
  SELECT * FROM transfers
  WHERE (transferType IS NULL OR transferType <> 31) AND media IS NOT NULL
), parts AS (
  SELECT organisation, federalState, media, sum(amount) AS s
  FROM kept GROUP BY organisation, federalState, media
), totals AS (
  SELECT media, sum(s) AS t FROM parts GROUP BY media
), shares AS (
  SELECT organisation, federalState, media,
         CAST(s AS DECIMAL(28,2)) AS sumMediaByOrg,
         CAST(t AS DECIMAL(28,2)) AS sumMediaTotal,
         CASE WHEN t IS NULL OR t = 0 THEN NULL ELSE CAST(s AS DOUBLE) / CAST(t AS DOUBLE) * 100 END AS pct
  FROM parts JOIN totals USING (media)
), ranked AS (
  SELECT *, row_number() OVER (
    ORDER BY sumMediaTotal DESC, organisation ASC, pct DESC, media ASC NULLS FIRST, federalState ASC NULLS FIRST
  ) AS r
  FROM shares WHERE pct >= 5 AND sumMediaTotal >= 50000
)
SELECT CAST(r AS INTEGER) AS rank, media, organisation, federalState, sumMediaByOrg, sumMediaTotal, pct
FROM ranked WHERE r <= 100
