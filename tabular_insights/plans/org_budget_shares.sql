-- Each outlet's share of a payer's media spending, licence fees excluded.
WITH kept AS (
  SELECT * FROM transfers
  WHERE (transferType IS NULL OR transferType <> 31) AND media IS NOT NULL
), pairs AS (
  SELECT organisation, media, sum(amount) AS s FROM kept GROUP BY organisation, media
), totals AS (
  SELECT organisation, sum(s) AS t FROM pairs GROUP BY organisation
)
SELECT organisation, media,
       CAST(s AS DECIMAL(28,2)) AS sumAmountByOrg,
       CAST(t AS DECIMAL(28,2)) AS sumOrgTotal,
       CASE WHEN t IS NULL OR t = 0 THEN NULL ELSE CAST(s AS DOUBLE) / CAST(t AS DOUBLE) * 100 END AS pct
FROM pairs JOIN totals USING (organisation)
