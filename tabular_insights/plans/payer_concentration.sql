-- Per outlet: payers, the largest payer's share and the sum of squared payer fractions.
WITH kept AS (
  SELECT * FROM transfers
  WHERE (transferType IS NULL OR transferType <> 31) AND media IS NOT NULL
), per_payer AS (
  SELECT media, organisation, sum(amount) AS paid FROM kept GROUP BY media, organisation
), totals AS (
  SELECT media, sum(paid) AS total FROM per_payer GROUP BY media
), shares AS (
  SELECT media, CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE CAST(paid AS DOUBLE) / CAST(total AS DOUBLE) END AS f
  FROM per_payer JOIN totals USING (media) WHERE paid IS NOT NULL
)
SELECT media, count(*) AS payers, max(f) * 100.0 AS top_share, sum(f * f) AS hhi
FROM shares WHERE f IS NOT NULL GROUP BY media
