-- Each organisation's fraction of all reported spending, licence fees excluded.
WITH per_org AS (
  SELECT organisation, sum(amount) AS amount FROM transfers
  WHERE transferType IS NULL OR transferType <> 31
  GROUP BY organisation
), total AS (SELECT sum(amount) AS t FROM per_org)
SELECT organisation, CAST(amount AS DECIMAL(28,2)) AS amount,
       CASE WHEN t IS NULL OR t = 0 THEN NULL ELSE CAST(amount AS DOUBLE) / CAST(t AS DOUBLE) END AS fraction
FROM per_org, total
