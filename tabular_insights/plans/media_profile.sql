-- Per outlet of the ministry cohort: payers, amount and summed shares.
WITH cohort AS (
  SELECT * FROM transfers WHERE (transferType IS NULL OR transferType <> 31) AND period >= 20141 AND period <> 20162 AND media IS NOT NULL AND (strpos(organisation, 'ministerium') > 0 OR strpos(organisation, 'kanzleramt') > 0)
), pairs AS (
  SELECT organisation, media, sum(amount) AS s FROM cohort GROUP BY organisation, media
), totals AS (
  SELECT organisation, sum(s) AS t FROM pairs GROUP BY organisation
), shares AS (
  SELECT organisation, media, CAST(s AS DECIMAL(28,2)) AS sumAmountByOrg, CAST(t AS DECIMAL(28,2)) AS sumOrgTotal,
         CASE WHEN t IS NULL OR t = 0 THEN NULL ELSE CAST(s AS DOUBLE) / CAST(t AS DOUBLE) * 100 END AS pct
  FROM pairs JOIN totals USING (organisation)
), kept_pairs AS (
  SELECT * FROM shares WHERE sumAmountByOrg IS NOT NULL AND pct IS NOT NULL
)
SELECT media, count(*) AS payers, CAST(sum(sumAmountByOrg) AS DECIMAL(28,2)) AS amount, sum(pct) AS pct_sum
FROM kept_pairs GROUP BY media
