-- One row per ministry: its share of every cohort outlet, in code-point order of the outlet, 0 where it paid nothing.
WITH cohort AS (
  SELECT * FROM transfers
  WHERE (transferType IS NULL OR transferType <> 31) AND period >= 20141 AND period <> 20162 AND media IS NOT NULL
    AND (strpos(organisation, 'ministerium') > 0 OR strpos(organisation, 'kanzleramt') > 0)
), pairs AS (
  SELECT organisation, media, sum(amount) AS s FROM cohort GROUP BY organisation, media
), totals AS (
  SELECT organisation, sum(s) AS t FROM pairs GROUP BY organisation
), kept AS (
  SELECT organisation, media, CASE WHEN t IS NULL OR t = 0 THEN NULL ELSE CAST(s AS DOUBLE) / CAST(t AS DOUBLE) * 100 END AS pct
  FROM pairs JOIN totals USING (organisation)
  WHERE s IS NOT NULL AND t IS NOT NULL AND t <> 0
), outlets AS (
  SELECT media, row_number() OVER (ORDER BY media) AS i FROM (SELECT DISTINCT media FROM kept)
), orgs AS (SELECT DISTINCT organisation FROM kept)
SELECT o.organisation, list(coalesce(k.pct, 0.0) ORDER BY u.i) AS shares
FROM orgs o CROSS JOIN outlets u
LEFT JOIN kept k ON k.organisation = o.organisation AND k.media = u.media
GROUP BY o.organisation
