-- Payments and amount per quarter and party code of the payer.
WITH kept AS (
  SELECT *, CAST(CASE WHEN organisation = 'Bundeskanzleramt' THEN 3
            WHEN strpos(organisation, 'Arbeit') > 0 THEN 2
            WHEN strpos(organisation, 'Bildung') > 0 THEN 2
            WHEN strpos(organisation, 'Europa') > 0 THEN 1
            WHEN strpos(organisation, 'Familie') > 0 THEN 9
            WHEN strpos(organisation, 'Finanzen') > 0 THEN 1
            WHEN strpos(organisation, 'Gesundheit') > 0 THEN 2
            WHEN strpos(organisation, 'Inneres') > 0 THEN 1
            WHEN strpos(organisation, 'Umwelt') > 0 THEN 1
            WHEN strpos(organisation, 'Landesverteidigung') > 0 THEN 2
            WHEN strpos(organisation, 'Verkehr') > 0 THEN 2
            WHEN strpos(organisation, 'Wissenschaft') > 0 THEN 1
            ELSE 999 END AS INTEGER) AS polOr FROM transfers
  WHERE (transferType IS NULL OR transferType <> 31) AND period IS NOT NULL
)
SELECT period, polOr, count(*) AS transfers, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM kept GROUP BY period, polOr
