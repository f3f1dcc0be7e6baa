-- Party code per organisation and quarter, by government in office.
WITH pairs AS (
  SELECT DISTINCT organisation, period FROM transfers
  WHERE organisation IS NOT NULL AND period IS NOT NULL
), gov AS (
  SELECT organisation, period,
         CAST(CASE WHEN period BETWEEN 20141 AND 20161 THEN 1
                   WHEN period BETWEEN 20163 AND 20172 THEN 2 END AS INTEGER) AS government
  FROM pairs
)
SELECT organisation, period, government,
       CAST(CASE WHEN government IS NULL THEN 999 ELSE CASE WHEN organisation = 'Bundeskanzleramt' THEN 3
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
            ELSE 999 END END AS INTEGER) AS polOr
FROM gov
