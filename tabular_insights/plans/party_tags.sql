-- Party code and flags per distinct organisation, first matching name rule.
WITH orgs AS (
  SELECT DISTINCT organisation FROM transfers WHERE organisation IS NOT NULL
), coded AS (
  SELECT organisation, CAST(CASE WHEN organisation = 'Bundeskanzleramt' THEN 3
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
            ELSE 999 END AS INTEGER) AS polOr FROM orgs
)
SELECT organisation, polOr,
       CAST(CASE WHEN polOr IN (1, 3) THEN 1 ELSE 0 END AS INTEGER) AS isOVP,
       CAST(CASE WHEN polOr IN (2, 3) THEN 1 ELSE 0 END AS INTEGER) AS isSPO,
       CAST(CASE WHEN polOr = 9 THEN 1 ELSE 0 END AS INTEGER) AS isOther
FROM coded
