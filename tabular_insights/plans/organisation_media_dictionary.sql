-- Dense ids per kind in ascending code-point order of the name.
SELECT 'organisation' AS kind, name, CAST(row_number() OVER (ORDER BY name) - 1 AS BIGINT) AS id
FROM (SELECT DISTINCT organisation AS name FROM transfers WHERE organisation IS NOT NULL)
UNION ALL
SELECT 'media' AS kind, name, CAST(row_number() OVER (ORDER BY name) - 1 AS BIGINT) AS id
FROM (SELECT DISTINCT media AS name FROM transfers WHERE media IS NOT NULL)
