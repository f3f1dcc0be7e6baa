-- Total spending per quarter over all transfer types.
SELECT period, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM transfers GROUP BY period
