-- Payments and amount per legal basis; NULL is its own group.
SELECT transferType, count(*) AS transfers, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM transfers
GROUP BY transferType
