-- Typed transfers, every row as delivered.
SELECT organisation, federalState, media, CAST(transferType AS INTEGER) AS transferType,
       CAST(period AS INTEGER) AS period, CAST(amount AS DECIMAL(18,2)) AS amount
FROM transfers
