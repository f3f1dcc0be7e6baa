-- Each state's spending per quarter against its usual quarter.
WITH t AS (
  SELECT * FROM transfers WHERE transferType IS DISTINCT FROM 31 AND period % 10 BETWEEN 1 AND 4
), e(federalState, election) AS (
  VALUES ('AT-1', 20152), ('AT-2', 20131), ('AT-3', 20131), ('AT-4', 20153), ('AT-5', 20132),
         ('AT-6', 20152), ('AT-7', 20132), ('AT-8', 20143), ('AT-9', 20154)
), g AS (
  SELECT e.federalState, p.period, e.election,
         CAST(coalesce((SELECT sum(amount) FROM t WHERE t.federalState = e.federalState AND t.period = p.period), 0) AS DECIMAL(28, 2)) AS amount
  FROM e, (SELECT DISTINCT period FROM t) p
)
SELECT federalState, period,
       CAST((period // 10 * 4 + period % 10) - (election // 10 * 4 + election % 10) AS INTEGER) AS quarters_from_election,
       amount,
       (CAST(amount AS DOUBLE) - avg(CAST(amount AS DOUBLE)) OVER s) / nullif(stddev_samp(CAST(amount AS DOUBLE)) OVER s, 0) AS score
FROM g WINDOW s AS (PARTITION BY federalState)
