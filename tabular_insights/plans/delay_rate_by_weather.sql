-- Late-departure rates on days with and without adverse airport weather.
WITH days AS (
  SELECT d, bool_or(adv) AS adverse FROM (
    SELECT CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(DATE AS DATE) END AS d, (coalesce(PRCP > 0, false) OR coalesce(WT01 = 1, false) OR coalesce(WT02 = 1, false) OR coalesce(WT03 = 1, false) OR coalesce(WT04 = 1, false) OR coalesce(WT05 = 1, false) OR coalesce(WT06 = 1, false) OR coalesce(WT07 = 1, false) OR coalesce(WT08 = 1, false) OR coalesce(WT11 = 1, false)) AS adv FROM weather WHERE strpos(NAME, 'AIR') > 0
  ) WHERE d IS NOT NULL GROUP BY d
), f AS (
  SELECT *, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FL_DATE AS DATE) END AS d FROM flights WHERE CANCELLED = 0
)
SELECT adverse, count(*) AS flights,
       count(*) FILTER (WHERE DEP_DELAY > 10 AND NOT isnan(DEP_DELAY)) AS late10,
       count(*) FILTER (WHERE DEP_DELAY > 25 AND NOT isnan(DEP_DELAY)) AS late25,
       count(*) FILTER (WHERE DEP_DELAY > 35 AND NOT isnan(DEP_DELAY)) AS late35,
       count(*) FILTER (WHERE DEP_DELAY > 10 AND NOT isnan(DEP_DELAY)) / count(*) AS rate10,
       count(*) FILTER (WHERE DEP_DELAY > 25 AND NOT isnan(DEP_DELAY)) / count(*) AS rate25,
       count(*) FILTER (WHERE DEP_DELAY > 35 AND NOT isnan(DEP_DELAY)) / count(*) AS rate35
FROM f JOIN days USING (d) GROUP BY adverse
