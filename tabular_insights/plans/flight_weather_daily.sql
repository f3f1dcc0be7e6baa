-- Flown departures with the day's weather summarised over all stations.
WITH days AS (
  SELECT d, avg(PRCP) AS PRCP, avg(SNOW) AS SNOW, avg(SNWD) AS SNWD, avg(TAVG) AS TAVG,
         avg(TMAX) AS TMAX, avg(TMIN) AS TMIN, avg(WESF) AS WESF,
         CAST(coalesce(max(CASE WHEN WT01 = 1 THEN 1 END), 0) AS INTEGER) AS WT01,
         CAST(coalesce(max(CASE WHEN WT02 = 1 THEN 1 END), 0) AS INTEGER) AS WT02,
         CAST(coalesce(max(CASE WHEN WT03 = 1 THEN 1 END), 0) AS INTEGER) AS WT03,
         CAST(coalesce(max(CASE WHEN WT04 = 1 THEN 1 END), 0) AS INTEGER) AS WT04,
         CAST(coalesce(max(CASE WHEN WT05 = 1 THEN 1 END), 0) AS INTEGER) AS WT05,
         CAST(coalesce(max(CASE WHEN WT06 = 1 THEN 1 END), 0) AS INTEGER) AS WT06,
         CAST(coalesce(max(CASE WHEN WT07 = 1 THEN 1 END), 0) AS INTEGER) AS WT07,
         CAST(coalesce(max(CASE WHEN WT08 = 1 THEN 1 END), 0) AS INTEGER) AS WT08,
         CAST(coalesce(max(CASE WHEN WT11 = 1 THEN 1 END), 0) AS INTEGER) AS WT11
  FROM (SELECT *, CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(DATE AS DATE) END AS d FROM weather) WHERE d IS NOT NULL GROUP BY d
), f AS (
  SELECT YEAR, QUARTER, MONTH, DAY_OF_MONTH, DAY_OF_WEEK, FL_DATE, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FL_DATE AS DATE) END AS _fl_date, AIRLINE_ID, ORIGIN_AIRPORT_ID, ORIGIN_STATE_ABR, DEST_AIRPORT_ID, CAST(CRS_DEP_TIME // 100 AS INTEGER) AS CRS_DEP_TIME, DEP_DELAY, DEP_DELAY_NEW, CAST(CRS_ARR_TIME // 100 AS INTEGER) AS CRS_ARR_TIME, CANCELLED, DISTANCE, DISTANCE_GROUP, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FL_DATE AS DATE) END AS d FROM flights WHERE CANCELLED = 0
)
SELECT YEAR, QUARTER, MONTH, DAY_OF_MONTH, DAY_OF_WEEK, FL_DATE, _fl_date AS flight_date, AIRLINE_ID, ORIGIN_AIRPORT_ID,
       ORIGIN_STATE_ABR, DEST_AIRPORT_ID, CRS_DEP_TIME, DEP_DELAY, DEP_DELAY_NEW, CRS_ARR_TIME, CANCELLED,
       DISTANCE, DISTANCE_GROUP, PRCP, SNOW, SNWD, TAVG, TMAX, TMIN, WESF,
       WT01, WT02, WT03, WT04, WT05, WT06, WT07, WT08, WT11
FROM f JOIN days USING (d)
