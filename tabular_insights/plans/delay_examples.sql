-- California departures paired with every airport-station weather row of their date; label delay > 10.
WITH f AS (
  SELECT *, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FL_DATE AS DATE) END AS _fl_date FROM flights WHERE CANCELLED = 0 AND ORIGIN_STATE_ABR = 'CA'
), w AS (
  SELECT *, CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(DATE AS DATE) END AS d FROM weather WHERE strpos(NAME, 'AIR') > 0
)
SELECT STATION, _fl_date AS fl_date,
       CAST(CASE WHEN DEP_DELAY > 10 AND NOT isnan(DEP_DELAY) THEN 1 ELSE 0 END AS DOUBLE) AS label,
       MONTH, DAY_OF_MONTH, DAY_OF_WEEK, AIRLINE_ID, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID,
       CAST(coalesce(CRS_DEP_TIME // 100, 0) AS INTEGER) AS dep_hour, DISTANCE_GROUP,
       CASE WHEN PRCP IS NULL OR isnan(PRCP) THEN 0 ELSE PRCP END AS PRCP, CASE WHEN SNOW IS NULL OR isnan(SNOW) THEN 0 ELSE SNOW END AS SNOW, CASE WHEN SNWD IS NULL OR isnan(SNWD) THEN 0 ELSE SNWD END AS SNWD, CASE WHEN TAVG IS NULL OR isnan(TAVG) THEN 0 ELSE TAVG END AS TAVG,
       CASE WHEN TMAX IS NULL OR isnan(TMAX) THEN 0 ELSE TMAX END AS TMAX, CASE WHEN TMIN IS NULL OR isnan(TMIN) THEN 0 ELSE TMIN END AS TMIN, CASE WHEN WESF IS NULL OR isnan(WESF) THEN 0 ELSE WESF END AS WESF,
       CAST(coalesce(WT01, 0) AS DOUBLE) AS WT01, CAST(coalesce(WT02, 0) AS DOUBLE) AS WT02, CAST(coalesce(WT03, 0) AS DOUBLE) AS WT03, CAST(coalesce(WT04, 0) AS DOUBLE) AS WT04,
       CAST(coalesce(WT05, 0) AS DOUBLE) AS WT05, CAST(coalesce(WT06, 0) AS DOUBLE) AS WT06, CAST(coalesce(WT07, 0) AS DOUBLE) AS WT07, CAST(coalesce(WT08, 0) AS DOUBLE) AS WT08, CAST(coalesce(WT11, 0) AS DOUBLE) AS WT11
FROM f JOIN w ON f._fl_date = w.d
