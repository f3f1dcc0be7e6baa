-- Flown departures with scheduled hours and the parsed date.
SELECT YEAR, QUARTER, MONTH, DAY_OF_MONTH, DAY_OF_WEEK, FL_DATE, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FL_DATE AS DATE) END AS flight_date, AIRLINE_ID, ORIGIN_AIRPORT_ID, ORIGIN_STATE_ABR, DEST_AIRPORT_ID, CAST(CRS_DEP_TIME // 100 AS INTEGER) AS CRS_DEP_TIME, DEP_DELAY, DEP_DELAY_NEW, CAST(CRS_ARR_TIME // 100 AS INTEGER) AS CRS_ARR_TIME, CANCELLED, DISTANCE, DISTANCE_GROUP
FROM flights WHERE CANCELLED = 0
