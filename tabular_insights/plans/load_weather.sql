-- Every weather row with the parsed date.
SELECT STATION, NAME, DATE, CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(DATE AS DATE) END AS weather_date, AWND, PRCP, SNOW, SNWD, TAVG, TMAX, TMIN, WESF,
       WT01, WT02, WT03, WT04, WT05, WT06, WT07, WT08, WT11, WT10
FROM weather
