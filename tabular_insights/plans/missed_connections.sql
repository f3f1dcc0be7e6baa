with flown as (
    select ORIGIN_AIRPORT_ID as origin, DEST_AIRPORT_ID as destination,
        case when isnan(DEP_DELAY) then 0 else coalesce(DEP_DELAY, 0) end as delay,
        CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100 as leaves_at,
        CRS_ARR_TIME // 100 * 60 + CRS_ARR_TIME % 100 as lands_at,
        date_diff('day', date '1970-01-01', try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY_OF_MONTH) as date)) * 1440 as midnight
    from flights
    where CANCELLED = 0 and CRS_DEP_TIME between 0 and 2400 and CRS_DEP_TIME % 100 < 60
        and CRS_ARR_TIME between 0 and 2400 and CRS_ARR_TIME % 100 < 60
), timed as (
    select *, midnight + leaves_at as leaves, midnight + lands_at + case when lands_at < leaves_at then 1440 else 0 end as lands
    from flown where midnight is not null
)
select a.destination as airport_id, count(*) as connections,
    count(*) filter (b.leaves - a.lands - a.delay < 45) as missed,
    count(*) filter (b.leaves - a.lands - a.delay < 45) / count(*) as share
from timed a join timed b on a.destination = b.origin and b.leaves between a.lands + 45 and a.lands + 240
where b.destination is distinct from a.origin or a.origin is null
group by 1
