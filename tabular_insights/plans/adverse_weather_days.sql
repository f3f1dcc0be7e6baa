-- Station-days with precipitation or an adverse weather-type flag.
SELECT * FROM weather WHERE (coalesce(PRCP > 0, false) OR coalesce(WT01 = 1, false) OR coalesce(WT02 = 1, false) OR coalesce(WT03 = 1, false) OR coalesce(WT04 = 1, false) OR coalesce(WT05 = 1, false) OR coalesce(WT06 = 1, false) OR coalesce(WT07 = 1, false) OR coalesce(WT08 = 1, false) OR coalesce(WT11 = 1, false))
