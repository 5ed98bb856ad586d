-- How cold and how warm it was when bikes left each station.
SELECT start_station_id AS station_id, count(*) AS rides, min(start_temp) AS coldest, max(start_temp) AS warmest
FROM trips_enriched
GROUP BY start_station_id
