SELECT floor(pickup_lat * 100)::BIGINT AS from_lat_cell,
       floor(pickup_lon * 100)::BIGINT AS from_lon_cell,
       floor(dropoff_lat * 100)::BIGINT AS to_lat_cell,
       floor(dropoff_lon * 100)::BIGINT AS to_lon_cell,
       count(*) AS approx_trips
FROM usable_trips
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM usable_trips)
