SELECT *,
       coalesce(abs(pickup_lat) <= 90 AND abs(pickup_lon) <= 180
                AND abs(dropoff_lat) <= 90 AND abs(dropoff_lon) <= 180
                AND (pickup_lat <> 0 OR pickup_lon <> 0)
                AND (dropoff_lat <> 0 OR dropoff_lon <> 0), false) AS good_position
FROM read_trips
