SELECT trip_id,
       CASE WHEN isfinite(pickup_lat + pickup_lon + dropoff_lat + dropoff_lon) THEN
           2 * 3958.747716 * asin(sqrt(
               pow(sin(radians(dropoff_lat - pickup_lat) / 2), 2)
               + cos(radians(pickup_lat)) * cos(radians(dropoff_lat))
               * pow(sin(radians(dropoff_lon - pickup_lon) / 2), 2)))
       END AS orig_distance
FROM read_trips
