SELECT request_id, pickup_date, count(*) AS trips, sum(orig_distance) AS direct_miles,
       min(pickup_at) AS first_pickup_at, max(pickup_at) AS last_pickup_at
FROM load_taxi_trips JOIN trip_distances USING (trip_id), run_requests
WHERE NOT isnan(max_lat) AND NOT isnan(max_lon)
  AND pickup_lat BETWEEN min_lat AND max_lat AND pickup_lon BETWEEN min_lon AND max_lon
  AND dropoff_lat BETWEEN min_lat AND max_lat AND dropoff_lon BETWEEN min_lon AND max_lon
GROUP BY request_id, pickup_date
