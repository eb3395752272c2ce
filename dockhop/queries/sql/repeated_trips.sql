SELECT min(trip_id) AS first_trip_id, count(*) AS copies,
       list(trip_id ORDER BY trip_id) AS trip_ids,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM read_trips
GROUP BY pickup_at, dropoff_at, passengers, metered_miles, fare,
         pickup_lat, pickup_lon, dropoff_lat, dropoff_lon
HAVING count(*) > 1
