SELECT trip_id, pickup_datetime AS pickup_at, dropoff_datetime AS dropoff_at,
       passenger_count::BIGINT AS passengers, trip_distance AS metered_miles, fare_amount AS fare,
       pickup_latitude AS pickup_lat, pickup_longitude AS pickup_lon,
       dropoff_latitude AS dropoff_lat, dropoff_longitude AS dropoff_lon, received_at
FROM taxi_trips
