SELECT date_trunc('hour', pickup_datetime - INTERVAL 1 MINUTE) + INTERVAL 1 MINUTE AS window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY
           pickup_datetime, dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST,
           trip_distance NULLS FIRST, fare_amount NULLS FIRST,
           pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude) AS trip_no,
       * EXCLUDE (line_id, verdict)
FROM ingest_trip_lines
WHERE pickup_datetime <= window_start + INTERVAL 59 MINUTE
  AND window_start >= TIMESTAMP '2014-05-01 00:01:00'
  AND window_start < TIMESTAMP '2014-07-31 11:59:00'
  AND pickup_latitude BETWEEN 40.702070::DOUBLE AND 40.768077::DOUBLE
  AND dropoff_latitude BETWEEN 40.702070::DOUBLE AND 40.768077::DOUBLE
  AND pickup_longitude BETWEEN -74.008304::DOUBLE AND -73.972417::DOUBLE
  AND dropoff_longitude BETWEEN -74.008304::DOUBLE AND -73.972417::DOUBLE
