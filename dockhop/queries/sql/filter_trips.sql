SELECT *
FROM read_trips
WHERE pickup_lat BETWEEN 40.702070 AND 40.768077 AND pickup_lon BETWEEN -74.008304 AND -73.972417
  AND dropoff_lat BETWEEN 40.702070 AND 40.768077 AND dropoff_lon BETWEEN -74.008304 AND -73.972417
