SELECT received_at::DATE AS received_date, count(*) AS trips,
       count(*) FILTER (pickup_at IS NULL) AS no_pickup_time,
       count(*) FILTER (NOT good_position) AS bad_position,
       count(*) FILTER (good_position AND trip_id NOT IN (SELECT trip_id FROM filter_trips))
           AS outside_area,
       count(*) FILTER (good_position AND pickup_lat = dropoff_lat AND pickup_lon = dropoff_lon)
           AS zero_length,
       count(*) FILTER (fare IS NULL OR isnan(fare) OR fare <= 0) AS bad_fare,
       count(*) FILTER (dropoff_at <= pickup_at) AS bad_duration
FROM trips_with_position_check
GROUP BY received_date
