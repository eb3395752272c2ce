SELECT window_start, trip_id, pickup_at,
       row_number() OVER (PARTITION BY window_start ORDER BY pickup_at, trip_id) AS trip_no
FROM usable_trips
