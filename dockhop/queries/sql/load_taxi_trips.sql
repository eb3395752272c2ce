SELECT * EXCLUDE (received_at, good_position), pickup_at::DATE AS pickup_date
FROM trips_with_position_check
WHERE pickup_at IS NOT NULL AND good_position
