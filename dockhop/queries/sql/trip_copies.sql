SELECT unnest(trip_ids) AS trip_id, * EXCLUDE (trip_ids) FROM repeated_trips
