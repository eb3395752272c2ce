SELECT window_start, trip_id, surplus_id, deficit_id, detour FROM shortlisted_tours
