SELECT window_start, trip_id, surplus_id, deficit_id, fare, surplus, deficit,
       orig_distance, new_distance, detour, surplus_rank, deficit_rank
FROM shortlisted_tours
