SELECT window_start, trip_id, surplus_id, deficit_id, tour_id, detour, best_rank
FROM shortlisted_tours
