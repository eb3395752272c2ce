SELECT window_start, trip_id, surplus_id, deficit_id, detour, deficit_rank FROM ranked_tours
