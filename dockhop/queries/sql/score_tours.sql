SELECT window_start, trip_id, surplus_id, deficit_id, 2 * 4 - 6 * detour AS full_load_gain,
       least(4, surplus, deficit) AS max_load, 2 * max_load - 6 * detour AS max_load_gain
FROM shortlisted_tours
