SELECT window_start, trip_id, surplus_id, deficit_id, candidate_tours.detour,
       bikes IS NOT NULL AS selected, coalesce(bikes, 0) AS bikes
FROM candidate_tours
LEFT JOIN assign_greedy_variable USING (window_start, trip_id, surplus_id, deficit_id)
