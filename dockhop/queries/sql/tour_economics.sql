SELECT window_start, trip_id, surplus_id, deficit_id, selected, bikes,
       if(selected, fare / nullif(orig_distance, 0), NULL) AS benchmark_per_mile,
       if(selected, (fare + 2 * bikes) / nullif(new_distance, 0), NULL) AS operator_per_mile,
       if(selected, new_distance / nullif(orig_distance, 0), NULL) AS distance_ratio
FROM quick_plan
