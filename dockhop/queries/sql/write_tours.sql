SELECT tour_id, orig_distance, fare, new_distance, selected,
       benchmark_per_mile, operator_per_mile, distance_ratio
FROM shortlisted_tours JOIN tour_economics USING (window_start, trip_id, surplus_id, deficit_id)
