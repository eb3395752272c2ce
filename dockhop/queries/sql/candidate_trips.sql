SELECT DISTINCT window_start, trip_id FROM shortlisted_tours
