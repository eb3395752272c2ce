SELECT window_start, count(DISTINCT trip_id) AS trips, surplus_stations, deficit_stations,
       count(*) AS tours
FROM shortlisted_tours JOIN paired_station_counts USING (window_start)
GROUP BY ALL
