SELECT window_start, station_id, max_bikes, max_docks, pct_bikes, pct_docks
FROM station_occupancy SEMI JOIN station_targets USING (window_start, station_id)
