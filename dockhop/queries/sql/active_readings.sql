SELECT window_start, station_id, observed_at, bikes, docks, lat, lon
FROM assign_windows JOIN filter_area USING (station_id)
WHERE contains(state, 'Active')
