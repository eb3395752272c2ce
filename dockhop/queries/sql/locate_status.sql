SELECT read_status.*, lat, lon FROM read_status JOIN filter_area USING (station_id)
