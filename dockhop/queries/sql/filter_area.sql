SELECT station_id, label, lat, lon FROM read_stations WHERE layout = 'archive' AND in_area
