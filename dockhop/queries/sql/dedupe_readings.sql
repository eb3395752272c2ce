SELECT * EXCLUDE (source) FROM current_readings WHERE source = 'archive'
