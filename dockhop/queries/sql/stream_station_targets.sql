SELECT * FROM station_targets
