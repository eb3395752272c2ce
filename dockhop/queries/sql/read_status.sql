SELECT station_id, record_timestamp AS observed_at, available_bike_count::BIGINT AS bikes,
       available_dock_count::BIGINT AS docks, status AS state, received_at
FROM station_status
