SELECT station_id, observed_at, bikes, docks, state, received_at, source
FROM current_readings
QUALIFY row_number() OVER (
    PARTITION BY station_id, observed_at ORDER BY received_at DESC, source = 'live' DESC
) = 1
