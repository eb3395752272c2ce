SELECT window_start, trip_id, surplus_id, deficit_id, move.bikes,
       if(giver.observed_at >= pickup_at - INTERVAL 1 HOUR, giver.bikes, NULL) AS bikes_seen,
       if(taker.observed_at >= pickup_at - INTERVAL 1 HOUR, taker.docks, NULL) AS docks_seen,
       CASE WHEN bikes_seen < move.bikes OR docks_seen < move.bikes THEN 'short'
            WHEN bikes_seen IS NULL OR docks_seen IS NULL THEN 'unknown'
            ELSE 'ok' END AS verdict
FROM assign_greedy_variable AS move
JOIN read_trips USING (trip_id)
ASOF LEFT JOIN dedupe_readings giver
    ON giver.station_id = surplus_id AND pickup_at >= giver.observed_at
ASOF LEFT JOIN dedupe_readings taker
    ON taker.station_id = deficit_id AND pickup_at >= taker.observed_at
