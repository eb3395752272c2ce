SELECT station_id, started_at, kind, last_seen_at, count(trip_id) AS tours,
       coalesce(sum(bikes), 0)::BIGINT AS bikes, min(pickup_at) AS first_relief_at,
       date_diff('microsecond', started_at, min(pickup_at)) / 1e6 AS wait_seconds
FROM stockout_episodes
LEFT JOIN (SELECT * FROM assign_greedy_variable JOIN read_trips USING (trip_id))
    ON station_id = if(kind = 'full', surplus_id, deficit_id)
    AND pickup_at BETWEEN started_at AND last_seen_at
GROUP BY station_id, started_at, kind, last_seen_at
