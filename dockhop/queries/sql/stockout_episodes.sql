SELECT station_id, started_at, kind, max(observed_at) AS last_seen_at, count(*) AS readings
FROM readings_by_episode
GROUP BY ALL
