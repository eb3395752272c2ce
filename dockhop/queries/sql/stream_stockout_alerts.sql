SELECT station_id, started_at, kind, min(observed_at) AS alert_at
FROM readings_by_episode
WHERE observed_at >= started_at + INTERVAL 30 MINUTE
GROUP BY ALL
