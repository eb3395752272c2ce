SELECT station_id,
       lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS gap_start,
       observed_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM dedupe_readings
QUALIFY gap_seconds > 3600
