SELECT * EXCLUDE (versions)
FROM dedupe_readings
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC) = 1
