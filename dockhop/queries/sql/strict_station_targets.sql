WITH readings AS (
    SELECT *
    FROM planning_windows
    JOIN locate_status
        ON observed_at >= window_start AND observed_at < window_start + INTERVAL 1 HOUR
    WHERE state = 'Active'
)
SELECT window_start, station_id, usual.surplus, usual.deficit,
       exact.surplus AS strict_surplus, exact.deficit AS strict_deficit,
       coalesce(usual.surplus, 0) <> coalesce(exact.surplus, 0)
           OR coalesce(usual.deficit, 0) <> coalesce(exact.deficit, 0) AS changed
FROM station_targets usual
FULL JOIN ({targets_of_readings}) exact USING (window_start, station_id)
