SELECT window_start, window_end, coalesce(readings, 0) AS readings, coalesce(trips, 0) AS trips
FROM planning_windows
LEFT JOIN (SELECT window_start, count(*) AS readings FROM assign_windows GROUP BY ALL)
    USING (window_start)
LEFT JOIN (SELECT window_start, count(*) AS trips FROM windowed_trips GROUP BY ALL)
    USING (window_start)
