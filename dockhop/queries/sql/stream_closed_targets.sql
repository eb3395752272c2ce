SELECT * FROM stream_station_targets
WHERE window_start + INTERVAL '59 minutes' + INTERVAL '15 minutes 1 millisecond' < (
    SELECT date_trunc('millisecond', max(observed_at))
    FROM assign_windows
    WHERE contains(state, 'Active') AND station_id IS NOT NULL)
