WITH readings AS (
    SELECT *
    FROM range(TIMESTAMP '2014-05-01 00:01:00', TIMESTAMP '2014-07-31 11:59:00', INTERVAL 15 MINUTE)
        AS starts(window_start)
    JOIN locate_status ON observed_at BETWEEN window_start AND window_start + INTERVAL 59 MINUTE
    WHERE contains(state, 'Active')
)
{targets_of_readings}
