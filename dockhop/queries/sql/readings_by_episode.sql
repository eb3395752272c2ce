WITH marked AS (
    SELECT *, (kind = lag(kind) OVER by_time
               AND observed_at <= lag(observed_at) OVER by_time + INTERVAL 1 HOUR) AS goes_on
    FROM (SELECT *, CASE WHEN bikes = 0 AND docks > 0 THEN 'empty'
                         WHEN docks = 0 AND bikes > 0 THEN 'full' END AS kind
          FROM dedupe_readings
          WHERE contains(state, 'Active') AND bikes >= 0 AND docks >= 0)
    WINDOW by_time AS (PARTITION BY station_id ORDER BY observed_at)
)
SELECT *, max(if(goes_on, NULL, observed_at))
              OVER (PARTITION BY station_id ORDER BY observed_at) AS started_at
FROM marked
WHERE kind IS NOT NULL
