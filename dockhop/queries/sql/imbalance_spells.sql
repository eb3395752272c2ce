WITH marked AS (
    SELECT *, (lag(role) OVER by_time = role
               AND lag(window_start) OVER by_time = window_start - INTERVAL 1 HOUR) AS goes_on
    FROM station_roles
    WINDOW by_time AS (PARTITION BY station_id ORDER BY window_start)
), numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY station_id ORDER BY window_start) AS spell
    FROM marked
)
SELECT station_id, min(window_start) AS first_window, role, max(window_start) AS last_window,
       count(*) AS windows, max(target) AS peak_target
FROM numbered
GROUP BY station_id, spell, role
