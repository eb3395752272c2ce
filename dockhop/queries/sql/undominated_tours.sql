WITH ends AS (
    SELECT DISTINCT window_start, trip_id, unnest(['surplus', 'deficit']) AS role,
           unnest([surplus_id, deficit_id]) AS station_id,
           unnest([surplus_loads, deficit_loads]) AS loads
    FROM paying_full_loads
), reaches AS (
    SELECT window_start, trip_id, list(station_id ORDER BY station_id) AS reach,
           sum(loads) AS most_busy
    FROM ends GROUP BY window_start, trip_id, role
), rivals AS (
    SELECT * FROM paying_full_loads JOIN reaches USING (window_start, trip_id)
), dominated AS (
    SELECT window_start, own.trip_id, surplus_id, deficit_id
    FROM paying_full_loads own JOIN rivals USING (window_start, surplus_id, deficit_id)
    WHERE (rivals.detour, rivals.trip_id) < (own.detour, own.trip_id)
    GROUP BY window_start, own.trip_id, surplus_id, deficit_id, reach, most_busy
    HAVING count(*) >= most_busy
)
SELECT * FROM paying_full_loads
ANTI JOIN dominated USING (window_start, trip_id, surplus_id, deficit_id)
