WITH offered AS (
    SELECT *, 0 AS variant, 2 AS price, 4 AS capacity, 6 AS vot, 1 AS least_load
    FROM ordered_tours
    WHERE passengers = 1
    QUALIFY least(rank() OVER (PARTITION BY window_start, surplus_id ORDER BY place),
                  rank() OVER (PARTITION BY window_start, deficit_id ORDER BY place)) <= 50
)
SELECT window_start, count(DISTINCT trip_id) AS trips, surplus_stations, deficit_stations,
       count(*) AS tours, {kpi_columns}
FROM ({greedy_walk}) JOIN paired_station_counts USING (window_start)
GROUP BY ALL
