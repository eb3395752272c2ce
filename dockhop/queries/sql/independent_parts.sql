WITH RECURSIVE visits AS (
    SELECT window_start, trip_id, unnest([surplus_id, deficit_id]) AS station_id,
           unnest([surplus_loads, deficit_loads]) AS loads
    FROM undominated_tours
), scarce AS (
    SELECT DISTINCT window_start, trip_id, station_id FROM visits
    QUALIFY count(*) OVER (PARTITION BY window_start, station_id) > loads
), links AS (
    SELECT DISTINCT window_start, here.station_id AS via, there.station_id AS other
    FROM scarce here JOIN scarce there USING (window_start, trip_id)
), reached(window_start, station_id, via) AS (
    SELECT * FROM links
    UNION SELECT window_start, station_id, other FROM reached JOIN links USING (window_start, via)
), labelled AS (
    SELECT window_start, trip_id, min(via) AS first_station
    FROM scarce JOIN reached USING (window_start, station_id) GROUP BY ALL
)
SELECT window_start, trip_id, surplus_id, deficit_id, detour,
       coalesce(first_station, min(surplus_id) OVER (PARTITION BY window_start, trip_id)) AS part
FROM undominated_tours LEFT JOIN labelled USING (window_start, trip_id)
