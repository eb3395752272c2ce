WITH readings AS (
    SELECT TIMESTAMP '2014-08-27 11:04:00' AS window_start, station_id,
           available_bike_count::BIGINT AS bikes, available_dock_count::BIGINT AS docks
    FROM live_status
    WHERE contains(status, 'Active')
      AND record_timestamp BETWEEN window_start AND TIMESTAMP '2014-08-27 12:49:00'
), placed AS (
    SELECT *
    FROM ({targets_of_readings}) JOIN read_stations USING (station_id)
    WHERE layout = 'live' AND in_area
)
SELECT a.station_id AS surplus_id, a.label AS surplus_name,
       b.station_id AS deficit_id, b.label AS deficit_name,
       a.lat AS surplus_lat, a.lon AS surplus_lon, b.lat AS deficit_lat, b.lon AS deficit_lon,
       a.surplus, b.deficit,
       2 * 3958.747716 * asin(sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat))
           * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS distance
FROM placed a JOIN placed b USING (window_start)
WHERE a.surplus > 0 AND b.deficit > 0 AND distance <= 1
