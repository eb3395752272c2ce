SELECT *, coalesce(lat BETWEEN 40.702070 AND 40.768077 AND lon BETWEEN -74.008304 AND -73.972417,
                   false) AS in_area
FROM (SELECT 'archive' AS layout, station_id, station_name AS label, lat, lon FROM stations
      UNION
      SELECT 'live', bike_station_id, label, latitude, longitude FROM live_stations)
