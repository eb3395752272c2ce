SELECT a.window_start, a.station_id, a.role, a.target,
       b.station_id AS partner_id, b.target AS partner_target,
       2 * 3958.747716 * asin(sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat))
           * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS distance
FROM station_roles a JOIN station_roles b ON a.window_start = b.window_start AND a.role <> b.role
