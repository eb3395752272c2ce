SELECT window_start, station_id AS surplus_id, partner_id AS deficit_id,
       target AS surplus, partner_target AS deficit, distance
FROM opposite_stations
WHERE role = 'surplus'
