SELECT window_start, station_id,
       row_number() OVER (PARTITION BY window_start, station_id
                          ORDER BY round(distance, 9), partner_id)::INTEGER AS partner_rank,
       role, partner_id, partner_target, distance
FROM opposite_stations
QUALIFY partner_rank <= 3
