SELECT window_start, sum(taxis)::BIGINT AS trips, sum(surplus)::BIGINT AS total_surplus,
       sum(deficit)::BIGINT AS total_deficit,
       least(total_surplus, total_deficit, 4 * trips) AS movable_bikes
FROM (SELECT window_start, 0 AS taxis, surplus, deficit FROM station_targets
      UNION ALL SELECT window_start, 0, 0, 0 FROM active_readings
      UNION ALL SELECT window_start, 1, 0, 0 FROM usable_trips)
GROUP BY window_start
