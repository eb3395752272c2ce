SELECT tour_id, window_start, bikes, detour,
       [[pickup_lon, pickup_lat], [giver.lon, giver.lat],
        [taker.lon, taker.lat], [dropoff_lon, dropoff_lat]] AS path
FROM quick_plan
JOIN read_trips USING (trip_id)
JOIN filter_area giver ON giver.station_id = surplus_id
JOIN filter_area taker ON taker.station_id = deficit_id
WHERE selected
