SELECT window_start, trip_id, surplus_id, deficit_id, fare, passengers, surplus, deficit,
       2 * 3958.747716 * asin(sqrt(
           pow(sin(radians(giver.lat - pickup_lat) / 2), 2)
           + cos(radians(pickup_lat)) * cos(radians(giver.lat))
           * pow(sin(radians(giver.lon - pickup_lon) / 2), 2))) AS first_leg,
       distance AS middle_leg,
       2 * 3958.747716 * asin(sqrt(
           pow(sin(radians(dropoff_lat - taker.lat) / 2), 2)
           + cos(radians(taker.lat)) * cos(radians(dropoff_lat))
           * pow(sin(radians(dropoff_lon - taker.lon) / 2), 2))) AS last_leg,
       orig_distance, first_leg + middle_leg + last_leg AS new_distance,
       new_distance - orig_distance AS detour
FROM usable_trips
JOIN pairs_at_any_distance USING (window_start)
JOIN filter_area giver ON giver.station_id = surplus_id
JOIN filter_area taker ON taker.station_id = deficit_id
WHERE distance <= 1.5 AND detour <= 1
