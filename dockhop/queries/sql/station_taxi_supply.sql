SELECT station_id, hour_of_day,
       count(*) FILTER (
           2 * 3958.747716 * asin(sqrt(
               pow(sin(radians(pickup_lat - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(pickup_lat))
               * pow(sin(radians(pickup_lon - lon) / 2), 2))) <= 0.25) AS pickups,
       count(*) FILTER (
           2 * 3958.747716 * asin(sqrt(
               pow(sin(radians(dropoff_lat - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(dropoff_lat))
               * pow(sin(radians(dropoff_lon - lon) / 2), 2))) <= 0.25) AS dropoffs
FROM (SELECT *, unnest(range(24))::INTEGER AS hour_of_day FROM filter_area)
LEFT JOIN usable_trips ON hour(window_start) = hour_of_day
GROUP BY ALL
