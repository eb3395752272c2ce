WITH measured AS (
    SELECT trip_id, surplus_id, deficit_id, pickup_lat, pickup_lon, surplus_lat, surplus_lon,
           deficit_lat, deficit_lon, dropoff_lat, dropoff_lon, fare, surplus, deficit,
           2 * 3958.747716 * asin(sqrt(
               pow(sin(radians(surplus_lat - pickup_lat) / 2), 2)
               + cos(radians(pickup_lat)) * cos(radians(surplus_lat))
               * pow(sin(radians(surplus_lon - pickup_lon) / 2), 2))) AS first_leg,
           distance AS middle_leg,
           2 * 3958.747716 * asin(sqrt(
               pow(sin(radians(dropoff_lat - deficit_lat) / 2), 2)
               + cos(radians(deficit_lat)) * cos(radians(dropoff_lat))
               * pow(sin(radians(dropoff_lon - deficit_lon) / 2), 2))) AS last_leg,
           orig_distance, first_leg + middle_leg + last_leg AS new_distance,
           new_distance - orig_distance AS detour
    FROM filter_trips
    JOIN trip_distances USING (trip_id)
    JOIN export_window_pairs
        ON pickup_at BETWEEN TIMESTAMP '2014-08-27 11:04:00' AND TIMESTAMP '2014-08-27 12:49:00'
), ordered AS (
    SELECT *, rank() OVER (ORDER BY floor(detour * 1e9 + 0.5), trip_id, surplus_id, deficit_id)
                  AS place
    FROM measured
    WHERE detour <= 1
)
SELECT * EXCLUDE (place), rank() OVER (PARTITION BY surplus_id ORDER BY place) AS surplus_rank,
       rank() OVER (PARTITION BY deficit_id ORDER BY place) AS deficit_rank
FROM ordered
QUALIFY least(surplus_rank, deficit_rank) <= 50
