SELECT *
FROM (SELECT trip_id, window_start, surplus_id, deficit_id, least(4, surplus, deficit) AS bikes,
             detour, 2 * bikes - 6 * detour AS gain
      FROM ordered_tours)
WHERE gain > 0
QUALIFY rank() OVER (PARTITION BY trip_id ORDER BY round(gain, 9) DESC, surplus_id, deficit_id) = 1
