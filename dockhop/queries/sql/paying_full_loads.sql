SELECT window_start, trip_id, surplus_id, deficit_id, detour,
       surplus // 4 AS surplus_loads, deficit // 4 AS deficit_loads
FROM shortlisted_tours
WHERE least(surplus, deficit) >= 4 AND 2 * 4 - 6 * detour > 0
