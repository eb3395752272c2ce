SELECT window_start, trip_id, surplus_id, deficit_id, bikes, detour, gain
FROM quick_plan
WHERE selected
