WITH limits AS (
    SELECT *, unnest([0.25, 0.5, 1]::DOUBLE[]) AS max_detour_miles
    FROM (SELECT unnest([0.5, 1, 1.5]::DOUBLE[]) AS max_pair_miles)
)
SELECT max_pair_miles, max_detour_miles,
       (SELECT count(*) FROM pairs_at_any_distance WHERE distance <= max_pair_miles) AS pairs,
       count(trip_id) AS tours, count(DISTINCT trip_id) AS trips,
       count(DISTINCT window_start || '/' || surplus_id)
           + count(DISTINCT window_start || '/' || deficit_id) AS station_windows
FROM limits
LEFT JOIN tours_within_wide_radius ON middle_leg <= max_pair_miles AND detour <= max_detour_miles
GROUP BY max_pair_miles, max_detour_miles
