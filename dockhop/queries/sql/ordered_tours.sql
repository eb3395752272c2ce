SELECT *, row_number() OVER (
              PARTITION BY window_start
              ORDER BY floor(detour * 1e9 + 0.5), trip_id, surplus_id, deficit_id) AS place
FROM tours_within_wide_radius
WHERE middle_leg <= 1
