SELECT window_start, 'trip' AS role, trip_id AS resource_id, 1::BIGINT AS quota FROM candidate_trips
UNION ALL
SELECT window_start, role, station_id, quota FROM station_quotas
