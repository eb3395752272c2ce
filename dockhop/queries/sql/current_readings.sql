SELECT source, station_id, record_timestamp AS observed_at, available_bike_count::BIGINT AS bikes,
       available_dock_count::BIGINT AS docks, status AS state, received_at,
       count(*) OVER (PARTITION BY source, station_id, record_timestamp) AS versions
FROM (SELECT 'archive' AS source, * FROM station_status UNION ALL SELECT 'live', * FROM live_status)
WHERE record_timestamp BETWEEN received_at - INTERVAL 30 DAY AND received_at
QUALIFY row_number() OVER (
    PARTITION BY source, station_id, record_timestamp
    ORDER BY received_at DESC, bikes DESC NULLS LAST, docks DESC NULLS LAST, state DESC NULLS LAST
) = 1
