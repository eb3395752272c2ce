WITH messages AS (
    SELECT DISTINCT message_id, if(json_valid(payload), payload, NULL)::JSON AS body
    FROM status_feed
), timed AS (
    SELECT *, body ->> 'record_timestamp' AS written, json_extract(body, '$.stations[*]') AS listed
    FROM messages
), entries AS (
    SELECT message_id, try_cast(written AS TIMESTAMP) AS observed_at,
           generate_subscripts(listed, 1)::INTEGER AS entry_no, unnest(listed) AS entry
    FROM timed
    WHERE written = try_cast(written AS TIMESTAMP_S)::VARCHAR
), typed AS (
    SELECT *,
           [if(json_type(entry, key) LIKE '%BIGINT', try_cast(entry ->> key AS BIGINT), NULL)
            FOR key IN ['station_id', 'available_bike_count', 'available_dock_count']] AS numbers
    FROM entries
)
SELECT message_id, entry_no, numbers[1] AS station_id, observed_at,
       numbers[2] AS bikes, numbers[3] AS docks,
       if(json_type(entry, 'status') = 'VARCHAR', entry ->> 'status', NULL) AS state
FROM typed
WHERE numbers[1] IS NOT NULL
