WITH RECURSIVE reached AS (
    SELECT window_start, station_id, station_id AS origin FROM station_roles
    UNION
    SELECT window_start, partner_id, origin
    FROM reached JOIN opposite_stations USING (window_start, station_id)
    WHERE distance <= 0.4
)
SELECT window_start, station_id, zone_id, count(*) OVER same_zone AS zone_stations,
       (sum(surplus) OVER same_zone)::BIGINT AS zone_surplus,
       (sum(deficit) OVER same_zone)::BIGINT AS zone_deficit
FROM (SELECT window_start, station_id, min(origin) AS zone_id FROM reached GROUP BY ALL)
JOIN station_roles USING (window_start, station_id)
WINDOW same_zone AS (PARTITION BY window_start, zone_id)
