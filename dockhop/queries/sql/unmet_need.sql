SELECT window_start, station_id, role, target, coalesce(bikes, 0) AS moved, target - moved AS unmet,
       CASE WHEN partners IS NULL THEN 'no_partner'
            WHEN bikes IS NULL THEN 'no_tour'
            WHEN moved = 0 THEN 'not_selected'
            WHEN unmet > 0 THEN 'partial'
            ELSE 'met' END AS outcome
FROM station_roles
LEFT JOIN station_quotas USING (window_start, station_id, role)
LEFT JOIN (SELECT window_start, station_id, sum(bikes)::BIGINT AS bikes
           FROM (SELECT *, unnest([surplus_id, deficit_id]) AS station_id FROM quick_plan)
           GROUP BY ALL) USING (window_start, station_id)
