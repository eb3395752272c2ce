SELECT window_start, role, resource_id,
       coalesce(list(tour_id ORDER BY place) FILTER (tour_id IS NOT NULL), []) AS tour_ids
FROM resources LEFT JOIN resource_uses USING (window_start, role, resource_id)
GROUP BY ALL
