SELECT window_start, role, resource_id, quota,
       coalesce(sum(if(role = 'trip', sign(bikes), bikes)), 0)::BIGINT AS used,
       quota - used AS slack
FROM resources
LEFT JOIN resource_uses USING (window_start, role, resource_id)
LEFT JOIN quick_plan USING (window_start, place)
GROUP BY window_start, role, resource_id, quota
