SELECT window_start, unnest(['bikes_', 'selected_']) || tour_id AS variable,
       unnest([bikes::BIGINT, selected::BIGINT]) AS start_value
FROM quick_plan
