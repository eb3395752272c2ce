-- The KPIs of a group of planned tours, as part of a select list.
count(*) FILTER (selected) AS selected_tours,
coalesce(sum(bikes), 0)::BIGINT AS delivered_bikes,
avg(detour) FILTER (selected) AS mean_detour,
sum(coalesce(fare, 0)) FILTER (selected)
    / nullif(sum(orig_distance) FILTER (selected), 0) AS benchmark_per_mile,
sum(coalesce(fare, 0) + 2 * bikes) FILTER (selected)
    / nullif(sum(new_distance) FILTER (selected), 0) AS operator_per_mile,
sum(new_distance) FILTER (selected)
    / nullif(sum(orig_distance) FILTER (selected), 0) AS distance_ratio
