WITH variants AS (SELECT unnest([1, 5, 10, 25, 50, 100]) AS variant), offered AS (
    SELECT *, 2 AS price, 4 AS capacity, 6 AS vot, 4 AS least_load
    FROM ranked_tours JOIN variants ON best_rank <= variant
)
SELECT variant AS depth, count(trip_id) AS tours, count(*) FILTER (selected) AS selected_tours,
       coalesce(sum(bikes), 0)::BIGINT AS delivered_bikes, coalesce(sum(gain), 0) AS gain
FROM variants LEFT JOIN ({greedy_walk}) USING (variant)
GROUP BY variant
