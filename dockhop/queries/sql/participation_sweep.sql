WITH variants AS (SELECT unnest([5, 10, 25, 50, 100]) AS variant), taking_part AS (
    SELECT variant, trip_id FROM usable_trips JOIN variants ON (trip_id % 100 + 100) % 100 < variant
), offered AS (
    SELECT *, 2 AS price, 4 AS capacity, 6 AS vot, 1 AS least_load
    FROM ordered_tours JOIN taking_part USING (trip_id)
    QUALIFY least(rank() OVER (PARTITION BY variant, window_start, surplus_id ORDER BY place),
                  rank() OVER (PARTITION BY variant, window_start, deficit_id ORDER BY place)) <= 50
)
SELECT variant AS share_pct, count(DISTINCT trip_id) AS trips,
       count(*) FILTER (selected) AS selected_tours,
       coalesce(sum(bikes), 0)::BIGINT AS delivered_bikes, coalesce(sum(gain), 0) AS gain
FROM variants
LEFT JOIN taking_part USING (variant)
LEFT JOIN ({greedy_walk}) USING (variant, trip_id)
GROUP BY variant
