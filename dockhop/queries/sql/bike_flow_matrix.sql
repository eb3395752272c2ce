WITH routes AS (
    SELECT surplus_id, deficit_id, count(*) AS tours, count(DISTINCT window_start) AS windows,
           sum(bikes)::BIGINT AS bikes, avg(detour) AS mean_detour
    FROM assign_greedy_variable
    GROUP BY ALL
)
SELECT there.*, there.bikes - coalesce(back.bikes, 0) AS net_bikes,
       row_number() OVER (ORDER BY there.bikes DESC, there.surplus_id, there.deficit_id)
           AS flow_rank
FROM routes there
LEFT JOIN routes back ON back.surplus_id = there.deficit_id AND back.deficit_id = there.surplus_id
