SELECT *, rank() OVER (PARTITION BY window_start, surplus_id ORDER BY place) AS surplus_rank,
       rank() OVER (PARTITION BY window_start, deficit_id ORDER BY place) AS deficit_rank,
       least(surplus_rank, deficit_rank) AS best_rank
FROM ordered_tours
