WITH offered AS (
    SELECT *, 0 AS variant, 2 AS price, 4 AS capacity, 6 AS vot, 4 AS least_load
    FROM shortlisted_tours
)
{greedy_walk}
