SELECT *, 't' || trip_id || 't_s' || surplus_id || 's_s' || deficit_id || 's' AS tour_id
FROM ranked_tours
WHERE best_rank <= 50
