SELECT * FROM pairs_at_any_distance WHERE distance <= 1
