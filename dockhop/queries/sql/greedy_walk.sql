-- Adds `bikes` and `gain` to the tours that the enclosing statement calls `offered`. Each variant
-- and window is folded in tour order, and the accumulator lists the tours selected so far.
SELECT offered.*, coalesce(taken.bikes, 0) AS bikes, taken.bikes IS NOT NULL AS selected,
       coalesce(price * taken.bikes - vot * detour, 0) AS gain
FROM offered
LEFT JOIN (
    SELECT variant, window_start, chosen.place, chosen.bikes
    FROM (
        SELECT variant, window_start, unnest(list_reduce(queue, lambda so_far, turn: so_far || [
            struct_update(turn[1], bikes := fits)
            FOR fits IN [least(
                capacity,
                turn[1].surplus - coalesce(list_sum(
                    [t.bikes FOR t IN so_far IF t.surplus_id = turn[1].surplus_id]), 0),
                turn[1].deficit - coalesce(list_sum(
                    [t.bikes FOR t IN so_far IF t.deficit_id = turn[1].deficit_id]), 0))::BIGINT]
            IF fits >= least_load AND price * fits - vot * turn[1].detour > 0
               AND NOT list_contains([t.trip_id FOR t IN so_far], turn[1].trip_id)
        ])) AS chosen
        FROM (
            SELECT variant, window_start, price, capacity, vot, least_load,
                   list_prepend([], list([struct_pack(
                       place, trip_id, surplus_id, deficit_id, surplus, deficit, detour,
                       bikes := 0::BIGINT)] ORDER BY place)) AS queue
            FROM offered
            GROUP BY ALL))
) taken USING (variant, window_start, place)
