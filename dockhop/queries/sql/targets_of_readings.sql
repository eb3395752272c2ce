-- The targets of whatever the enclosing statement calls `readings`.
SELECT window_start, station_id,
       if(most_bikes > most_docks, to_move, 0) AS surplus,
       if(most_docks > most_bikes, to_move, 0) AS deficit
FROM (SELECT window_start, station_id, max(bikes) AS most_bikes, max(docks) AS most_docks,
             greatest(most_bikes, most_docks) AS larger,
             larger / nullif(avg(bikes + docks), 0) AS ratio,
             round(larger * if(ratio > 0.9, 0.33, if(ratio > 0.75, 0.25, 0.10)))::BIGINT AS to_move
      FROM readings
      GROUP BY window_start, station_id)
WHERE most_bikes <> most_docks AND ratio > 0.5
