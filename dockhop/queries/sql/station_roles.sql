SELECT *, if(surplus > 0, 'surplus', 'deficit') AS role, surplus + deficit AS target
FROM station_targets JOIN filter_area USING (station_id)
WHERE surplus > 0 OR deficit > 0
