SELECT station_id,
       if(later.layout IS NULL, earlier.label, later.label) AS label,
       if(later.layout IS NULL, earlier.lat, later.lat) AS lat,
       if(later.layout IS NULL, earlier.lon, later.lon) AS lon,
       CASE WHEN earlier.layout IS NULL THEN 'added'
            WHEN later.layout IS NULL THEN 'retired'
            WHEN earlier.lat IS DISTINCT FROM later.lat
              OR earlier.lon IS DISTINCT FROM later.lon THEN 'moved'
            WHEN earlier.label IS DISTINCT FROM later.label THEN 'renamed'
            ELSE 'same' END AS change
FROM (SELECT * FROM read_stations WHERE layout = 'archive') earlier
FULL JOIN (SELECT * FROM read_stations WHERE layout = 'live') later USING (station_id)
